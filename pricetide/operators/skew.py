"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.sources.scratch import checkpoint_rows

HOT_KEY_ROWS_SETTING = "spark.pricetide.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.pricetide.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_SETTING: 50_000, BROADCAST_BYTES_SETTING: 32 << 20}
_SAMPLED_ROWS_PER_HOT_KEY = 50


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: Sequence[str], row_weight: int = 1) -> dict[int, int]:
    """Estimate the row counts of hot keys from a sample, keyed by their ``xxhash64``.

    A hot key exceeds both the row threshold and a quarter of the average shuffle partition size.
    The latter bounds the number of hot keys. Use ``row_weight`` when each row represents several.
    """
    threshold = _get_int_setting(df, HOT_KEY_ROWS_SETTING) / row_weight
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    max_keys = 4 * get_shuffle_partitions(df)
    sample = df.sample(fraction, seed=0).select(xxhash64(*key).alias("key_hash"))
    candidates = (
        sample.rollup("key_hash").count().where(col("count") > threshold * fraction)
    )
    counts = dict(candidates.orderBy(desc("count")).take(max_keys + 1))
    total = counts.pop(None, 0)
    return {
        key_hash: int(n / fraction)
        for key_hash, n in counts.items()
        if n * max_keys > total
    }


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: Sequence[str]
) -> dict[int, int]:
    """Find hot keys like ``hot_keys``, but from a table with each key's exact ``count``.

    Returns at most four keys per shuffle partition, since no more can exceed a quarter of the
    average partition size.
    """
    candidates = key_counts.where(
        col("count") > _get_int_setting(key_counts, HOT_KEY_ROWS_SETTING)
    )
    ranked = candidates.select(xxhash64(*key), "count").orderBy(desc("count"))
    return dict(ranked.take(4 * get_shuffle_partitions(key_counts)))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "inner",
    row_weight: int = 1,
    strategy: str = "merge",
) -> DataFrame:
    """Inner- or left-join to a lookup table of any size that has one row per key.

    The lookup is broadcast if its estimated in-memory size is small. Otherwise both sides are
    shuffled, with hot keys salted by ``row_id`` and their lookup rows replicated for each salt.
    ``strategy`` is the join hint for that case.
    """
    lookup = checkpoint_rows(lookup)
    (size_bytes,) = lookup.agg(zeroifnull(F.sum(_estimate_row_bytes(lookup)))).first()
    if size_bytes <= _get_int_setting(df, BROADCAST_BYTES_SETTING):
        return df.join(broadcast(lookup), list(key), how)

    n_salts = salt_count(df, key, row_weight)
    return salted_join(df, lookup, key, row_id, n_salts, how, strategy)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: str,
    n_salts: Column,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join on ``key`` and a salt hashed from ``row_id``, replicating lookup rows for each salt."""
    salted = df.withColumn("_salt", pmod(xxhash64(row_id), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint(strategy), [*key, "_salt"], how).drop("_salt")


def salt_count(
    df: DataFrame,
    key: Sequence[str],
    row_weight: int = 1,
    hot: Mapping[int, int] | None = None,
) -> Column:
    """Return the number of salts per key: enough to remove the skew or to use every task.

    If ``hot`` is not given, hot keys are estimated from a sample of ``df``.
    """
    hot = hot_keys(df, key, row_weight) if hot is None else hot
    rows_per_salt = _get_int_setting(df, HOT_KEY_ROWS_SETTING) / row_weight
    max_salts = 4 * get_shuffle_partitions(df)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot.items():
        hashes_by_salt_count[
            min(max_salts, 1 << int(count / rows_per_salt).bit_length())
        ].append(key_hash)
    cases = (
        when(xxhash64(*key).isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1)).cast("bigint")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size conservatively, using string length for variable-width and nested types."""
    variable_width_cols = [
        n
        for n, dtype in df.dtypes
        if dtype in ("string", "binary") or dtype.endswith(">")
    ]
    sizes = (
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_width_cols
    )
    return sum(sizes, lit(16 * len(df.columns)))


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
