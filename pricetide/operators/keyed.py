"""Deduplication and upserts for keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    max_by,
    min_by,
    struct,
    xxhash64,
)

# Keys are broadcast as 8-byte hashes, so this limit keeps the broadcast within about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorted first.

    Uses an aggregation, so each task shuffles one row per key regardless of how many it reads.
    """
    return _one_per_key(df, key, order, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``; see ``first_per_key``."""
    return _one_per_key(df, key, order, max_by)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(agg_fn(payload, struct(*order)).alias("_row"))
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert by key, replacing matched rows entirely (nulls included) and keeping the rest."""
    unchanged = stored.join(incoming.select(*key), list(key), "left_anti")
    return unchanged.unionByName(incoming).select(*stored.columns)


def filter_new_or_updated_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows with a new key or a version strictly newer than the stored one."""
    stored_versions = stored.select(*key, struct(*version_cols).alias("_stored"))
    return (
        incoming.join(stored_versions, list(key), "left")
        .where(isnull("_stored") | (struct(*version_cols) > col("_stored")))
        .select(*incoming.columns)
    )


def narrowed_to(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], incoming_rows: int
) -> DataFrame:
    """Pre-filter ``stored`` to a superset of the rows whose key appears in ``incoming``.

    ``incoming_rows`` is an upper bound on the incoming row count. For a small load, a broadcast
    semi join filters the table during its scan, so only affected rows are shuffled. If the load is
    too large to broadcast, ``stored`` is returned unchanged.
    """
    if incoming_rows > MAX_BROADCAST_KEYS:
        return stored
    key_hashes = broadcast(incoming.select(xxhash64(*key).alias("_key_hash")))
    return stored.join(key_hashes, xxhash64(*key) == col("_key_hash"), "left_semi")


def anti_join_keys(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join a stored table on an integer ``key``, broadcasting its keys if there are few."""
    keys = excluded.select(key)
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return df.join(broadcast(keys) if can_broadcast else keys, key, "left_anti")
