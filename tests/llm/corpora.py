"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

# The operators' intermediate and output column names, used to test collisions with input columns.
CLASHING_NAMES = (
    "row",
    "block",
    "words",
    "bucket",
    "count",
    "cut",
    "doc",
    "draw",
    "identity",
    "rank",
    "route",
    "scan",
    "size",
    "version",
    "windows",
    "_salt",
    "a.b",
    "component_id",
    "node",
    "trusted",
)


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = rng.choice([[f"e{rng.randrange(50)}"], [], [words[index]] * 2])
        words[index : index + 1] = replacement
    return words


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_NAMES, *extra_columns)}
    )


def preserves_clashing_columns(df: DataFrame) -> bool:
    rows = df.select(*(f"`{name}`" for name in CLASHING_NAMES)).collect()
    return {value for row in rows for value in row} == {"mine"}
