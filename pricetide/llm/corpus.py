"""Read corpus tables and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources import filesystem

TABLES = "documents", "embeddings", "labels", "pages"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(
        filesystem.escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, name)
