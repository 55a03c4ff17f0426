"""Table versions bucketed by key, so Spark can join on that key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each version is registered as an external
table. The folder name encodes the bucket count, which lets any session re-register it.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetide.sources.versions import Version

_GLOB_PATHS_OPTION = "__globPaths__"


class Database:
    """A warehouse's database in the Spark catalog."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"not a plain database name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = location

    def create_if_absent(self) -> None:
        location = _quote_sql_string(self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}")

    def write_buckets(
        self, df: DataFrame, folder: str, key: Sequence[str], num_buckets: int
    ) -> None:
        self.create_if_absent()
        writer = (
            df.write.format("parquet")
            .bucketBy(num_buckets, *key)
            .option("path", folder)
        )
        writer.option(_GLOB_PATHS_OPTION, False).saveAsTable(self._table_of(folder))

    def registered(
        self, version: Version, schema: StructType, key: Sequence[str]
    ) -> str:
        """Register a bucketed version in the catalog if needed and return its table name."""
        table_name = self._table_of(version.folder)
        if not self.spark.catalog.tableExists(table_name):
            self.create_if_absent()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
                f" OPTIONS ('{_GLOB_PATHS_OPTION}' = 'false')"
                f" CLUSTERED BY ({', '.join(key)}) INTO {version.buckets} BUCKETS"
                f" LOCATION {_quote_sql_string(version.folder)}"
            )
        return table_name

    def _table_of(self, folder: str) -> str:
        return f"{self.name}.version_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
