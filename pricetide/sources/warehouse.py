"""The storage root for all job output: tables, reports, snapshots and streaming state."""

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.sources import filesystem, scratch
from pricetide.sources.buckets import Database
from pricetide.sources.snapshots import CsvSnapshot
from pricetide.sources.tables import (
    AppendTable,
    CatalogTable,
    KeyedTable,
    PartitionedTable,
)
from pricetide.sources.versions import VersionedFolder


class Warehouse:
    """A file-based warehouse. Any session that opens the same root sees the same state.

    ``database`` names the catalog database for published views. By default it is derived from
    the root, so that two warehouses never replace each other's views.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"pricetide_{digest[:12]}"
        self.catalog = Database(spark, self.database, self.path("catalog"))

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    @cached_property
    def currencies(self) -> CatalogTable:
        """Currencies by code, with the refresh runs, if any, that added each and last set its name."""
        run_type = "struct<fetched_at: timestamp, run_id: bigint>"
        lineage = f"listed_since {run_type}, named_in {run_type}"
        return self._catalog_table(
            "currencies", schemas.CURRENCIES, ["code"], ["name"], lineage
        )

    @cached_property
    def rates(self) -> CatalogTable:
        """Rates by currency pair, in target units per base unit, with their source response."""
        name = "currency_conversion_rates"
        lineage = "fetched_at timestamp, run_id bigint, response_id bigint"
        return self._catalog_table(
            name, schemas.RATES, schemas.PAIR_COLUMNS, ["exchange_rate"], lineage
        )

    @cached_property
    def prices(self) -> CatalogTable:
        """Prices by item, with their load number and source file, line or upload."""
        lineage = "load_no int, file_name string, line_id bigint, upload_id bigint"
        required = schemas.PRICE_COLUMNS
        return self._catalog_table(
            "item_prices", schemas.PRICES, ["id"], required, lineage, self.catalog
        )

    @cached_property
    def checkpoints(self) -> AppendTable:
        """The log of ingestion high-water marks, each with its source file."""
        return self.log(
            "ingestion_checkpoints", f"{schemas.CHECKPOINTS}, file_name string"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        day: str | None = None,
    ) -> KeyedTable:
        """Return a table partitioned by the key column ``day`` if given, else bucketed by key."""
        database = None if day else self.catalog
        return KeyedTable(
            self.spark, self.path(name), schema, key, database=database, day=day
        )

    def log(
        self, name: str, schema: StructType | str, day: str | None = None
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema, day)

    def partitioned(
        self, name: str, schema: StructType, partition_col: str
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), schema, partition_col)

    def snapshot(self, name: str, schema: StructType | str) -> CsvSnapshot:
        return CsvSnapshot(self.spark, self.path(f"snapshots/{name}"), schema)

    def store(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Create or replace a table with ``df`` and read it back."""
        table = self.table(name, df.schema, key)
        table.replace(df)
        return table.read()

    def report(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Append ``df`` to the report ``name`` with a ``reported_at`` timestamp.

        Rows whose ``key`` is already in the report are skipped, so reruns add no duplicates.
        """
        report_df = df.withColumn("reported_at", current_timestamp())
        table = self.log(f"reports/{name}", report_df.schema)
        if key and table.exists():
            existing_keys = table.read().select(struct(*key).alias("_known"))
            report_df = report_df.join(
                existing_keys, struct(*key) == col("_known"), "left_anti"
            )
        table.append(report_df)

    def has_report(self, name: str) -> bool:
        return self.next_report_number(name) > 1

    def read_report(self, name: str) -> DataFrame:
        """Return the report's rows from all runs."""
        latest_folder = VersionedFolder(
            self.spark, self.path(f"reports/{name}")
        ).latest_folder()
        schema = self.spark.read.parquet(filesystem.escape_glob(latest_folder)).schema
        return self.log(f"reports/{name}", schema).read()

    def next_report_number(self, name: str) -> int:
        return VersionedFolder(self.spark, self.path(f"reports/{name}")).next_number()

    def _catalog_table(self, name: str, *table_args) -> CatalogTable:
        return CatalogTable(
            self.spark, self.path(name), f"{self.database}.{name}", *table_args
        )
