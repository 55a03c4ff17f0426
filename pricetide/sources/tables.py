"""Append, upsert and overwrite operations on plain Parquet, where Spark has no ``MERGE``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, isnull, lit, row_number, when
from pyspark.sql.types import StructType

from pricetide.operators.constraints import enforce_not_null
from pricetide.operators.keyed import upsert
from pricetide.sources import filesystem
from pricetide.sources.buckets import Database
from pricetide.sources.scratch import create_small_dataframe
from pricetide.sources.versions import BASE, OVERLAY, Version, VersionedFolder

_ADOPTED = "adopted"
_IS_EMPTY = "_partition_is_empty"
_BUCKET_BYTES = 256 << 20


class _ParquetTable(VersionedFolder):
    """A versioned Parquet table, optionally partitioned by the date column ``day`` for pruning."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.day = day

    def create_if_absent(self) -> None:
        if not self.exists():
            self._write(create_small_dataframe(self.spark, self.schema), BASE)

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table, if absent, by referencing existing Parquet data in place."""
        if not self.exists():
            folder = self._next_folder(_ADOPTED)
            location = filesystem.qualify_path(self.spark, parquet_path)
            filesystem.write_text(self.spark, f"{folder}/location", location)
            self._complete(folder)

    def _write(self, df: DataFrame, label: str) -> None:
        df = df.to(self.schema)
        partition_cols = [self.day] if self.day else []
        writer = (
            df.hint("rebalance", self.day) if partition_cols else df
        ).write.partitionBy(*partition_cols)
        writer.parquet(self._next_folder(label))

    def _location(self, version: Version) -> str:
        if version.label == _ADOPTED:
            return filesystem.read_text(self.spark, f"{version.folder}/location")
        return version.folder

    def _scan(self, *versions: Version) -> DataFrame:
        if not versions:
            return create_small_dataframe(self.spark, self.schema)
        paths = (
            filesystem.escape_glob(self._location(version)) for version in versions
        )
        # Without this option, Spark rejects date partitions under different base paths.
        reader = self.spark.read.schema(self.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).to(self.schema)


class AppendTable(_ParquetTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        return self._scan(*self._current())

    def append(self, df: DataFrame) -> None:
        self._write(df, "rows")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if ``batch_id`` is already committed."""
        if not self._batch(batch_id):
            self._write(df, f"batch-{batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows appended by a micro-batch, or an empty DataFrame for an unknown batch."""
        return self._scan(*self._batch(batch_id))

    def compact(self) -> None:
        """Rewrite all rows as one version to keep file listing fast on long-lived tables."""
        self._write(self.read(), BASE)

    def superseded(self) -> list[str]:
        # Retain the latest micro-batch so a restarted stream can tell what it already committed.
        batch_folders = [
            v.folder for v in self.versions() if v.label.startswith("batch-")
        ]
        return [
            folder
            for folder in super().superseded()
            if folder not in batch_folders[-1:]
        ]

    def _batch(self, batch_id: int) -> list[Version]:
        return [
            version
            for version in self.versions()
            if version.label == f"batch-{batch_id}"
        ]


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key: a base plus one overlay of all later changes.

    An upsert rewrites only the overlay. The table is compacted into a new base once the cumulative
    overlay size reaches the base size, so compaction never costs more than the preceding upserts.

    Given a ``database``, both are bucketed by key, so reads never shuffle the base. A base created
    by ``adopt`` or ``replace`` is bucketed on the first upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        required: Sequence[str] = (),
        database: Database | None = None,
        day: str | None = None,
    ):
        super().__init__(spark, path, schema, day)
        self.key = list(key)
        self.required = [*key, *required]
        self._database = database
        self._sizes: dict[Version, int] = {}

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table. ``key_filter`` is applied to each scan and must use only key columns."""
        current = self._current()
        if len(current) < 2:
            return key_filter(self._scan(*current))
        base_df, overlay_df = (
            key_filter(self._scan(version)) for version in (current[0], current[-1])
        )
        return upsert(base_df, overlay_df, self.key)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(df, BASE)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update rows by key from ``updates_df``, which must have unique keys."""
        current = self._current()
        base, overlays = current[:1], current[1:]
        can_overlay = base and (base[0].buckets or not self._database)
        if can_overlay and self._bytes(*overlays) < self._bytes(*base):
            self._merge(
                self._scan(*overlays[-1:]), updates_df, OVERLAY, base[0].buckets
            )
        else:
            num_buckets = (
                self._buckets_for(*base, *overlays[-1:]) if self._database else 0
            )
            self._merge(self.read(), updates_df, BASE, num_buckets)

    def _buckets_for(self, *versions: Version) -> int:
        """Return a bucket count sized for both the stored data and the session's parallelism."""
        parallelism = self.spark.sparkContext.defaultParallelism
        shuffle_partitions = int(
            self.spark.conf.get("spark.sql.shuffle.partitions", None) or 0
        )
        return max(
            parallelism, shuffle_partitions, self._bytes(*versions) // _BUCKET_BYTES
        )

    def _merge(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        label: str,
        num_buckets: int,
    ) -> None:
        updates_df = updates_df.to(self.schema)
        if not num_buckets:
            self._write(upsert(existing_df, updates_df, self.key), label)
            return
        # The bucketing shuffle also co-locates each key's old and new rows for deduplication.
        combined_df = updates_df.withColumn("_age", lit(0)).union(
            existing_df.withColumn("_age", lit(1))
        )
        rank = row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        ranked_df = combined_df.repartition(num_buckets, *self.key).withColumn(
            "_age", rank
        )
        self._write(ranked_df.where("_age = 1").drop("_age"), label, num_buckets)

    def _write(self, df: DataFrame, label: str, num_buckets: int = 0) -> None:
        df = enforce_not_null(df, self.required)
        if num_buckets:
            self._database.write_buckets(
                df, self._next_folder(label, num_buckets), self.key, num_buckets
            )
        else:
            super()._write(df, label)

    def _scan(self, *versions: Version) -> DataFrame:
        if versions and versions[0].buckets:
            return self.spark.table(self._relation(*versions))
        return super()._scan(*versions)

    def _relation(self, version: Version) -> str:
        """Return the SQL table reference for a version."""
        if version.buckets:
            return self._database.registered(version, self.schema, self.key)
        return "parquet.`{}`".format(
            filesystem.escape_glob(self._location(version)).replace("`", "``")
        )

    def _bytes(self, *versions: Version) -> int:
        for version in set(versions) - self._sizes.keys():
            self._sizes[version] = filesystem.size(self.spark, self._location(version))
        return sum(self._sizes[version] for version in versions)


class CatalogTable(KeyedTable):
    """A keyed table exposed to SQL users through a catalog view that is refreshed on each write.

    ``lineage_schema`` declares metadata columns that are stored but excluded from the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view_name: str,
        columns: str,
        key: Sequence[str],
        required: Sequence[str],
        lineage_schema: str,
        database: Database | None = None,
    ):
        super().__init__(
            spark, path, f"{columns}, {lineage_schema}", key, required, database
        )
        self.view_name = view_name
        self._columns = columns
        self._shown: list[Version] = []

    def is_published(self) -> bool:
        return self.spark.catalog.tableExists(self.view_name)

    def publish(self) -> None:
        """Create the view, or point it at the table's current files."""
        self.create_if_absent()
        current = self._current()
        is_published = self.is_published()
        if is_published and current == self._shown:
            return
        base, *overlays = current
        select_clause = (
            f"SELECT {', '.join(StructType.fromDDL(self._columns).names)} FROM"
        )
        query = f"{select_clause} {self._relation(base)}"
        if overlays:
            overlay = self._relation(overlays[-1])
            query += f" ANTI JOIN {overlay} USING ({', '.join(self.key)})"
            query += f" UNION ALL {select_clause} {overlay}"
        self.spark.sql(
            f"{'ALTER' if is_published else 'CREATE'} VIEW {self.view_name} AS {query}"
        )
        self._shown = current

    def _write(self, df: DataFrame, label: str, num_buckets: int = 0) -> None:
        super()._write(df, label, num_buckets)
        if self.is_published():
            self.publish()


class PartitionedTable(VersionedFolder):
    """A table partitioned by one column, whose partitions can be read or overwritten separately."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.column = partition_col

    def replace(self, df: DataFrame) -> None:
        self._write(df, BASE)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, OVERLAY)

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column benefit from partition pruning."""
        df = create_small_dataframe(self.spark, self.schema)
        seen = set()
        for version in reversed(self._current()):
            partitions = {
                e.name
                for e in filesystem.entries(self.spark, version.folder)
                if e.is_folder
            }
            if partitions - seen:
                df = df.unionByName(self._scan(version.folder, partitions - seen))
            seen |= partitions
        return df

    def _write(self, df: DataFrame, label: str) -> None:
        # Spark writes empty strings to the null partition, so add a flag to distinguish them.
        flagged_df = df.withColumn(_IS_EMPTY, col(self.column).cast("string") == "")
        flagged_df.write.partitionBy(self.column).parquet(self._next_folder(label))

    def _scan(self, folder: str, partitions: set[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_IS_EMPTY, "boolean")
        paths = (
            filesystem.escape_glob(f"{folder}/{partition}") for partition in partitions
        )
        df = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        empty_or_null = when(col(_IS_EMPTY), "").try_cast(schema[self.column].dataType)
        null_partition_df = df.where(isnull(self.column)).withColumn(
            self.column, empty_or_null
        )
        return (
            df.where(isnotnull(self.column))
            .unionByName(null_partition_df)
            .drop(_IS_EMPTY)
        )
