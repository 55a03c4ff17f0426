"""CSV snapshots that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from pricetide.sources import filesystem
from pricetide.sources.versions import VersionedFolder

_RFC_4180_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so files are kept small.
WRITE_OPTIONS = _RFC_4180_OPTIONS | {"quoteAll": True, "maxRecordsPerFile": 1_000_000}
READ_OPTIONS = _RFC_4180_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class CsvSnapshot(VersionedFolder):
    """The latest extract of a table, as UTF-8 CSV files with headers in ``latest_folder()``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = schema

    def overwrite(self, df: DataFrame) -> None:
        df.write.options(**WRITE_OPTIONS).csv(self._next_folder())

    def read(self) -> DataFrame:
        """Read typed rows. Empty strings become null; a bad header or value fails the job."""
        reader = self.spark.read.schema(self.schema).options(**READ_OPTIONS)
        return reader.csv(filesystem.escape_glob(self.latest_folder()))

    def overwrite_checked(self, df: DataFrame) -> None:
        """Overwrite the snapshot and fail unless every row reads back with the declared schema."""
        self.overwrite(df)
        # The reader parses only the columns a query uses, so hash them all to prevent pruning.
        reloaded_df = self.read().select(
            lit(-1).alias("sign"), xxhash64("*").alias("values")
        )
        combined_df = df.select(lit(1).alias("sign")).unionByName(
            reloaded_df, allowMissingColumns=True
        )
        missing_count, _ = combined_df.agg(F.sum("sign"), F.max("values")).first()
        if missing_count:
            raise OSError(
                f"the snapshot in {self.path} loads back with {missing_count} rows too few"
            )
