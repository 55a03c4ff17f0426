"""A folder of input tables, each a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.sources import filesystem
from pricetide.sources.tables import AppendTable, KeyedTable
from pricetide.sources.warehouse import Warehouse

RAW_INPUT = {
    "price_changes": schemas.PRICE_CHANGES,
    "price_uploads": schemas.PRICE_UPLOADS,
    "currency_responses": schemas.CURRENCY_RESPONSES,
    "rate_responses": schemas.RATE_RESPONSES,
}
STORED_STATE = {
    "item_prices": schemas.PRICES,
    "currencies": schemas.CURRENCIES,
    "currency_conversion_rates": schemas.RATES,
    "ingestion_checkpoints": schemas.CHECKPOINTS,
}
TABLES = RAW_INPUT | STORED_STATE

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum compressed input size whose parsing cost justifies a separate task.
_MIN_BYTES_PER_TASK = {
    "price_changes": 512 << 10,
    "price_uploads": 128 << 10,
    "currency_responses": 8 << 10,
    "rate_responses": 64 << 10,
}


class Dataset:
    """Four raw input tables and the four stored state tables they apply to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def price_changes(self) -> DataFrame:
        return self.read("price_changes")

    @property
    def price_uploads(self) -> DataFrame:
        return self.read("price_uploads")

    @property
    def currency_responses(self) -> DataFrame:
        return self.read("currency_responses")

    @property
    def rate_responses(self) -> DataFrame:
        return self.read("rate_responses")

    @property
    def prices(self) -> DataFrame:
        return self.read("item_prices")

    @property
    def currencies(self) -> DataFrame:
        return self.read("currencies")

    @property
    def rates(self) -> DataFrame:
        return self.read("currency_conversion_rates")

    @property
    def checkpoints(self) -> DataFrame:
        return self.read("ingestion_checkpoints")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(TABLES[name]).parquet(
            filesystem.escape_glob(self.path(name))
        )
        return self._spread(df, name)

    def stream(self, name: str, batch_bytes: int | None = 256 << 30) -> DataFrame:
        """Read the table as a file stream, limiting micro-batches to ``batch_bytes`` if set."""
        reader = self.spark.readStream.schema(TABLES[name]).options(
            **filesystem.ANY_FILE_AGE
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # File streams require a folder or glob; the braces make this work for a single file too.
        pattern = f"{filesystem.escape_glob(self.folder)}/{{{name}.parquet}}"
        return self._spread(reader.parquet(pattern), name)

    def offered_to(self, warehouse: Warehouse) -> dict[str, AppendTable | KeyedTable]:
        """Return the missing warehouse tables that this dataset can seed, keyed by name."""
        tables = (
            warehouse.prices,
            warehouse.currencies,
            warehouse.rates,
            warehouse.checkpoints,
        )
        return {
            name: table
            for name, table in zip(STORED_STATE, tables, strict=True)
            if not table.exists() and filesystem.exists(self.spark, self.path(name))
        }

    def seed(self, warehouse: Warehouse) -> Warehouse:
        """Seed missing warehouse tables from this dataset, which is assumed to be valid."""
        for name, table in self.offered_to(warehouse).items():
            table.adopt(self.path(name))
        return warehouse

    def fresh_warehouse(self) -> Warehouse:
        """Create a warehouse seeded from the stored state. The dataset is never modified."""
        return self.seed(Warehouse.fresh(self.spark))

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition raw input that is expensive to parse but too small for Spark to split."""
        if name not in RAW_INPUT:
            return df
        size_bytes = filesystem.size(self.spark, self.path(name))
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_TASK[name],
        )
        num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
        id_column = df.columns[0]
        return (
            df.repartition(num_tasks, id_column) if num_tasks >= 2 * num_splits else df
        )
