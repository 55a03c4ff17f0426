"""Loads that process the full change history at once instead of file by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from pricetide.operators.keyed import first_per_key
from pricetide.plans.checkpoint_log import get_stored_watermark
from pricetide.plans.price_load import merge_prices
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.changes import FEED_ORDER, newest_first, parse_valid_changes
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse


def backfill_prices(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge all valid changes by latest version, without reading or advancing the watermark."""
    merge_prices(warehouse, parse_valid_changes(records), FEED_ORDER)


def stage_pending_changes(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Reload and return the staging table with each id's latest valid change past the watermark."""
    watermark = get_stored_watermark(warehouse.checkpoints.read())
    pending = parse_valid_changes(records).where(unix_micros("updated_at") > watermark)
    latest_changes = first_per_key(pending, ["id"], newest_first()).select(
        *PRICE_COLUMNS
    )
    return warehouse.store("item_prices_staging", latest_changes, ["id"])


def guarded_price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices after a full backfill, which recovers changes dropped by the watermark."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    backfill_prices(warehouse, dataset.price_changes)
    return warehouse.prices.read().select(*PRICE_COLUMNS, "line_id")


def price_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending changes into the staging table and return it, ready for an upsert."""
    dataset = Dataset(spark, data_dir)
    return stage_pending_changes(dataset.fresh_warehouse(), dataset.price_changes)
