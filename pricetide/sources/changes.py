"""Parse raw change records into typed price changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct, unix_micros

from pricetide.functions.fields import first_bad_field, is_sound, typed_price_fields
from pricetide.functions.utc import HOUR, micros_between
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.schemas import PRICE_COLUMNS

FEED_ORDER = ("file_name", "line_id")


def parse_changes(records: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields (all seven by default). Blank or invalid values become null."""
    typed_columns = typed_price_fields()
    return with_columns_no_pushdown(
        records, {name: typed_columns[name] for name in fields or PRICE_COLUMNS}
    )


def parse_valid_changes(records: DataFrame) -> DataFrame:
    """Parse the records and keep those whose seven fields are all valid."""
    return parse_changes(records).where(is_sound())


def with_raw_fields(records: DataFrame) -> DataFrame:
    """Copy the seven string fields into a ``raw`` struct to preserve them through parsing."""
    return records.withColumn("raw", struct(*PRICE_COLUMNS))


def get_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the raw values and rejection reason of invalid rows. Requires the ``raw`` struct."""
    reason = concat(lit("bad_"), first_bad_field())
    return parsed.where(~is_sound()).select(
        *FEED_ORDER, "raw.*", reason.alias("reason")
    )


def build_price_versions(prices: DataFrame, records: DataFrame) -> DataFrame:
    """Union stored prices with valid changes. Stored rows get a null file name and line ID."""
    stored = prices.select(*PRICE_COLUMNS)
    return stored.unionByName(parse_valid_changes(records), allowMissingColumns=True)


def newest_first(*tie_breakers: str) -> list[Column | str]:
    """Return sort keys: ``system_timestamp`` descending, then ``tie_breakers`` or feed order.

    Stored rows have null feed order columns, which sort first, so they win ties by default.
    """
    return [-unix_micros("system_timestamp"), *(tie_breakers or FEED_ORDER)]


def recording_lag() -> Column:
    """Return the microseconds the source took to record a change; may be negative on clock skew."""
    return micros_between("updated_at", "system_timestamp")


def is_slow() -> Column:
    """Return whether a change was recorded more than an hour after it was made."""
    return recording_lag() > HOUR
