"""Parse manually created CSV change files, each stored as a single string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode_outer, size, when

from pricetide.functions import csv_text
from pricetide.functions.fields import blank_to_null
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.changes import parse_changes


def with_header_check(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``header`` and a ``header_ok`` flag for an exact ``PRICE_COLUMNS`` match."""
    is_valid_header = csv_text.fields(col("header")).eqNullSafe(
        lit(list(PRICE_COLUMNS))
    )
    header = blank_to_null(csv_text.first_record(col("content")))
    return with_columns_no_pushdown(
        uploads, {"header": header}, {"header_ok": is_valid_header}
    )


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one typed row per record, with a 1-based ``record_no`` per upload.

    A record without exactly seven fields is flagged ``malformed`` and its values are null. An
    upload with no records or an invalid header (``header_ok`` is false) produces a single row with
    a null ``record_no``, so that every upload is accounted for.
    """
    records = col("records")
    fields = col("fields")
    records_if_header_ok = when(col("header_ok"), csv_text.records(col("content")))
    split_df = with_columns_no_pushdown(
        with_header_check(uploads), {"records": records_if_header_ok}
    )
    passthrough_cols = [
        name
        for name in split_df.columns
        if name not in ("content", "header", "records")
    ]
    data_records = F.slice(records, 2, size(records))
    exploded_df = split_df.select(
        *passthrough_cols, posexplode_outer(data_records).alias("place", "record")
    )

    field_count_ok = size(fields) == len(PRICE_COLUMNS)
    raw_df = with_columns_no_pushdown(
        exploded_df, {"fields": csv_text.fields(col("record"))}
    ).select(
        *passthrough_cols,
        (col("place") + 1).alias("record_no"),
        (isnotnull("record") & ~field_count_ok).alias("malformed"),
        *(
            when(field_count_ok, fields[i]).alias(name)
            for i, name in enumerate(PRICE_COLUMNS)
        ),
    )
    return parse_changes(raw_df)
