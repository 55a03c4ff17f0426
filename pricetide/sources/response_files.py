"""Read exchange-rate service responses that a fetcher has landed as UTF-8 JSON Lines files.

Each line is one object with ``run_id``, ``fetched_at`` (ISO 8601 with an offset), ``status`` and
the response ``body`` as a string. Rate responses also have ``response_id`` and ``base_currency``;
a response without them is a currency list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    replace,
    url_decode,
    when,
)

from pricetide.functions.fields import instant
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.sources import filesystem

_LINE_SCHEMA = (
    "response_id bigint, run_id bigint, base_currency string, fetched_at string, status int, "
    "body string, _corrupt_record string"
)


def read_responses(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per non-blank line, with its ``file_name`` and a ``defect`` if it is invalid."""
    lines = spark.read.text([filesystem.escape_glob(path) for path in paths]).where(
        "trim(value) != ''"
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    parsed = with_columns_no_pushdown(
        lines.select("value", file_name.alias("file_name")),
        {"line": from_json("value", _LINE_SCHEMA)},
    )
    fetched_at = instant(col("fetched_at"))
    responses = parsed.select("file_name", "line.*").withColumn(
        "fetched_at", fetched_at
    )
    has_missing_field = (
        isnull("run_id")
        | isnull("fetched_at")
        | (isnull("response_id") != isnull("base_currency"))
    )
    defect = when(isnotnull("_corrupt_record"), "bad_json").when(
        has_missing_field, "missing_field"
    )
    return responses.withColumn("defect", defect).drop("_corrupt_record")
