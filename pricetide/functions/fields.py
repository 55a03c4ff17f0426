"""Strict parsers for string fields. Each returns null for blank or malformed input.

Spark's built-in casts accept far more than the feed's formats (timestamps without an offset, bare
years, non-ASCII digits), so every cast here is guarded by a format check.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    regexp_replace,
    translate,
    when,
)

from pricetide.schemas import PRICE_TYPE, PRICE_COLUMNS

_HYPHENATED_UUID_PATTERN = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)
_UUID_BODY_PATTERN = rf"(?:{_HYPHENATED_UUID_PATTERN}|[0-9a-f]{{32}})"
_UUID_PATTERN = rf"(?i)\A(?:{_UUID_BODY_PATTERN}|\{{{_UUID_BODY_PATTERN}\}})\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID (any case, hyphens and braces optional) to lowercase 8-4-4-4-12 form."""
    digits = translate(text, "ABCDEF{}-", "abcdef")
    normalized = regexp_replace(
        digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(text.rlike(rf"\A{_HYPHENATED_UUID_PATTERN}\z"), text).when(
        text.rlike(_UUID_PATTERN), normalized
    )


def is_number(text: Column) -> Column:
    """Return true for ASCII digits with optional sign, point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero. Return null on overflow."""
    # The decimal cast treats 0e99 as an overflow and takes minutes on 1e-99999999.
    is_near_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(text.try_cast("double")) < 1e-40
    )
    return when(
        is_number(text), when(is_near_zero, "0").otherwise(text).try_cast(decimal_type)
    )


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an explicit offset of at most 18 hours."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


@cache
def typed_price_fields() -> Mapping[str, Column]:
    """Return the parsing expression for each of the seven string columns of a price record."""
    return {
        "id": canonical_uuid(col("id")),
        "item": blank_to_null(col("item")),
        "price": parse_decimal(col("price"), PRICE_TYPE),
        "currency": blank_to_null(col("currency")),
        "created_at": instant(col("created_at")),
        "updated_at": instant(col("updated_at")),
        "system_timestamp": instant(col("system_timestamp")),
    }


@cache
def is_sound() -> Column:
    """Return true if all seven columns of a parsed price record are non-null."""
    return reduce(and_, (isnotnull(name) for name in PRICE_COLUMNS))


@cache
def first_bad_field() -> Column:
    """Return the name of the first null column of a parsed price record, or null if none."""
    return coalesce(*(when(isnull(name), name) for name in PRICE_COLUMNS))
