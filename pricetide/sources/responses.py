"""Parse and validate the raw JSON responses from the exchange-rate service.

Parsing and validation are row-level, need no shuffle, and support both batch and streaming input.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    transform_values,
    when,
)

from pricetide.functions import json_text
from pricetide.functions.fields import parse_decimal, is_number
from pricetide.operators.keyed import last_per_key
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.schemas import NOK, PAIR_COLUMNS, RATE_TYPE, RATE_COLUMNS

QUOTE_ORDER = ("fetched_at", "response_id")


def parse_currency_entries(responses: DataFrame) -> DataFrame:
    """Return one row per entry in each currency list, regardless of response status.

    ``reject_reason`` is null for a valid entry: an object with a string ``name`` and a ``symbol``
    that is present and a string or null. ``name`` and ``symbol`` are null unless they are strings.
    """
    parsed_df = with_columns_no_pushdown(
        responses, {"entries": map_entries(_parse_body_members())}
    )
    exploded_df = parsed_df.select("run_id", "fetched_at", inline(_distinct_entries()))
    validated_df = with_columns_no_pushdown(
        exploded_df, *_currency_checks()
    ).withColumnRenamed("key", "code")
    return validated_df.select(
        "run_id", "fetched_at", "code", "name", "symbol", "reject_reason"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate rate responses, adding a ``failure`` column that is null for valid ones.

    A valid response has its rates either in ``flat_rates`` or as JSON member text in ``rates``.
    """
    return with_columns_no_pushdown(responses, *_response_checks()).drop(
        "body", "members"
    )


def extract_rate_texts(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per rate, with the raw value in ``rate_text``.

    An invalid response produces one row with its ``failure`` and a null ``target_currency``.
    """
    passthrough_cols = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    rate_entries = inline_outer(_distinct_entries()).alias(
        "target_currency", "rate_text"
    )
    parsed_df = with_columns_no_pushdown(
        validate_responses(responses), {"entries": _all_rate_texts()}
    )
    return parsed_df.select(*passthrough_cols, "failure", rate_entries).where(
        "failure IS NOT NULL OR target_currency IS NOT NULL"
    )


def parse_rate_entries(responses: DataFrame) -> DataFrame:
    """Parse each ``extract_rate_texts`` row into an exact ``exchange_rate`` or a ``reject_reason``.

    An invalid response produces a single row with its failure as the reject reason.
    """
    typed_df = with_columns_no_pushdown(
        extract_rate_texts(responses), {"exchange_rate": _typed_rate()}
    )
    return typed_df.withColumns(_rate_checks()).drop("failure", "rate_text")


def filter_valid(entries: DataFrame) -> DataFrame:
    """Return the currency or rate entries that passed validation."""
    return entries.where("reject_reason IS NULL").drop("reject_reason")


def filter_rejected(entries: DataFrame) -> DataFrame:
    return entries.where("reject_reason IS NOT NULL")


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Return all valid rates from valid responses."""
    return filter_valid(parse_rate_entries(responses))


def extract_quotes_to(responses: DataFrame, target: str = NOK) -> DataFrame:
    """Return quotes for one target currency, casting only that rate and avoiding an explode."""
    typed_df = with_columns_no_pushdown(
        validate_responses(responses),
        {"rate_text": _rate_text_for_target(target)},
        {"exchange_rate": _typed_rate()},
    )
    quotes = typed_df.where("exchange_rate > 0").withColumn(
        "target_currency", lit(target)
    )
    return quotes.drop("status", "flat_rates", "rates", "failure", "rate_text")


def build_run_rate_matrices(responses: DataFrame) -> DataFrame:
    """Return the latest quote per run and currency pair, excluding same-currency pairs.

    Each run has at most one row per pair, regardless of how often it was retried.
    """
    cross_quotes = extract_quotes(responses).where("base_currency != target_currency")
    return last_per_key(cross_quotes, ["run_id", *PAIR_COLUMNS], QUOTE_ORDER).select(
        "run_id", *RATE_COLUMNS
    )


# The expressions below are cached because building them takes hundreds of JVM calls.


@cache
def _parse_body_members() -> Column:
    return json_text.parse_object(col("body"))


@cache
def _distinct_entries() -> Column:
    return json_text.deduplicate_entries(col("entries"))


@cache
def _currency_checks() -> tuple[dict[str, Column], ...]:
    entry = col("entry")
    name = json_text.as_string(col("name"))
    symbol = json_text.as_string(col("symbol"))
    reason = (
        when(entry.isNull(), "not_object")
        .when(name.isNull(), "bad_name")
        .when(~map_contains_key(entry, "symbol"), "missing_symbol")
        .when(isnotnull("symbol") & symbol.isNull(), "bad_symbol")
    )
    return (
        {"entry": json_text.as_object(col("value"))},
        {
            "name": json_text.get_member(entry, "name"),
            "symbol": json_text.get_member(entry, "symbol"),
        },
        {"name": name, "symbol": symbol, "reject_reason": reason},
    )


@cache
def _response_checks() -> tuple[dict[str, Column], ...]:
    status = col("status")
    is_flat = isnotnull("flat_rates")
    failure = (
        when(is_flat | json_text.is_object(col("rates")), None)
        .when(status.isNull(), "no_answer")
        .when(status != 200, "bad_status")
        .when(isnull("members"), "bad_json")
        .otherwise("no_rates")
    )
    return (
        {
            "flat_rates": when(
                status == 200, json_text.flatten_object(col("body"), "rates")
            )
        },
        {"members": when((status == 200) & ~is_flat, _parse_body_members())},
        {"rates": json_text.get_member(col("members"), "rates")},
        {"failure": failure},
    )


@cache
def _all_rate_texts() -> Column:
    members = json_text.as_object(col("rates"))
    rate_texts = transform_values(members, lambda _, value: json_text.as_text(value))
    return coalesce(
        json_text.parse_flat_entries(col("flat_rates")), map_entries(rate_texts)
    )


@cache
def _rate_text_for_target(target: str) -> Column:
    member = json_text.get_member(json_text.as_object(col("rates")), target)
    return coalesce(
        json_text.get_flat_member(col("flat_rates"), target), json_text.as_text(member)
    )


@cache
def _typed_rate() -> Column:
    return parse_decimal(col("rate_text"), RATE_TYPE)


@cache
def _rate_checks() -> dict[str, Column]:
    rate_text = col("rate_text")
    rate = col("exchange_rate")
    reason = (
        when(rate > 0, None)
        .when(rate_text.isNull(), "null_rate")
        .when(~is_number(rate_text), "not_number")
        .when(rate.isNotNull() | ltrim(rate_text).startswith("-"), "not_positive")
        .otherwise("too_large")
    )
    return {
        "reject_reason": coalesce("failure", reason),
        "exchange_rate": when(rate > 0, rate),
    }
