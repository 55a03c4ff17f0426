"""Data quality reports on invalid, failed and missing exchange-rate service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from pricetide.functions.utc import HOUR, micros_between
from pricetide.operators.skew import lookup_join
from pricetide.schemas import PAIR_COLUMNS
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    parse_currency_entries,
    validate_responses,
    extract_quotes,
    parse_rate_entries,
    filter_valid,
)
from pricetide.sources.scratch import checkpoint_rows


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Find failed rate responses, flagging whether another attempt in the same run succeeded."""
    request_key = ["run_id", "base_currency"]
    columns = ("response_id", *request_key, "status", col("failure").alias("reason"))
    validated = checkpoint_rows(validate_responses(responses).select(*columns))
    is_recovered = count("reason").between(1, count("*") - 1).alias("recovered")
    recovered = validated.groupBy(*request_key).agg(is_recovered).where("recovered")
    failed = validated.where("reason IS NOT NULL")
    joined = lookup_join(
        failed, recovered, request_key, row_id="response_id", how="left"
    )
    return joined.select(*validated.columns, "recovered").fillna({"recovered": False})


def find_stale_pairs(
    responses: DataFrame, rates: DataFrame, prices: DataFrame, max_age_hours: int = 72
) -> DataFrame:
    """Find stored or quoted pairs with no recent quote, as of the latest request overall."""
    quoted = extract_quotes(responses).select(
        *PAIR_COLUMNS, "fetched_at", lit(False).alias("is_stored")
    )
    stored = rates.select(*PAIR_COLUMNS, lit(True).alias("is_stored"))
    pairs = (
        quoted.unionByName(stored, allowMissingColumns=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.max("fetched_at").alias("last_quoted_at"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    latest_fetched_at = responses.agg(F.max("fetched_at")).scalar()
    pairs_with_age = pairs.withColumn(
        "age", micros_between("last_quoted_at", latest_fetched_at)
    )
    stale = pairs_with_age.where(isnull("age") | (col("age") > max_age_hours * HOUR))
    item_counts = prices.groupBy(col("currency").alias("base_currency")).count()
    return stale.join(item_counts, "base_currency", "left").select(
        *PAIR_COLUMNS,
        "last_quoted_at",
        expr(f"age DIV {HOUR}").alias("age_hours"),
        "is_stored",
        zeroifnull("count").alias("item_count"),
    )


def build_response_inventory(
    currency_responses: DataFrame, rate_responses: DataFrame
) -> DataFrame:
    """List all currency and rate responses with their counts of valid entries or quotes."""

    def add_counts(
        kind: str, responses: DataFrame, entries: DataFrame, join_key: str
    ) -> DataFrame:
        counts = entries.groupBy(join_key).count()
        return responses.join(counts, join_key, "left").withColumn("kind", lit(kind))

    inventory = add_counts(
        "list",
        currency_responses,
        filter_valid(parse_currency_entries(currency_responses)),
        "run_id",
    ).unionByName(
        add_counts(
            "rates", rate_responses, extract_quotes(rate_responses), "response_id"
        ),
        allowMissingColumns=True,
    )
    columns = (
        "run_id",
        "response_id",
        "base_currency",
        "fetched_at",
        "status",
        "body",
        "delivery",
    )
    return inventory.select("kind", *columns, zeroifnull("count").alias("valid_count"))


def currency_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each currency list entry with its values if valid, or its rejection reason."""
    entries = parse_currency_entries(Dataset(spark, data_dir).currency_responses)
    value_cols = (
        when(isnull("reject_reason"), col(c)).alias(c) for c in ("name", "symbol")
    )
    return entries.select("run_id", "code", *value_cols, "reject_reason")


def rate_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rate in a usable response with its exact value or its rejection reason."""
    entries = parse_rate_entries(Dataset(spark, data_dir).rate_responses)
    return entries.where("target_currency IS NOT NULL").select(
        "response_id",
        "target_currency",
        "base_currency",
        "exchange_rate",
        "reject_reason",
    )


def failed_base_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate requests that returned no usable data, with the failure reason."""
    return find_failed_requests(Dataset(spark, data_dir).rate_responses)


def stale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs with no quote for over 72 hours, with the item count for each base currency."""
    dataset = Dataset(spark, data_dir)
    return find_stale_pairs(dataset.rate_responses, dataset.rates, dataset.prices)
