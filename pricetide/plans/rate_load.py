"""Refresh the exchange-rate table from landed rate responses.

Each run stages quotes for the valid base currencies in its own currency list. The quotes load
atomically: a duplicate pair, or a code missing from the currency table after that run's currency
load, fails the whole batch. The currency table records the run that added each code, so all runs
can be validated at once and replays give the same outcome.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from pricetide.functions.utc import utc_date
from pricetide.operators.conversion import with_orphan_flag
from pricetide.operators.keyed import (
    last_per_key,
    filter_new_or_updated_rows,
    upsert,
    anti_join_keys,
)
from pricetide.operators.skew import lookup_join
from pricetide.plans.currency_load import (
    RUN_ORDER,
    CurrencyLists,
    build_currency_upserts,
    refresh_currencies,
)
from pricetide.schemas import PAIR_COLUMNS, RATE_COLUMNS, RATES
from pricetide.session import run_concurrently
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    extract_quotes,
    parse_rate_entries,
    filter_rejected,
    filter_valid,
)
from pricetide.sources.scratch import measured, materialize_split
from pricetide.sources.warehouse import Warehouse

RATE_SNAPSHOT = "currency_conversion_rates"
RATE_RUNS = "rate_runs"
REJECTED_RATES = "rejected_rates"
OUTCOME_COLUMNS = (
    "run_id",
    "valid_currencies",
    "currency_status",
    "staged_rates",
    "rate_status",
)
_TYPICAL_QUOTES_PER_RESPONSE = 30


def filter_requested_responses(
    currency_lists: CurrencyLists, responses_df: DataFrame
) -> DataFrame:
    """Return the rate responses whose base is a valid entry in their run's currency list.

    ``fetched_at`` is replaced with the run's timestamp, since the load orders by run. ``retried``
    flags bases with several HTTP 200 responses in a run, the only source of duplicate pairs.
    """
    valid_bases_df = currency_lists.staged().select(
        *RUN_ORDER, col("code").alias("base_currency")
    )
    statuses_df = responses_df.select("run_id", "base_currency", "status")
    bases_df = (
        valid_bases_df.unionByName(statuses_df, allowMissingColumns=True)
        .groupBy("run_id", "base_currency")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            (count_if(col("status") == 200) > 1).alias("retried"),
        )
        .where("fetched_at IS NOT NULL")
    )
    return lookup_join(
        responses_df.drop("fetched_at"),
        bases_df,
        ["run_id", "base_currency"],
        row_id="response_id",
        row_weight=_TYPICAL_QUOTES_PER_RESPONSE,
    )


def _was_listed() -> Column:
    """Check that a currency existed as of a rate's run, or exists now if ``fetched_at`` is null."""
    added_after_run = isnotnull("fetched_at") & (
        col("listed_since") > struct(*RUN_ORDER)
    )
    return (col("code") != "") & ~added_after_run.eqNullSafe(True)


def with_listing_check(staged_df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Add ``is_orphan``, flagging rates with a code not in the currency table as of their run."""
    return with_orphan_flag(
        staged_df, currencies_df.select("code", "listed_since"), _was_listed()
    )


def find_unknown_codes(staged_df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Return each run's staged codes missing from the refreshed currency table as of that run."""
    code_refs_df = staged_df.select(
        *RUN_ORDER, posexplode(array(*PAIR_COLUMNS)).alias("side", "code")
    ).join(currencies_df.withColumn("is_known", lit(True)), "code", "left")
    unknown_df = code_refs_df.where(isnull("is_known") | ~_was_listed())
    return unknown_df.groupBy("run_id", "code").agg(
        count_if(col("side") == 0).alias("as_base"),
        count_if(col("side") == 1).alias("as_target"),
    )


def compute_run_outcomes(
    currency_lists: CurrencyLists,
    staged_df: DataFrame,
    currencies_df: DataFrame,
    responses_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``currency_lists.runs`` with each run's ``staged_rates`` count and ``rate_status``.

    Only retried bases are counted per pair. Each task pre-aggregates a run's other quotes into one
    row before the shuffle. ``responses`` counts the run's rows in ``responses_df``, if given.
    """
    retried_pair = when(col("retried"), struct(*PAIR_COLUMNS)).alias("pair")
    quote_counts_df = (
        with_listing_check(staged_df, currencies_df)
        .groupBy("run_id", retried_pair)
        .agg(count("*").alias("quotes"), bool_or("is_orphan").alias("has_orphan"))
    )
    status = (
        when(count("quotes") == 0, "empty")
        .when(bool_or(isnotnull("pair") & (col("quotes") > 1)), "duplicate_pair")
        .when(bool_or("has_orphan"), "unknown_code")
        .otherwise("applied")
    )
    combined_df = quote_counts_df.unionByName(
        currency_lists.runs.withColumn("response_id", lit(None)), True
    )
    if responses_df is not None:
        combined_df = combined_df.unionByName(
            responses_df.select("run_id", "response_id"), True
        )
    runs_df = combined_df.groupBy("run_id").agg(
        *(
            F.max(name).alias(name)
            for name in currency_lists.runs.columns
            if name != "run_id"
        ),
        zeroifnull(F.sum("quotes")).alias("staged_rates"),
        status.alias("rate_status"),
        count("response_id").alias("responses"),
    )
    return runs_df.where("fetched_at IS NOT NULL")


def get_committed_rates(staged_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the rows to upsert: each pair's rate from the latest applied run that staged it."""
    failed_runs_df = outcomes_df.where("rate_status NOT IN ('applied', 'empty')")
    return last_per_key(
        anti_join_keys(staged_df, failed_runs_df, "run_id"), PAIR_COLUMNS, RUN_ORDER
    )


def refresh_currencies_and_rates(
    warehouse: Warehouse, currency_responses_df: DataFrame, rate_responses_df: DataFrame
) -> DataFrame:
    """Run the full currency job and return the outcome of each processed run.

    Only new runs and runs with late-arriving rate responses are processed. Currencies are
    committed first and separately, so they persist if the rate load fails. The rejected-rates
    report contains invalid rates and failed bases, the latter with a null target currency.
    """
    spark = warehouse.spark
    rates_table = warehouse.rates
    if warehouse.has_report(RATE_RUNS):
        response_counts_df = _count_responses_per_run(
            currency_responses_df, rate_responses_df
        )
        response_counts_df = measured(
            response_counts_df.join(
                warehouse.read_report(RATE_RUNS),
                response_counts_df.columns,
                "left_anti",
            )
        )
        currency_responses_df = currency_responses_df.join(
            response_counts_df, "run_id", "left_semi"
        )
        rate_responses_df = rate_responses_df.join(
            response_counts_df, "run_id", "left_semi"
        )
        if response_counts_df.isEmpty():
            return warehouse.read_report(RATE_RUNS).select(*OUTCOME_COLUMNS).limit(0)

    currency_lists = CurrencyLists.parse(currency_responses_df)
    _, (staged_df, rejected_df) = run_concurrently(
        spark,
        lambda: refresh_currencies(warehouse, currency_lists),
        lambda: _split_staged_and_rejected(
            filter_requested_responses(currency_lists, rate_responses_df)
        ),
    )
    outcomes_df, _, _ = run_concurrently(
        spark,
        lambda: measured(
            compute_run_outcomes(
                currency_lists,
                staged_df,
                warehouse.currencies.read(),
                rate_responses_df,
            )
        ),
        lambda: currency_lists.snapshot_last_run(
            warehouse, RATE_SNAPSHOT, RATES, staged_df, RATE_RUNS
        ),
        lambda: warehouse.report(
            REJECTED_RATES, rejected_df, ["response_id", "target_currency"]
        ),
    )
    rates_table.upsert(
        filter_new_or_updated_rows(
            get_committed_rates(staged_df, outcomes_df),
            rates_table.read(),
            PAIR_COLUMNS,
            RUN_ORDER,
        )
    )
    # Mark the runs as processed last, so they are reprocessed after a crash before this point.
    warehouse.report(RATE_RUNS, outcomes_df)
    return outcomes_df.select(*OUTCOME_COLUMNS)


def _split_staged_and_rejected(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and materialize rejected rows separately, so reporting them avoids a full scan."""
    rejected_df, valid_df = materialize_split(
        parse_rate_entries(responses_df), isnotnull("reject_reason")
    )
    return filter_valid(valid_df), filter_rejected(rejected_df).drop(
        "exchange_rate", "retried"
    )


def _count_responses_per_run(
    currency_responses_df: DataFrame, rate_responses_df: DataFrame
) -> DataFrame:
    """Count the rate ``responses`` for each run that has a currency list."""
    combined_df = currency_responses_df.select("run_id").unionByName(
        rate_responses_df.select("run_id", "response_id"), allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("run_id").agg(
        count("response_id").alias("responses"), count("*").alias("rows")
    )
    return counts_df.where("rows > responses").drop("rows")


def archive_rates(
    warehouse: Warehouse, currency_lists: CurrencyLists, responses_df: DataFrame
) -> DataFrame:
    """Overwrite the CSV archive with every run's staged rates, and read it back."""
    staged_df = extract_quotes(filter_requested_responses(currency_lists, responses_df))
    archive_df = staged_df.select(
        "run_id", utc_date("fetched_at").alias("run_date"), *RATE_COLUMNS
    )
    archive = warehouse.snapshot("rate_archive", archive_df.schema)
    archive.overwrite(archive_df)
    return archive.read()


def dry_run(dataset: Dataset) -> tuple[CurrencyLists, DataFrame, DataFrame]:
    """Return the currency lists, staged rates and currency table that a refresh would produce."""
    currency_lists = CurrencyLists.parse(dataset.currency_responses)
    existing_df = dataset.fresh_warehouse().currencies.read()
    currencies_df = upsert(
        existing_df,
        build_currency_upserts(currency_lists.committed(), existing_df),
        ["code"],
    )
    return (
        currency_lists,
        extract_quotes(
            filter_requested_responses(currency_lists, dataset.rate_responses)
        ),
        measured(currencies_df),
    )


def exchange_rate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full currency job and return the rate table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    refresh_currencies_and_rates(
        warehouse, dataset.currency_responses, dataset.rate_responses
    )
    return warehouse.rates.read().select(*RATE_COLUMNS)


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refresh run's currency and rate load statuses, including failure reasons."""
    currency_lists, staged_df, currencies_df = dry_run(Dataset(spark, data_dir))
    return compute_run_outcomes(currency_lists, staged_df, currencies_df).select(
        *OUTCOME_COLUMNS
    )


def orphan_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown codes that fail a run's rate load, with their occurrence counts."""
    _, staged_df, currencies_df = dry_run(Dataset(spark, data_dir))
    return find_unknown_codes(staged_df, currencies_df)


def rate_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run's staged rates after a round trip through the CSV archive."""
    dataset = Dataset(spark, data_dir)
    currency_lists = CurrencyLists.parse(dataset.currency_responses)
    return archive_rates(Warehouse.fresh(spark), currency_lists, dataset.rate_responses)
