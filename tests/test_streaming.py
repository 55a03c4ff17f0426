"""Streams give the same result however their input is batched, and across crashes and restarts."""

import random
import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.crosscheck import load_crosscheck_sql
from pricetide.schemas import CURRENCIES
from pricetide.sources.changes import parse_valid_changes
from pricetide.sources.dataset import TABLES, Dataset
from pricetide.streaming import (
    bookings,
    change_aggregates,
    change_relays,
    outages,
    rate_upsert,
)
from pricetide.streaming.price_load import PriceLoadStream
from pricetide.streaming.runner import StreamJob
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    timestamp_at,
    backdate_file,
    make_change_record,
    make_change_feed_rows,
    collect_sorted,
    create_df,
    make_rates_df,
    read_table,
    records,
    make_rate_response,
    uid,
    write_csv,
    write_parquet,
)

CHANGES = "price_changes"
RESPONSES = "rate_responses"


class Inbox:
    """Streaming source tables that tests append to one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.stream = Dataset(spark, str(folder)).stream
        self.deliveries = 0

    def deliver(self, table: str, rows: list[dict]) -> None:
        self.deliveries += 1
        path = self.folder / f"{table}.parquet" / f"{self.deliveries}.parquet"
        write_parquet(path, TABLES[table], rows)
        # Backdate each file a month more than the last to simulate a copy that preserves mtimes.
        backdate_file(path, days=30 * self.deliveries)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


def crash_before_batch_commit(job: StreamJob) -> None:
    """Run the job and make it fail after writing one micro-batch, before Spark commits it."""
    original_write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise OSError("made-up crash")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()


@pytest.mark.parametrize(
    ("job", "tables", "query"),
    [
        (
            change_aggregates.LatestPrices,
            [CHANGES],
            change_aggregates.stream_latest_prices,
        ),
        (
            change_aggregates.HourlyChangeCounts,
            [CHANGES],
            change_aggregates.stream_hourly_change_counts,
        ),
        (
            change_aggregates.RepricingSessions,
            [CHANGES],
            change_aggregates.stream_repricing_sessions,
        ),
        (
            change_relays.DistinctChanges,
            [CHANGES],
            change_relays.stream_distinct_changes,
        ),
        (change_relays.NokConversion, [CHANGES], change_relays.stream_nok_conversion),
        (rate_upsert.LiveRates, [RESPONSES], rate_upsert.stream_rate_upsert),
        (bookings.Bookings, [CHANGES, RESPONSES], bookings.stream_price_rate_join),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_result_matches_batch_sql_after_out_of_order_input_and_crash(
    spark, warehouse, inbox, data_dir, job: Callable[..., StreamJob], tables, query
):
    Dataset(spark, data_dir).seed(warehouse)
    for split_index in (0, 1):
        for table in tables:
            rows = read_table(data_dir, table)
            random.Random(1).shuffle(rows)
            inbox.deliver(table, rows[split_index::2])
        if split_index:
            crash_before_batch_commit(job(warehouse, *map(inbox.stream, tables)))
        result_df = job(warehouse, *map(inbox.stream, tables)).drain()
    assert_same_rows(result_df.toArrow(), run_sql(load_crosscheck_sql(query), data_dir))


def test_late_row_merges_sessions_and_exact_48_hour_gap_does_not_split(
    warehouse, inbox
):
    def ingest_and_collect_sessions(*hours):
        inbox.deliver(
            CHANGES,
            make_change_feed_rows(
                {"a": [make_change_record(1, hour) for hour in hours]}
            ),
        )
        result_df = change_aggregates.RepricingSessions(
            warehouse, inbox.stream(CHANGES)
        ).drain()
        return collect_sorted(result_df.drop("id"))

    assert ingest_and_collect_sessions(0, 48, 96.001) == [
        (timestamp_at(0), timestamp_at(48), 2),
        (timestamp_at(96.001), timestamp_at(96.001), 1),
    ]
    assert ingest_and_collect_sessions(70) == [
        (timestamp_at(0), timestamp_at(96.001), 4)
    ]


def test_deduplicates_normalized_changes_and_quarantines_invalid_rows(warehouse, inbox):
    reformatted_duplicate = make_change_record(
        1, 1, id=uid(1).upper(), price="1e1", updated_at="2025-03-03 02:00:00+01:00"
    )
    for rows in (
        [make_change_record(1, 1), make_change_record(2, 1, price="?")],
        [reformatted_duplicate, make_change_record(1, 1, price="9")],
        [],
    ):
        inbox.deliver(CHANGES, make_change_feed_rows({"a": rows}))
        job = change_relays.DistinctChanges(warehouse, inbox.stream(CHANGES))
        result_df = job.drain()
    assert collect_sorted(result_df, "id", "price") == [(uid(1), 9), (uid(1), 10)]
    assert collect_sorted(job.set_aside.read(), "price", "reason") == [
        ("?", "bad_price")
    ]


def test_rate_upsert_rejects_only_invalid_rates_and_ignores_stale_quotes(
    spark, warehouse, inbox
):
    warehouse.currencies.replace(
        create_df(spark, CURRENCIES, [(c, c, None) for c in ("EUR", "NOK")])
    )
    warehouse.rates.replace(
        make_rates_df(spark, ("EUR", "NOK", "9"), ("NOK", "NOK", "1"))
    )
    newer_response = make_rate_response(1, "EUR", 5, {"NOK": 11, "nok": 12, "EUR": -1})
    for response in (newer_response, make_rate_response(2, "EUR", 4, {"NOK": 10})):
        inbox.deliver(RESPONSES, [response])
        job = rate_upsert.LiveRates(warehouse, inbox.stream(RESPONSES))
        assert collect_sorted(job.drain()) == [
            ("EUR", "NOK", 11, timestamp_at(5)),
            ("NOK", "NOK", 1, None),
        ]
    rejects = collect_sorted(job.rejects.read(), "target_currency", "reject_reason")
    assert rejects == [("EUR", "not_positive"), ("nok", "unknown_code")]


def test_booking_is_updated_only_by_later_same_day_quote(warehouse, inbox):
    inbox.deliver(CHANGES, make_change_feed_rows({"a": [make_change_record(1, 12)]}))
    quotes = [(-1, 7, None), (3, 2, 20), (23, 3, 30), (24, 4, 30)]
    for response_id, (hour, rate, expected_price) in enumerate(quotes):
        inbox.deliver(
            RESPONSES, [make_rate_response(response_id, "EUR", hour, {"NOK": rate})]
        )
        job = bookings.Bookings(
            warehouse, inbox.stream(CHANGES), inbox.stream(RESPONSES)
        )
        assert collect_sorted(job.drain(), "price_in_nok") == [(expected_price,)]


def test_outage_opens_and_closes_across_batches(warehouse, inbox):
    def make_job():
        return outages.FetchOutages(warehouse, inbox.stream(RESPONSES))

    def write_responses(base_currency: str, first_id: int, status_pattern: str) -> None:
        responses = [
            make_rate_response(
                response_id,
                base_currency,
                response_id,
                {},
                status=200 if outcome == "+" else 503,
            )
            for response_id, outcome in enumerate(status_pattern, start=first_id)
        ]
        inbox.deliver(RESPONSES, responses[::-1])

    write_responses("EUR", 1, "--+--")
    write_responses("USD", 51, "--")
    assert collect_sorted(make_job().drain()) == []
    write_responses("EUR", 6, "--")
    crash_before_batch_commit(make_job())
    assert collect_sorted(make_job().drain()) == [
        (4, "EUR", timestamp_at(4), timestamp_at(7), 4, None)
    ]
    write_responses("EUR", 8, "+-")
    write_responses("EUR", 0, "-")
    write_responses("USD", 53, "-")
    assert collect_sorted(make_job().drain()) == [
        (4, "EUR", timestamp_at(4), timestamp_at(7), 4, timestamp_at(8)),
        (51, "USD", timestamp_at(51), timestamp_at(53), 3, None),
    ]
    assert collect_sorted(make_job().out_of_order.read(), "response_id") == [(0,)]


def test_price_stream_halts_at_failed_file_until_corrected(warehouse, tmp_path):
    changes_dir = tmp_path / "changes"

    def run_stream() -> tuple[list[str], list[str], str | None]:
        job = PriceLoadStream(warehouse, str(changes_dir))
        ids = [item_id for (item_id,) in collect_sorted(job.drain(), "id")]
        checkpointed_files = [
            name
            for _, name in collect_sorted(
                warehouse.checkpoints.read(), "id", "file_name"
            )
        ]
        return ids, checkpointed_files, job.halted_at and job.halted_at.file_name

    write_csv(changes_dir / "1.csv", [make_change_record(1, 1)])
    write_csv(changes_dir / "drafts" / "9.csv", [make_change_record(9, 99)])
    crash_before_batch_commit(PriceLoadStream(warehouse, str(changes_dir)))
    assert run_stream() == ([uid(1)], [None, "1.csv"], None)

    # Skew the second file's clock forward so that a replay would accept its row again.
    write_csv(changes_dir / "2.csv", [make_change_record(2, 50, 5)])
    write_csv(changes_dir / "3.csv", [make_change_record(3, 6, price="")])
    write_csv(
        changes_dir / "4.csv", [make_change_record(4, 4), make_change_record(5, 7)]
    )
    for _ in range(2):
        assert run_stream() == ([uid(1), uid(2)], [None, "1.csv", "2.csv"], "3.csv")

    write_csv(changes_dir / "3.csv", [make_change_record(3, 6)])
    expected_files = [None, "1.csv", "2.csv", "3.csv", "4.csv"]
    assert run_stream() == ([uid(1), uid(2), uid(3), uid(5)], expected_files, None)


def test_late_part_file_halts_price_stream(warehouse, tmp_path):
    def run_stream() -> tuple:
        job = PriceLoadStream(warehouse, str(tmp_path / "changes"), parts=True)
        return collect_sorted(job.drain(), "id"), job.halted_at and job.halted_at.reason

    partition_dir = tmp_path / "changes" / "file_name=a"
    write_csv(partition_dir / "part-0.csv", [make_change_record(1, 1)])
    crash_before_batch_commit(
        PriceLoadStream(warehouse, str(partition_dir.parent), parts=True)
    )
    assert run_stream() == ([(uid(1),)], None)
    write_csv(partition_dir / "part-1.csv", [make_change_record(2, 2)])
    backdate_file(partition_dir / "part-1.csv", days=30)
    assert run_stream() == ([(uid(1),)], "late_part")
    (partition_dir / "part-1.csv").rename(partition_dir.parent / "b.csv")
    run_stream()
    assert run_stream() == ([(uid(1),), (uid(2),)], None)


def test_empty_file_halts_price_stream_like_batch_load(warehouse, tmp_path):
    for file_number in (1, 3):
        write_csv(
            tmp_path / "changes" / f"{file_number}.csv",
            [make_change_record(file_number, file_number)],
        )
    (tmp_path / "changes" / "2.csv").touch()
    job = PriceLoadStream(warehouse, str(tmp_path / "changes"))
    assert (
        collect_sorted(job.drain(), "id") == [(uid(1),)]
        and job.halted_at.reason == "bad_header"
    )


def test_micro_batch_prunes_history_partitions_by_day(spark, warehouse, inbox, capsys):
    inbox.deliver(
        CHANGES,
        make_change_feed_rows(
            {"a": [make_change_record(day, 24 * day) for day in range(5)]}
        ),
    )
    inbox.deliver(RESPONSES, [])
    dedup_job = change_relays.DistinctChanges(warehouse, inbox.stream(CHANGES))
    bookings_job = bookings.Bookings(
        warehouse, inbox.stream(CHANGES), inbox.stream(RESPONSES)
    )
    assert dedup_job.drain().count() == bookings_job.drain().count() == 5

    first_and_last_day_df = parse_valid_changes(
        records(spark, {"b": [make_change_record(0, 0), make_change_record(9, 96)]})
    )
    days_df = create_df(
        spark, "day date", [(timestamp_at(0).date(),), (timestamp_at(96).date(),)]
    )
    for df in (dedup_job.relayed(first_and_last_day_df), bookings_job.revised(days_df)):
        df.explain("formatted")
        (partition_filters,) = re.findall(
            "PartitionFilters: .*", capsys.readouterr().out
        )
        assert " IN " in partition_filters and sorted(
            re.findall(r"2025-03-(\d\d)", partition_filters)
        ) == ["03", "07"]
    assert collect_sorted(dedup_job.relayed(first_and_last_day_df), "id") == [(uid(9),)]
