"""Tests for the incremental price load. All change files, valid or corrupt, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from pricetide.plans import backfill, load_audit, price_load
from pricetide.plans.checkpoint_log import PRICE_LOAD_NAME, CheckpointLog
from pricetide.plans.load_rules import WatermarkPolicy, LoadRules, BadDataPolicy
from pricetide.plans.price_load import load_folder, load_prices
from pricetide.schemas import CHECKPOINTS, PRICE_COLUMNS, PRICES
from pricetide.sources.change_files import ChangeFeed, ChangeFolder
from pricetide.sources.warehouse import Warehouse
from tests.support import by_hand
from tests.support.rows import (
    timestamp_at,
    make_change_record,
    collect_sorted,
    create_df,
    sort_rows,
    read_table,
    records,
    stored_price,
    uid,
    write_csv,
)

INITIAL_VALID_FROM = datetime(1900, 1, 1, 0, 1, tzinfo=UTC)
# The system timestamp of the dropped row in 2.csv advances the watermark past an update in 3.csv.
HIDDEN_UPDATE = {
    "1.csv": [make_change_record(1, 1, 2), make_change_record(2, 3, 4)],
    "2.csv": [
        make_change_record(1, 5, 6, price="11"),
        make_change_record(2, 4, 20, price="12"),
    ],
    "3.csv": [
        make_change_record(1, 10, 11, price="13"),
        make_change_record(3, 21, 22, price="14"),
    ],
}


def load(warehouse, files, rules=LoadRules()):
    return load_prices(
        warehouse, ChangeFeed.from_records(records(warehouse.spark, files)), rules
    )


def prices(warehouse) -> list[int]:
    return [
        int(price)
        for _, price in collect_sorted(warehouse.prices.read(), "id", "price")
    ]


def log(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.checkpoints.read(), "id", "file_name", "last_system_timestamp"
    )


def get_file_outcomes(load_result) -> dict[str, str]:
    return {
        outcome.file_name: outcome.reason or outcome.status
        for outcome in load_result.outcomes
    }


def make_random_change_files(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    corruptions = [
        {"price": ""},
        {"id": "x"},
        {"updated_at": None},
        {"system_timestamp": ""},
    ]
    corruptions += [{"updated_at": "soon"}, {"created_at": "then"}]

    def make_row(file_index: int, item_number: int) -> dict:
        updated_hour = 3 * file_index + rng.randint(-6, 3)
        system_hour = updated_hour + rng.choice([0, 0, 1, 1, -9, 8])
        corrupt_fields = (
            rng.choice(corruptions) if rng.random() < file_index / 400 else {}
        )
        return make_change_record(
            item_number,
            updated_hour,
            system_hour,
            **{"price": str(rng.randrange(999))} | corrupt_fields,
        )

    def sample_item_numbers(file_index: int) -> list[int]:
        sampler = rng.sample if file_index < 30 else rng.choices
        return sampler(range(25), k=rng.randint(1, 6))

    return {
        f"{i:02d}.csv": [make_row(i, n) for n in sample_item_numbers(i)]
        for i in range(60)
    }


@pytest.mark.parametrize("advance_on", WatermarkPolicy)
@pytest.mark.parametrize("on_bad_data", BadDataPolicy)
def test_batch_load_matches_sequential_load(warehouse, on_bad_data, advance_on):
    files = make_random_change_files(7)
    rules = LoadRules(on_bad_data, advance_on)
    expected_table = {}
    expected = by_hand.load(expected_table, INITIAL_VALID_FROM, files, rules)
    assert {"applied", "skipped"} <= {status for _, status, _ in expected}

    load_result = load(warehouse, files, rules)
    assert (
        collect_sorted(load_result.files(), "file_name", "status", "mark_after")
        == expected
    )
    expected_rows = sort_rows(tuple(row.values()) for row in expected_table.values())
    assert collect_sorted(warehouse.prices.read(), *PRICE_COLUMNS) == expected_rows
    watermarks = [(None, INITIAL_VALID_FROM)] + [
        (name, watermark) for name, status, watermark in expected if status == "applied"
    ]
    assert log(warehouse) == [
        (checkpoint_id, *entry)
        for checkpoint_id, entry in enumerate(watermarks, start=1)
    ]


def test_updates_dropped_by_watermark_are_audited_and_backfilled(spark, warehouse):
    initial_prices_df = warehouse.prices.read()
    load_result = load(warehouse, HIDDEN_UPDATE)
    assert prices(warehouse) == [11, 10, 14]

    dropped_df = load_audit.dropped_rows(load_result)
    assert collect_sorted(dropped_df, "line_id", "reason", "raw.price") == [
        (4, "equal", "12"),
        (5, "earlier", "13"),
    ]
    lost_updates_df = load_audit.find_lost_updates(load_result, initial_prices_df)
    assert collect_sorted(lost_updates_df, "id", "lost_price", "loaded_price") == [
        (uid(1), 13, 11),
        (uid(2), 12, 10),
    ]
    lateness_df = load_audit.build_allowed_lateness_report(load_result, [1, 600, 601])
    assert collect_sorted(lateness_df) == [(1, 1, 1, 1), (600, 1, 1, 1), (601, 2, 2, 0)]

    backfill.backfill_prices(warehouse, records(spark, HIDDEN_UPDATE))
    assert prices(warehouse) == [13, 12, 14]


def test_accepted_rows_watermark_ignores_dropped_rows(warehouse):
    load(warehouse, HIDDEN_UPDATE, LoadRules(advance_on=WatermarkPolicy.ACCEPTED_ROWS))
    assert prices(warehouse) == [13, 10, 14]


def test_replay_skips_all_files_and_adds_no_checkpoints(warehouse):
    load(warehouse, HIDDEN_UPDATE)
    checkpoints = log(warehouse)
    assert set(get_file_outcomes(load(warehouse, HIDDEN_UPDATE)).values()) == {
        "skipped"
    }
    assert (prices(warehouse), log(warehouse)) == ([11, 10, 14], checkpoints)


def test_file_fails_only_on_invalid_accepted_rows_or_unparseable_timestamps(warehouse):
    just_after_watermark = (timestamp_at(10) + timedelta(microseconds=1)).isoformat()
    files = {
        "a": [make_change_record(1, 10)],
        "b": [make_change_record(2, 10, 999, price="")],
        "c": [
            make_change_record(2, 10, updated_at=just_after_watermark),
            make_change_record(2, 9),
            make_change_record(3, 9, updated_at=""),
        ],
        "d": [
            make_change_record(3, 20, 999),
            make_change_record(3, 21, id=uid(3).upper()),
        ],
        "e": [make_change_record(3, 20), make_change_record(4, 20, item="")],
        "f": [make_change_record(3, 1, system_timestamp="yesterday")],
        "g": [make_change_record(5, 11)],
    }
    load_result = load(warehouse, files, LoadRules(BadDataPolicy.SET_ASIDE_FILE))
    failures = {"d": "duplicate_id", "e": "bad_value", "f": "unreadable_time"}
    assert (
        get_file_outcomes(load_result)
        == dict.fromkeys("acg", "applied") | {"b": "skipped"} | failures
    )
    assert collect_sorted(warehouse.prices.read(), "id") == [
        (uid(1),),
        (uid(2),),
        (uid(5),),
    ]
    quarantined = collect_sorted(
        warehouse.read_report(price_load.QUARANTINED_FILES), "file_name", "reason"
    )
    assert quarantined == [
        (name, reason) for name, reason in failures.items() for _ in files[name]
    ]


def test_quarantined_rows_preserve_raw_values(warehouse):
    files = {
        "a": [
            make_change_record(1, 1, price="12,50"),
            make_change_record(2, 1, price="1"),
            make_change_record(2, 1, price="2"),
        ]
    }
    load(warehouse, files, LoadRules(BadDataPolicy.QUARANTINE_ROWS))
    assert prices(warehouse) == [1]
    quarantined_df = warehouse.read_report(price_load.QUARANTINED_ROWS)
    assert collect_sorted(quarantined_df, "line_id", "price", "reason") == [
        (1, "12,50", "bad_price")
    ]


def test_change_feed_respects_version_check_and_writes_idempotently(spark, warehouse):
    warehouse.prices.replace(create_df(spark, PRICES, [stored_price(1, 5)]))
    initial_prices_df = warehouse.prices.read()
    files = {
        "a": [
            make_change_record(1, 10, 5, price="1"),
            make_change_record(2, 10, 4, price="2"),
        ],
        "b": [
            make_change_record(1, 10, 6, price="3"),
            make_change_record(2, 10, 3, price="4"),
            make_change_record(3, 1),
        ],
        "c": [make_change_record(2, 10, 7, price="5")],
    }
    load_result = load(warehouse, files)
    for _ in range(2):
        changes_df = load_audit.record_changes(
            warehouse, load_audit.build_change_feed(load_result, initial_prices_df)
        )
    assert collect_sorted(
        changes_df, "line_id", "change_type", "old_price", "new_price"
    ) == [
        (2, "insert", None, 2),
        (3, "update", 10, 3),
        (6, "update", 2, 5),
    ]
    columns = (
        "file_name",
        "dropped_rows",
        "inserted_rows",
        "updated_rows",
        "refused_rows",
    )
    report = collect_sorted(
        load_audit.build_file_report(load_result, initial_prices_df), *columns
    )
    assert report == [("a", 0, 1, 0, 1), ("b", 1, 0, 1, 1), ("c", 0, 0, 1, 0)]


def test_crash_between_price_write_and_checkpoint_loses_no_data(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up outage")

    CheckpointLog(warehouse.checkpoints).open()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CheckpointLog, "append", simulate_crash)
        load(warehouse, HIDDEN_UPDATE, LoadRules(audit=True))
    assert log(warehouse) == [(1, None, INITIAL_VALID_FROM)]

    reopened = Warehouse(spark.newSession(), warehouse.root)
    load(reopened, HIDDEN_UPDATE, LoadRules(audit=True))
    assert prices(reopened) == [11, 10, 14]
    assert [watermark for _, _, watermark in log(reopened)] == [
        INITIAL_VALID_FROM,
        timestamp_at(4),
        timestamp_at(20),
        timestamp_at(22),
    ]
    changes_df = load_audit.get_change_feed_table(reopened).read()
    assert collect_sorted(changes_df, "line_id") == [(1,), (2,), (3,), (6,)]
    assert collect_sorted(reopened.read_report(load_audit.LATE_ROWS), "line_id") == [
        (4,),
        (5,),
    ]


def test_last_written_checkpoint_sets_watermark_despite_clock_skew(spark, warehouse):
    future = datetime(2200, 1, 1, tzinfo=UTC)
    checkpoints = [
        (7, PRICE_LOAD_NAME, timestamp_at(50), timestamp_at(0)),
        (3, PRICE_LOAD_NAME, timestamp_at(5), future),
        (9, "x", timestamp_at(99), future),
    ]
    warehouse.checkpoints.append(create_df(spark, CHECKPOINTS, checkpoints))
    files = {
        "a": [make_change_record(1, 5), make_change_record(2, 6, price="1")],
        "b": [make_change_record(2, 6, price="2")],
    }
    staged_df = backfill.stage_pending_changes(warehouse, records(spark, files))
    assert collect_sorted(staged_df, "id", "price") == [(uid(2), 1)]

    load(warehouse, files)
    assert log(warehouse)[-1] == (10, "a", timestamp_at(6))
    assert (
        collect_sorted(backfill.stage_pending_changes(warehouse, records(spark, files)))
        == []
    )


def test_named_files_load_in_given_order(spark, warehouse, tmp_path):
    folder = tmp_path / "changes"
    for name, rows in HIDDEN_UPDATE.items():
        write_csv(folder / name, rows)
    write_csv(folder / "0.txt", [make_change_record(9, 99, price="bad")])
    write_csv(folder / "old" / "4.csv", [make_change_record(9, 99)])
    write_csv(folder / "file_name=old" / "x.csv", [make_change_record(9, 99)])
    assert list(ChangeFolder(spark, str(folder)).select()) == [
        "0.txt",
        "1.csv",
        "2.csv",
        "3.csv",
    ]
    assert load_folder(warehouse, str(folder), ["absent.csv", "old"]).outcomes == []

    load_result = load_folder(warehouse, str(folder), ["3.csv", "absent.csv", "1.csv"])
    assert list(get_file_outcomes(load_result).items()) == [
        ("3.csv", "applied"),
        ("1.csv", "skipped"),
    ]
    assert prices(warehouse) == [13, 14]


@pytest.mark.parametrize("name", ["_fix.csv", ".fix", "fix.csv._COPYING_"])
def test_file_ignored_by_spark_fails_with_hidden_name_reason(warehouse, tmp_path, name):
    write_csv(tmp_path / "changes" / name, [make_change_record(1, 1)])
    load_result = load_folder(
        warehouse, str(tmp_path / "changes"), [name] if name[0] == "_" else []
    )
    assert get_file_outcomes(load_result) == {name: "hidden_name"}


def test_batch_load_of_sample_crlf_files_matches_sequential_load(
    warehouse, data_dir, tmp_path
):
    files = {}
    expected_table = {}
    rules = LoadRules(BadDataPolicy.SET_ASIDE_FILE)
    for row in sorted(
        read_table(data_dir, "price_changes"), key=itemgetter("file_name", "line_id")
    ):
        files.setdefault(row["file_name"], []).append(row)
    for name, rows in files.items():
        write_csv(tmp_path / "changes" / name, rows, ending="\r\n")
    load_result = load_folder(warehouse, str(tmp_path / "changes"), rules=rules)
    expected = by_hand.load(expected_table, INITIAL_VALID_FROM, files, rules)
    assert (
        collect_sorted(load_result.files(), "file_name", "status", "mark_after")
        == expected
    )
    rows = sort_rows(tuple(row.values()) for row in expected_table.values())
    assert collect_sorted(warehouse.prices.read(), *PRICE_COLUMNS) == rows


@pytest.mark.parametrize(
    ("on_bad_data", "report"),
    [
        (BadDataPolicy.QUARANTINE_ROWS, price_load.QUARANTINED_ROWS),
        (BadDataPolicy.SET_ASIDE_FILE, price_load.QUARANTINED_FILES),
    ],
)
def test_rerun_does_not_duplicate_report_rows(warehouse, on_bad_data, report):
    files = HIDDEN_UPDATE | {"4.csv": [make_change_record(4, 30, price=None)]}
    for _ in range(2):
        load(warehouse, files, LoadRules(on_bad_data, audit=True))
    assert collect_sorted(warehouse.read_report(report), "line_id") == [(7,)]
    assert collect_sorted(warehouse.read_report(load_audit.LATE_ROWS), "line_id") == [
        (4,),
        (5,),
    ]


def test_rows_behind_watermark_are_stored_with_null_payload(warehouse):
    load(warehouse, {"a": [make_change_record(1, 5)]})
    load_result = load(
        warehouse, {"a": [make_change_record(1, 5)], "b": [make_change_record(2, 6)]}
    )
    assert collect_sorted(
        load_result.rows, "updated_at", "id", "item", "price", "currency", "created_at"
    ) == [
        (timestamp_at(5), None, None, None, None, None),
        (timestamp_at(6), uid(2), "item 2", 10, "EUR", timestamp_at(-100)),
    ]


@pytest.mark.parametrize("split_bytes", [150, 1 << 27])
def test_headers_and_record_structure_are_validated_per_file(
    warehouse, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    folder = tmp_path / "in box [1]"
    item_name = 'a, "b"\\\nc'
    write_csv(
        folder / "a ø+%20*.csv",
        [make_change_record(1, 1, item=item_name, currency="NA")],
    )
    write_csv(folder / "b", [])
    write_csv(folder / "c", [make_change_record(2, 2)], header=PRICE_COLUMNS[::-1])
    write_csv(
        folder / "d",
        [make_change_record(2, 2)],
        header=list(make_change_record(3, 3).values()),
    )
    (folder / "e").touch()
    header = ",".join(PRICE_COLUMNS)
    line = ",".join(make_change_record(4, 4).values())
    (folder / "f").write_text(f"{header}\n{line},extra\n")
    (folder / "g").write_bytes(f"\ufeff{header}\r\n\r\n{line}".encode())
    write_csv(folder / "file_name=h%2F1" / "part-0.csv", [make_change_record(5, 6)])
    write_csv(folder / "file_name=h%2F1" / "part-1.csv", [make_change_record(6, 5)])
    write_csv(folder / "file_name=i" / "part-0.csv", [make_change_record(7, 7)])
    write_csv(folder / "file_name=i" / "part-1.csv", [make_change_record(7, 8)])
    (folder / "j").write_text(
        "\n".join([header, line.replace("item", '"item'), line, line])
    )

    rules = LoadRules(BadDataPolicy.SET_ASIDE_FILE)
    assert get_file_outcomes(
        load_folder(warehouse, str(folder), (), rules, parts=True)
    ) == {
        "a ø+%20*.csv": "applied",
        "b": "skipped",
        "c": "bad_header",
        "d": "bad_header",
        "e": "bad_header",
        "f": "malformed",
        "g": "applied",
        "h/1": "applied",
        "i": "duplicate_id",
        "j": "malformed",
    }
    loaded_rows = collect_sorted(
        warehouse.prices.read(), "id", "item", "price", "currency"
    )
    assert (
        loaded_rows[0] == (uid(1), item_name, Decimal(10), "NA")
        and len(loaded_rows) == 4
    )
