"""How many times a load scans its input. All files, including malformed ones, are synthetic."""

import re

import pytest
from py4j.protocol import Py4JJavaError

from pricetide.plans.load_rules import evaluate_feed
from pricetide.plans.price_load import load_folder
from tests.support.rows import make_change_record, collect_sorted, uid, write_csv
from tests.support.scans import count_csv_lines


def test_restart_reads_each_line_once_and_merges_only_new_files(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    changes_dir = tmp_path / "changes"
    lines_read = count_csv_lines(spark, monkeypatch)
    write_csv(changes_dir / "a", [make_change_record(1, 1), make_change_record(2, 2)])
    load_folder(warehouse, str(changes_dir))
    assert lines_read.value == 3

    dropped_rows = [
        make_change_record(3, 1),
        make_change_record(4, 1, id=None),
        make_change_record(5, 3, updated_at=None),
    ]
    write_csv(changes_dir / "b", [*dropped_rows, make_change_record(3, 3)])
    write_csv(changes_dir / "c", [])
    write_csv(changes_dir / "d", [make_change_record(6, 6)] * 2)
    load_result = load_folder(warehouse, str(changes_dir))
    assert lines_read.value == 3 + 12
    assert [(outcome.status, outcome.reason) for outcome in load_result.outcomes] == [
        ("skipped", None),
        ("applied", None),
        ("skipped", None),
        ("failed", "duplicate_id"),
    ]
    prices = collect_sorted(warehouse.prices.read(), "id", "load_no", "line_id")
    assert prices == [(uid(1), 1, 1), (uid(2), 1, 2), (uid(3), 2, 4)]

    load_result.accepted().explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        "GreaterThanOrEqual(file_name,b)" in pushed_filters
        and "IsNotNull(id)" in pushed_filters
    )
    assert collect_sorted(evaluate_feed(load_result.feed, 0).accepted(), "id") == [
        (uid(n),) for n in (1, 2, 3)
    ]


def test_file_split_across_partitions_preserves_text_and_line_numbers(
    warehouse, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    rows = [
        make_change_record(n, n, item="one line" if n % 3 else 'two,\n"lines"')
        for n in range(1, 41)
    ]
    write_csv(tmp_path / "changes" / "a", rows)
    load_folder(warehouse, str(tmp_path / "changes"))
    expected = [(n, row["item"]) for n, row in enumerate(rows, start=1)]
    assert collect_sorted(warehouse.prices.read(), "line_id", "item") == expected


def test_missing_directory_fails_before_any_write(warehouse, tmp_path):
    with pytest.raises(Py4JJavaError, match="FileNotFound"):
        load_folder(warehouse, str(tmp_path / "absent"))
    assert not warehouse.prices.exists() and not warehouse.checkpoints.exists()
