import pytest

from pricetide.plans.checkpoint_log import get_stored_watermark
from pricetide.plans.jobs import JobSettings, run_jobs
from pricetide.plans.load_rules import LoadRules
from pricetide.plans.price_load import load_prices
from pricetide.plans.rollback import RollbackError, roll_back
from pricetide.schemas import PRICE_COLUMNS, PRICES
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.tables import KeyedTable
from tests.support.rows import (
    timestamp_at,
    make_change_record,
    collect_sorted,
    create_df,
    records,
    stored_price,
    uid,
)

CHANGE_FILES = {
    "a": [make_change_record(1, 1, price="1")],
    "b": [
        make_change_record(1, 2, price="2"),
        make_change_record(2, 2, price="2"),
        make_change_record(3, 2, price="2"),
    ],
    "c": [
        make_change_record(1, 3, price="3"),
        make_change_record(2, 3, 1, price="3"),
        make_change_record(4, 0),
    ],
}


def load(warehouse, files, undoable=True):
    feed = ChangeFeed.from_records(records(warehouse.spark, files))
    load_prices(warehouse, feed, LoadRules(undoable=undoable))


def mark(warehouse) -> float:
    return (
        get_stored_watermark(warehouse.checkpoints.read()) / 1e6
        - timestamp_at(0).timestamp()
    ) / 3600


def test_rollback_recovers_from_crash_and_is_reversed_by_reload(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up outage")

    warehouse.prices.replace(
        create_df(spark, PRICES, [stored_price(3), stored_price(5)])
    )
    load(warehouse, CHANGE_FILES)
    loaded_rows = collect_sorted(warehouse.prices.read(), *PRICE_COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace", simulate_crash)
        roll_back(warehouse, "az")
    assert mark(warehouse) == 1

    assert collect_sorted(
        roll_back(warehouse, "az"), "id", "price", "action", "undone_writes", "mark"
    ) == [
        (uid(1), 1, "restore", 2, timestamp_at(1)),
        (uid(2), None, "delete", 1, timestamp_at(1)),
        (uid(3), 10, "restore", 1, timestamp_at(1)),
    ]
    restored_rows = collect_sorted(
        warehouse.prices.read(), "id", "price", "file_name", "load_no"
    )
    assert restored_rows == [
        (uid(1), 1, "a", 1),
        (uid(3), 10, None, None),
        (uid(5), 10, None, None),
    ]
    assert roll_back(warehouse, "c").isEmpty() and mark(warehouse) == 1

    load(warehouse, CHANGE_FILES)
    assert (
        collect_sorted(warehouse.prices.read(), *PRICE_COLUMNS),
        mark(warehouse),
    ) == (loaded_rows, 3)
    (outcome,) = run_jobs(warehouse, JobSettings(undo_from="c"), "rollback")
    assert (outcome.detail, mark(warehouse)) == ("1 items set back", 2)
    assert roll_back(warehouse, "b").count() == 3 and mark(warehouse) == 1


def test_rollback_rejects_non_undoable_or_out_of_order_loads(warehouse):
    load(warehouse, {"b": CHANGE_FILES["b"]}, undoable=False)
    with pytest.raises(RollbackError, match="not loaded as undoable"):
        roll_back(warehouse, "b")
    load(warehouse, {"a": CHANGE_FILES["c"]})
    with pytest.raises(RollbackError, match="applied after"):
        roll_back(warehouse, "b")
    assert mark(warehouse) == 3
