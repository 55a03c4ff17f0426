from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pricetide.schemas import CURRENCIES, RATES
from pricetide.sources import scratch
from pricetide.sources.versions import BASE, OVERLAY
from pricetide.sources.warehouse import Warehouse
from tests.support.rows import collect_sorted, create_df, sort_rows, write_parquet

SCHEMA = "code string, value int"


def test_upserts_replace_whole_rows_and_compact_into_new_base(spark, warehouse):
    table = warehouse.table("values", SCHEMA, ["code"])
    expected = {}
    for step in range(6):
        rows = [
            (f"k{i}", None if i == 2 else step)
            for i in range(step, step + (2 if step else 99))
        ]
        table.upsert(create_df(spark, SCHEMA, rows).coalesce(1))
        expected.update(rows)
        assert collect_sorted(table.read()) == sort_rows(expected.items())
    labels = [version.label for version in table.versions()]
    assert labels[:3] == [BASE, OVERLAY, OVERLAY] and BASE in labels[3:]
    assert table.versions()[0].folder in table.superseded()
    active_files = " ".join(table.read().inputFiles())
    assert not any(Path(folder).name in active_files for folder in table.superseded())


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, warehouse):
    table = warehouse.currencies
    table.upsert(create_df(spark, CURRENCIES, [("EUR", "Euro", "€")]))
    before_df = table.read()
    with pytest.raises(PySparkException, match="required column name is null"):
        table.upsert(
            create_df(spark, CURRENCIES, [("USD", "Dollar", "$"), ("SEK", None, None)])
        )
    assert collect_sorted(table.read(), "code") == [("EUR",)]

    table.upsert(create_df(spark, CURRENCIES, [("EUR", "Euro", None)]))
    table.create_if_absent()
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    assert collect_sorted(reopened_warehouse.currencies.read(), "symbol") == [(None,)]
    assert collect_sorted(before_df, "symbol") == [("€",)]


def test_external_file_is_read_in_place_and_never_modified(spark, warehouse, tmp_path):
    source_path = tmp_path / "old [1].parquet"
    write_parquet(source_path, SCHEMA, [("a", 1), ("b", 1)])
    original_bytes = source_path.read_bytes()
    table = warehouse.table("values", SCHEMA, ["code"])
    table.adopt(str(source_path))
    table.upsert(create_df(spark, SCHEMA, [("b", 2)]))
    table.adopt(str(source_path))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert source_path.read_bytes() == original_bytes


def test_micro_batch_append_is_idempotent(spark, warehouse):
    log = warehouse.log("values", SCHEMA)
    for batch_id in (0, 0, 1):
        log.append_batch(create_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted(log.read()) == [("a", 0), ("a", 1)]
    assert log.superseded() == []

    first_folder, second_folder = (version.folder for version in log.versions())
    log.compact()
    assert log.superseded() == [first_folder]
    for batch_id in (1, 2):
        log.append_batch(create_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted(log.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert log.superseded() == [first_folder, second_folder]


def test_partitioned_table_supports_partition_and_full_overwrite(spark, warehouse):
    codes = ["a", "b/c=d", "01", "1", "nok ", "Ø", "", "null", None]
    df = create_df(spark, SCHEMA, [(code, 1) for code in codes])
    table = warehouse.partitioned("values", df.schema, "code")
    table.replace(df)
    table.replace_partitions(create_df(spark, SCHEMA, [("a", 2)]))
    assert collect_sorted(table.read()) == sort_rows(
        (code, 2 if code == "a" else 1) for code in codes
    )
    table.replace(create_df(spark, SCHEMA, [("z", 3)]))
    assert collect_sorted(table.read()) == [("z", 3)]


def test_snapshot_round_trip_is_lossless(spark, warehouse):
    codes = [
        "€",
        "a,b",
        'q"',
        " padded ",
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#",
        "null",
        "\0",
    ]
    rates = [Decimal("1.5e-20"), Decimal("999999.123456789012345678901")]
    rows = [(code, code, rate) for code in codes for rate in rates]
    snapshot = warehouse.snapshot("rates", RATES)
    snapshot.overwrite_checked(create_df(spark, RATES, []))
    assert collect_sorted(snapshot.read()) == []
    snapshot.overwrite_checked(create_df(spark, RATES, [*rows, ("", None, rates[0])]))
    assert collect_sorted(snapshot.read()) == sort_rows([*rows, (None, None, rates[0])])


@pytest.mark.parametrize(
    "text",
    [
        "base_currency,target_currency,exchange_rate\nA,B,x\n",
        "base,target,rate\nA,B,1\n",
    ],
)
def test_corrupt_snapshot_fails_to_load(spark, warehouse, text):
    snapshot = warehouse.snapshot("rates", RATES)
    snapshot.overwrite(create_df(spark, RATES, []))
    # Simulate corruption by adding a malformed CSV file to the snapshot.
    Path(snapshot.latest_folder().removeprefix("file:"), "extra.csv").write_text(text)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="FAILED_READ_FILE|MALFORMED"
    ):
        snapshot.read().collect()


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(scratch.measured(spark.range(3)))
    with scratch.scratch_scope():
        scoped_paths = get_input_paths(scratch.measured(spark.range(3)))
    shared_folder = urlparse(scratch.get_shared_folder(spark)).path
    assert all(
        path.is_relative_to(shared_folder) and path.exists() for path in retained_paths
    )
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
