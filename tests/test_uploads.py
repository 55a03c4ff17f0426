"""Tests for manually created change files. All test data, including malformed input, is synthetic."""

import csv
import io
from decimal import Decimal

from pricetide.plans import upload_load
from pricetide.schemas import PRICE_COLUMNS, PRICE_UPLOADS, PRICES
from pricetide.sources.uploads import scan_uploads
from tests.support import by_hand
from tests.support.rows import (
    timestamp_at,
    make_change_record,
    collect_sorted,
    create_df,
    sort_rows,
    read_table,
    stored_price,
    uid,
)


def to_csv_text(*rows: dict, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [PRICE_COLUMNS, *(row.values() for row in rows)]
    )
    return buffer.getvalue()


def make_uploads_df(spark, *contents: str):
    """Build an uploads DataFrame with ascending IDs and descending arrival times."""
    rows = [
        (upload_id, "fix.csv", timestamp_at(-upload_id), text)
        for upload_id, text in enumerate(contents)
    ]
    return create_df(spark, PRICE_UPLOADS, rows)


def test_parsed_records_match_python_csv_reader(spark, warehouse, data_dir):
    item_names = [
        'a, "b"\r\nc',
        '"',
        '""',
        ",",
        "\n\n",
        " NA ",
        "back\\",
        "🔌" * 40_000,
        '"x"' * 20_000,
    ]
    edge_case_records = [
        make_change_record(i, 1, item=name) for i, name in enumerate(item_names)
    ]
    contents = [
        to_csv_text(*edge_case_records),
        "\ufeff\n"
        + to_csv_text(
            *edge_case_records, quoting=csv.QUOTE_ALL, lineterminator="\n\n"
        ).rstrip(),
        to_csv_text() + '""\n \n,,,,,,\n,,,,,,,\nx,5" nail,1,EUR,,,',
        *(upload["content"] for upload in read_table(data_dir, "price_uploads")),
    ]
    expected = []
    for upload_id, text in enumerate(contents):
        csv_rows = list(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        )
        for record_number, fields in enumerate(
            csv_rows[1:] if csv_rows[:1] == [list(PRICE_COLUMNS)] else [], 1
        ):
            typed_record = by_hand.typed(
                dict(zip(PRICE_COLUMNS, fields if len(fields) == 7 else [""] * 7))
            )
            expected.append(
                (upload_id, record_number, len(fields) != 7, *typed_record.values())
            )
    parsed_df = upload_load.read_uploads(warehouse, make_uploads_df(spark, *contents))
    assert collect_sorted(parsed_df) == sort_rows(expected)


def test_invalid_headers_are_reported(spark, warehouse):
    upload_load.read_uploads(
        warehouse, make_uploads_df(spark, to_csv_text(), "ID;ITEM\n1;2", "")
    )
    report_df = warehouse.read_report(upload_load.WRONG_HEADERS)
    assert collect_sorted(report_df, "upload_id", "header") == [
        (1, "ID;ITEM"),
        (2, None),
    ]


def test_validation_reports_first_failed_check(spark):
    valid_csv = to_csv_text(make_change_record(1, 1), make_change_record(2, 1))
    uploads_df = make_uploads_df(
        spark,
        valid_csv.upper(),
        to_csv_text(),
        to_csv_text(make_change_record(1, 1, price="")) + "short",
        to_csv_text(make_change_record(1, 1, price=""), make_change_record(1, 1)),
        to_csv_text(
            make_change_record(1, 1), make_change_record(1, 1, id=uid(1).upper())
        ),
        valid_csv,
        valid_csv,
    )
    assert collect_sorted(upload_load.validate_uploads(scan_uploads(uploads_df))) == [
        (0, "bad_header", None),
        (1, "no_records", 0),
        (2, "malformed", 2),
        (3, "bad_value", 2),
        (4, "duplicate_id", 2),
        (5, "ok", 2),
        (6, "ok", 2),
    ]
    assert collect_sorted(upload_load.find_duplicate_uploads(uploads_df)) == [(6, 5)]


def test_loads_valid_files_in_arrival_order_and_quarantines_invalid_files(
    spark, warehouse
):
    warehouse.prices.replace(create_df(spark, PRICES, [stored_price(1, 5)]))
    uploads_df = make_uploads_df(
        spark,
        to_csv_text(make_change_record(2, 7, price="1")),
        to_csv_text(
            make_change_record(2, 7, price="2"), make_change_record(1, 5, price="3")
        ),
        to_csv_text(make_change_record(3, 9), make_change_record(4, 9, price="x")),
    )
    upload_load.load_uploads(warehouse, uploads_df)
    assert collect_sorted(warehouse.prices.read(), "id", "price", "upload_id") == [
        (uid(1), Decimal(10), None),
        (uid(2), Decimal(2), 1),
    ]
    quarantined_df = warehouse.read_report(upload_load.QUARANTINED_UPLOADS)
    assert collect_sorted(quarantined_df, "upload_id", "reason") == [(2, "bad_value")]
