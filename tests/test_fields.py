"""Parsing of text fields into typed values. The malformed values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricetide.functions import fields, money, utc
from pricetide.reports.feed_quality import parse_with_first_invalid_field
from pricetide.schemas import PRICE_TYPE, RATE_TYPE
from tests.support import by_hand
from tests.support.rows import make_change_record, collect_sorted, create_df, records

SAMPLE_UUID = "0f0f0f0f-aaaa-4bbb-8ccc-1234567890ab"


def check(spark, parser, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted(input_df.withColumn("value", parser(col("text")))))
        == expected
    )


def price(text):
    return fields.parse_decimal(text, PRICE_TYPE)


def test_uuid_formats_normalize_to_canonical_form(spark):
    unhyphenated = SAMPLE_UUID.replace("-", "")
    valid = [
        SAMPLE_UUID,
        SAMPLE_UUID.upper(),
        unhyphenated,
        f"{{{SAMPLE_UUID}}}",
        f"{{{unhyphenated.upper()}}}",
    ]
    invalid = [
        None,
        "",
        "abc",
        f"{{{SAMPLE_UUID}",
        f" {SAMPLE_UUID}",
        f"{SAMPLE_UUID}\n",
        SAMPLE_UUID.replace("-", "", 1),
        unhyphenated + "0",
    ]
    check(
        spark,
        fields.canonical_uuid,
        dict.fromkeys(valid, SAMPLE_UUID) | dict.fromkeys(invalid),
    )


def test_prices_round_half_away_from_zero_and_must_fit_precision(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.50",
        "7.": "7.00",
        "21575e-2": "215.75",
        "99999999.994": "99999999.99",
        "0.004" + "9" * 60: "0.00",
        "0e999": "0.00",
        "1e-999999999999": "0.00",
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "12,50",
        "99999999.995",
        "1e999999999999",
        "\t1",
        "1\n",
        "١٢",
        "1d",
    ]
    check(
        spark,
        price,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_timestamps_require_valid_date_and_utc_offset(spark):
    valid = [
        "2025-03-01T08:00:00+01:00",
        "2025-03-01 07:00:00Z",
        "2025-03-01T03:30:00.000-03:30",
    ]
    invalid = [
        "2025-03-01T08:00:00",
        "2025-02-29T08:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T08:00:60Z",
        "2025-03-01T08:00:00.1234567Z",
        "2025-03-01T08:00:00+0100",
        "2025-03-01T08:00:00+01:60",
        "0000-01-01T00:00:00Z",
        "1740812400",
    ]
    expected_utc = datetime(2025, 3, 1, 7, tzinfo=UTC)
    check(
        spark,
        fields.instant,
        dict.fromkeys(valid, expected_utc) | dict.fromkeys(invalid),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0159.+- e", max_size=5), min_size=150, max_size=200))
def test_price_parsing_matches_python_reference(spark, texts):
    check(
        spark,
        price,
        {t: by_hand.typed(make_change_record(1, 1, price=t))["price"] for t in texts},
    )


def test_first_invalid_field_is_reported_and_valid_fields_are_preserved(spark):
    rows = [
        make_change_record(1, 1, item="NA", currency=" "),
        make_change_record(2, 1, price="x", updated_at=""),
    ]
    parsed_df = parse_with_first_invalid_field(records(spark, {"a": rows}))
    assert collect_sorted(parsed_df, "line_id", "item", "currency", "bad_field") == [
        (1, "NA", " ", None),
        (2, "item 2", "EUR", "price"),
    ]


def test_conversion_is_exact_and_rounds_once(spark):
    cases = [
        ("1.15", "1.5", "1.73"),
        ("-1.15", "1.5", "-1.73"),
        ("1.00", "0.004999999999999999999", "0.00"),
        ("99999999.99", "999999.999999999999999999999", "99999999990000.00"),
    ]
    schema = f"price {PRICE_TYPE}, rate {RATE_TYPE}, expected decimal(18,2)"
    cases_df = create_df(spark, schema, [tuple(map(Decimal, case)) for case in cases])
    converted_df = cases_df.select("price", money.convert_price("price", "rate"))
    assert collect_sorted(converted_df) == collect_sorted(cases_df, "price", "expected")


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    timestamps_df = create_df(
        spark, "t timestamp", [(before_epoch,), (datetime(2024, 4, 1, tzinfo=UTC),)]
    )
    date_parts = (
        extract("t")
        for extract in (utc.utc_date, utc.utc_hour, utc.utc_week, utc.utc_month)
    )
    assert collect_sorted(timestamps_df.select(*date_parts)) == [
        (date(1969, 12, 31), 23, date(1969, 12, 29), date(1969, 12, 1)),
        (date(2024, 4, 1), 0, date(2024, 4, 1), date(2024, 4, 1)),
    ]
