"""Tests for JSON response parsing. All response bodies, valid or corrupt, are synthetic."""

import random
from decimal import Decimal

from pricetide.schemas import CURRENCY_RESPONSES, RATE_RESPONSES
from pricetide.sources.responses import (
    parse_currency_entries,
    extract_quotes_to,
    parse_rate_entries,
)
from tests.support import by_hand
from tests.support.rows import (
    make_currency_response,
    collect_sorted,
    create_df,
    sort_rows,
    read_table,
    make_rate_response,
)

RESPONSE_BODIES = [
    '{"date": "2025-03-03", "rates": {"NOK": 11.505, "USD": "1.5", "XNOK": 7, "NOKX": 2e-3}}',
    '{"rates":{"NOK":0.1234567890123456789015,"A":1e-25,"B":1000000,"C":-0,"D":-1e99,"E":5e-22}}',
    '{"rates":{"A":999999.9999999999999999999995,"B":"NaN","C":"","D":0e99}}',
    '{"rates":{"A":null,"B":true,"C":{"NOK":1},"D":[1],"NOK":" 2.50 ","F":"1,5","G":":5"}}',
    '{"rates":{"NOK":1,"A":2,"NOK":3,"A":"x"}}',
    '{"rates":{"NOK":1,"\\u004eOK":4,"":5,"a\\":1,\\"b":6,"A":7,"A":null}}',
    '{"rates":{"NOK":1},"note":{"rates":{"NOK":9}},"rates":{"NOK":2}}',
    '{"rates":{"NOK":1},"rates":5}',
    '{"rates":5,"rates":{"NOK":6}}',
    '\r\n\t{ "rates" : { "NOK" : 1.0E+1 } }\n',
    '{"rates":"{\\"NOK\\":1}"}',
    '{"rates":{}}',
    '{"rates":[]}',
    '{"rates":{"NOK":1}} trailing',
    '{"rates":{"NOK":1}},{"end":"end"}]',
    '[{"rates":{"NOK":1}}]',
    '{"rates":{"NOK":NaN}}',
    '{"rates":{"NOK":01}}',
    '{"rates":{"NOK":1.}}',
    '{"rates":{"NOK":1,}}',
    "{'rates':{'NOK':1}}",
    '{"rates":{"NOK":1',
    "<html>" + "x" * 100_000,
    '{"rates":{' + ",".join(f'"K{i % 4000}":{i}' for i in range(5000)) + "}}",
    "null",
    "",
    None,
]


def assert_matches_python_parser(spark, responses: list[dict]) -> None:
    expected = []
    for response in responses:
        entries = by_hand.rate_entries(response)
        for target, value in (
            entries.items() if isinstance(entries, dict) else [(None, entries)]
        ):
            rate_and_reason = (
                (value, None) if isinstance(value, Decimal) else (None, value)
            )
            expected.append((response["response_id"], target, *rate_and_reason))

    responses_df = create_df(spark, RATE_RESPONSES, responses)
    columns = ("response_id", "target_currency", "exchange_rate")
    assert collect_sorted(
        parse_rate_entries(responses_df), *columns, "reject_reason"
    ) == sort_rows(expected)
    expected_nok_quotes = [
        entry[:3] for entry in expected if entry[1] == "NOK" and entry[2]
    ]
    assert collect_sorted(extract_quotes_to(responses_df), *columns) == sort_rows(
        expected_nok_quotes
    )


def test_edge_case_rate_bodies_match_python_parser(spark):
    responses = [
        make_rate_response(response_id, "EUR", 1, body)
        for response_id, body in enumerate(RESPONSE_BODIES)
    ]
    responses += [
        make_rate_response(-1, "EUR", 1, RESPONSE_BODIES[0], status=500),
        make_rate_response(-2, "", 1, "", status=None),
    ]
    assert_matches_python_parser(spark, responses)


def test_fuzzed_rate_bodies_match_python_parser(spark):
    rng = random.Random(1)

    def corrupt_body(body: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body))
            inserted_char = rng.choice(["", *'"\\{}[]:,-.0e \n\tx'])
            body = (
                body[:position] + inserted_char + body[position + rng.randint(0, 1) :]
            )
        return body

    bodies = [corrupt_body(rng.choice(RESPONSE_BODIES[:11])) for _ in range(6000)]
    assert_matches_python_parser(
        spark, [make_rate_response(n, "EUR", 1, body) for n, body in enumerate(bodies)]
    )


def test_sample_rates_are_parsed_without_precision_loss(spark, data_dir):
    assert_matches_python_parser(spark, read_table(data_dir, "rate_responses"))


def test_currency_entries_are_validated_independently(spark):
    body = """{
        "A": {"name": "first", "symbol": "x"},
        "B": {"digits": 2, "symbol": null, "name": " \\u20ac \\"b\\": 1 "},
        "C": {"name": 840, "symbol": "c"},
        "D": {"name": "840"},
        "E": {"name": "{e}", "symbol": ["e"]},
        "F": "{\\"name\\": \\"f\\", \\"symbol\\": null}",
        "G": null,
        "H": {"name": "h", "name": null, "symbol": ""},
        "": {"name": "", "symbol": ""},
        "A": {"name": "last", "symbol": ":"}
    }"""
    bodies = [body, "[]", '"text"', body[:-1], None, "{}"]
    responses = [
        make_currency_response(run_id, 0, text) for run_id, text in enumerate(bodies)
    ]
    entries_df = parse_currency_entries(create_df(spark, CURRENCY_RESPONSES, responses))
    assert collect_sorted(entries_df, "code", "name", "symbol", "reject_reason") == [
        ("", "", "", None),
        ("A", "last", ":", None),
        ("B", ' € "b": 1 ', None, None),
        ("C", None, "c", "bad_name"),
        ("D", "840", None, "missing_symbol"),
        ("E", "{e}", None, "bad_symbol"),
        ("F", None, None, "not_object"),
        ("G", None, None, "not_object"),
        ("H", None, "", "bad_name"),
    ]
