"""License scan tests. All notices and tags are synthetic test data and grant no license."""

import random
import re

import pytest

from pricetide.llm.license_expressions import LicensePolicy, to_postfix
from pricetide.llm.license_scan import ADDED_COLUMNS, NOTICES, scan_licenses
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support.rows import collect_sorted, create_df

SPDX_TAG = "SPDX-License-Identifier:"


@pytest.mark.parametrize(
    ("line", "postfix", "worth"),
    [
        ("mit", "mit", 1.0),
        ("mit or gpl-3.0+ and agpl-3.0", "mit gpl-3.0+ agpl-3.0 and or", 1.0),
        ("(mit or gpl-3.0) and agpl-3.0 */", "mit gpl-3.0 or agpl-3.0 and", 0.3),
        (
            "mit and gpl-2.0 with font-exception",
            "mit gpl-2.0 font-exception with and",
            0.6,
        ),
        (
            "cc-by-nc-sa-4.0 or licenseref-own. see below",
            "cc-by-nc-sa-4.0 licenseref-own or",
            0.5,
        ),
        ("(" * 5000 + "isc" + ")" * 5000, "isc", 1.0),
    ],
    ids=lambda value: str(value)[:20],
)
def test_expressions_respect_precedence_and_parentheses(line, postfix, worth):
    assert to_postfix(line) == postfix.split()
    assert LicensePolicy().evaluate(to_postfix(line)) == pytest.approx(worth)


@pytest.mark.parametrize(
    "line", ["", "or mit", "mit and", "(mit", "()", "mit with with x", "*/"]
)
def test_malformed_expression_returns_empty_postfix(line):
    assert to_postfix(line) == []


def test_finds_all_occurrences_of_each_phrase(spark):
    rng = random.Random(3)
    fragments = [*NOTICES, "CC", "by", "MIT", "License", "licensed", "cc é", "K", "7"]
    separators = [" ", "-", "\n\n", "_", "", "\u00a0", "\0"]
    texts = ["ends with cc", "by begins"] + [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in range(80)
    ]
    expected = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (n, phrase)
            for n in range(len(words))
            for phrase in sorted(NOTICES)
            if words[n:][: len(phrase.split())] == phrase.split()
        ]
        expected.append(
            (len(words), matches, sorted({NOTICES[phrase] for _, phrase in matches}))
        )
    scanned_rows = (
        scan_licenses(make_documents(spark, texts, 1)).orderBy("doc_id").collect()
    )
    assert [
        (r.n_words, [f[:2] for f in r.findings], r.licenses) for r in scanned_rows
    ] == expected


def test_spdx_tags_override_notices_and_missing_licenses_score_as_unknown(spark):
    cases = [
        (
            f"All rights reserved.\n# {SPDX_TAG} MIT OR\nGPL",
            ["all-rights-reserved"],
            0.0,
        ),
        (
            f"All rights reserved. {SPDX_TAG} MIT OR GPL-2.0",
            ["all-rights-reserved", "gpl-2.0", "mit"],
            1.0,
        ),
        (f"{SPDX_TAG} MIT {SPDX_TAG} LGPL-2.1", ["lgpl-2.1", "mit"], 0.6),
        (SPDX_TAG, [], 0.5),
        ("word " * 500_000 + "CC BY-NC", ["cc-by", "cc-by-nc"], 0.1),
        ("", [], 0.5),
        (None, [], 0.5),
    ]
    scanned_df = scan_licenses(make_documents(spark, [case[0] for case in cases], 1))
    assert [
        row[1:] for row in collect_sorted(scanned_df, "doc_id", "licenses", "score")
    ] == [c[1:] for c in cases]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    df = create_df(spark, "doc_id long, text string", [(None, "mit license")] * 2)
    scanned_df = scan_licenses(with_clashing_columns(df, *ADDED_COLUMNS))
    assert (
        collect_sorted(scanned_df, "doc_id", "n_words", "score") == [(None, 2, 1.0)] * 2
    )
    assert (
        preserves_clashing_columns(scanned_df)
        and scan_licenses(make_documents(spark, [])).isEmpty()
    )
