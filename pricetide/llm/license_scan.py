"""Scan full texts for license notices and SPDX tags with a single Aho-Corasick automaton."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.llm.arrays import counts_to_offsets
from pricetide.llm.batches import Columns, wrap_input_row, map_values
from pricetide.llm.license_expressions import PRECEDENCE, LicensePolicy, to_postfix
from pricetide.llm.words import Words

# Standard names of the four most common license families, mapped to their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The common notices, plus other license names and the opening words of well-known grants.
NOTICES = COMMON_NOTICES | {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"
ADDED_COLUMNS = "n_words", "findings", "licenses", "score"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_TAG_VALUE_PATTERN = re.compile(rb"[ \t:=\"']*([^\r\n]*)")
_SCAN_SCHEMA = (
    "n_words bigint, findings array<struct<word: bigint, phrase: string, expression: string>>,"
    " licenses array<string>, score double"
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    policy: LicensePolicy | None = None,
) -> DataFrame:
    """Scan ``text`` for licenses and add ``ADDED_COLUMNS``, replacing columns of the same name.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. ``notices``
    maps phrases of such words to labels. ``findings`` lists every match, including overlapping
    ones, with its first word's index, its phrase and, for an SPDX tag, the postfix expression.
    ``licenses`` contains the notice labels and SPDX identifiers, deduplicated and sorted.

    ``score`` measures how freely the text may be reused. It comes from the most restrictive
    parseable tag, falling back to the most restrictive notice. Texts with neither, including null
    and empty ones, get the policy's ``unknown`` score. Each row is scanned independently, with no
    deduplication or shuffle.
    """
    scanner = _Scanner(notices, policy or LicensePolicy())
    scan_result = map_values("text", scanner.scan, _SCAN_SCHEMA)
    return wrap_input_row(docs, ADDED_COLUMNS, scan=scan_result).select(
        "row.*", "scan.*"
    )


class _Finding(NamedTuple):
    word: int
    phrase: str
    expression: str | None


class _Scanner:
    def __init__(self, notices: Mapping[str, str], policy: LicensePolicy):
        self.notices, self.policy = notices, policy
        self.automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Columns:
        words = Words(texts, _SEPARATORS, fold_case=True)
        matches_by_text = self._places(words)
        findings = [
            _parse_spdx_tags(words, text_index, matches_by_text.get(text_index, []))
            for text_index in range(len(texts))
        ]
        labels_and_scores = [self._judge(text_findings) for text_findings in findings]
        return {
            "n_words": words.counts,
            "findings": findings,
            "licenses": [labels for labels, _ in labels_and_scores],
            "score": [score for _, score in labels_and_scores],
        }

    def _places(self, words: Words) -> dict[int, list[tuple[int, str]]]:
        """Group (first word index, phrase) matches by text, dropping any that span texts."""
        matches_by_text = defaultdict(list)
        for first_word, last_word, phrase in self._matches(words):
            text_index = int(np.searchsorted(words.bounds, last_word, "right")) - 1
            if first_word >= words.bounds[text_index]:
                matches_by_text[text_index].append((first_word, phrase))
        return matches_by_text

    def _matches(self, words: Words) -> Iterator[tuple[int, int, str]]:
        """Run the automaton over all words, joined by single spaces."""
        byte_mask = words.in_word | np.append(True, words.in_word[:-1])
        normalized_bytes = np.frombuffer(
            words.raw.translate(_SEPARATORS_TO_SPACES), np.uint8
        )[byte_mask]
        space_offsets = counts_to_offsets(words.stop - words.start + 1)
        for end, phrase in self.automaton.iter(
            normalized_bytes.tobytes().decode("latin-1")
        ):
            last_word = int(np.searchsorted(space_offsets, end)) - 1
            yield last_word - phrase.count(" "), last_word, phrase

    def _judge(self, findings: list[_Finding]) -> tuple[list[str], float]:
        labels = {
            self.notices[finding.phrase]
            for finding in findings
            if finding.phrase != SPDX_TAG
        }
        tags = [
            finding.expression.split() for finding in findings if finding.expression
        ]
        scores = (
            map(self.policy.evaluate, tags) if tags else map(self.policy.worth, labels)
        )
        identifiers = {
            token for tag in tags for token in tag if token not in PRECEDENCE
        }
        return sorted(labels | identifiers), min(scores, default=self.policy.unknown)


def _parse_spdx_tags(
    words: Words, text_index: int, matches: list[tuple[int, str]]
) -> list[_Finding]:
    """Return a text's findings in order, parsing each SPDX tag up to the line end or next tag."""
    findings = []
    end_offset = words.text_stop[text_index]
    for first_word, phrase in sorted(matches, reverse=True):
        expression = None
        if phrase == SPDX_TAG:
            tag_value = _TAG_VALUE_PATTERN.match(
                words.raw, words.stop[first_word + SPDX_TAG.count(" ")], end_offset
            )[1]
            expression = " ".join(to_postfix(tag_value.decode("latin-1"))) or None
            end_offset = words.start[first_word]
        findings.append(
            _Finding(first_word - int(words.bounds[text_index]), phrase, expression)
        )
    return findings[::-1]
