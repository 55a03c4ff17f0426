"""URL filtering with a small set of site rules and a block list of any size."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from pricetide.llm.batches import wrap_input_row
from pricetide.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from pricetide.operators.skew import lookup_join
from pricetide.sources.scratch import measured

ALLOW, BLOCK = "allow", "block"
ADDED_COLUMNS = "host", "path", "rule", "verdict", "canonical_url", "listed"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_[^=]*|fbclid|gclid|ref)(=|\z)"


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``ADDED_COLUMNS`` to every row of ``pages``, overwriting columns with the same names.

    Both inputs have a ``url`` column. The longest matching rule sets the verdict, with ties broken
    by rule order. If no rule matches, a page is blocked when its canonical URL is on the block list.
    A Bloom filter rules out most pages during the scan; only candidate matches reach the exact hash
    join, where skewed URLs are salted.

    A URL that is null or lacks ``://`` has an empty host and path. URLs without a host never match
    the block list and are allowed. Duplicate pages get the same verdict; the list is deduplicated.
    """
    url = col("url")
    blocked_urls = measured(
        block_list.select(canonicalize_url(url).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    bloom = BlockedBloomFilter(
        blocked_urls, ["canonical_url"], max_bytes=max_filter_bytes
    )
    parsed = wrap_input_row(
        pages,
        ADDED_COLUMNS,
        host=extract_host(url),
        path=extract_path(url),
        canonical_url=canonicalize_url(url),
    )
    candidates, unmatched = bloom.split(parsed)
    joined = lookup_join(
        candidates.withColumn("draw", xxhash64(col("row").cast("string"))),
        blocked_urls.withColumn("listed", lit(True)),
        ["canonical_url"],
        "draw",
        how="left",
        strategy="shuffle_hash",
    )
    rule = _match_longest_rule(rules)
    is_listed = isnotnull("listed")
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        "row.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def extract_host(url: Column) -> Column:
    """Extract the host from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path from after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, index file, trailing slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(index\.html?)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    cases = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
