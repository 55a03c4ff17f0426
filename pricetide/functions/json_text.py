"""Strict, lossless parsing of JSON objects with ``from_json``.

On its own, ``from_json`` converts numbers via double, cannot distinguish ``840`` from ``"840"`` and
ignores text after the first value. To avoid this, a regular expression first quotes numbers and
prefixes strings with a colon. Objects are then parsed as maps of *encoded values*:

    ``:Euro`` a string    ``1.5e-05`` a number    ``{...`` an object    ``[...`` an array
    ``true`` or ``false`` a boolean               SQL null for JSON null

If an object has duplicate keys, the last occurrence takes precedence.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_filter,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SCALAR_PREFIX_PATTERN = (
    rf'(?:"{_STRING_BODY_PATTERN}"|[^":]++|:(?!{_WHITESPACE_PATTERN}["\d-]))*+'
)
_NEXT_SCALAR_PATTERN = rf'\G({_SCALAR_PREFIX_PATTERN})(?:(:){_WHITESPACE_PATTERN}"({_STRING_BODY_PATTERN})"|:{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}))'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def parse_object(document: Column) -> Column:
    """Parse a document into a map of encoded values; null unless it is exactly one JSON object."""
    encoded = regexp_replace(document, _NEXT_SCALAR_PATTERN, '$1:"$2$3$4"')
    # The sentinel is the second element only if the object has no trailing content. The input
    # cannot spoof it, because its string values have been prefixed with a colon.
    with_sentinel = concat(lit("["), encoded, lit(',{"end":"end"}]'))
    parsed = from_json(with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return _evaluate_once(parsed, lambda v: when(get(v, 1)["end"] == "end", get(v, 0)))


def is_object(encoded: Column) -> Column:
    return encoded.startswith("{")


def as_object(encoded: Column) -> Column:
    """Parse a nested object into a map of encoded values. Return null for other types."""
    return when(is_object(encoded), from_json(encoded, "map<string,string>"))


def as_string(encoded: Column) -> Column:
    """Decode a string value. Return null for other types."""
    return when(encoded.startswith(":"), substr(encoded, lit(2)))


def as_text(encoded: Column) -> Column:
    """Return the decoded value of a string, or the original literal of a number."""
    return coalesce(as_string(encoded), encoded)


def get_member(members: Column, name: str) -> Column:
    """Return the encoded value for key ``name``, or null if it is missing or JSON null."""
    matches = map_filter(members, lambda key, _: key == name)
    return try_element_at(map_values(matches), lit(-1))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate an array of ``(key, value)`` structs, keeping the last entry for each key."""

    def sort_key(entry: Column, index: Column) -> Column:
        return struct(entry.key.alias("key"), -index, entry.alias("entry"))

    def keep_first_per_key(ranked: Column) -> Column:
        return F.filter(ranked, lambda e, i: ~e.key.eqNullSafe(get(ranked, i - 1).key))[
            "entry"
        ]

    sorted_entries = sort_array(transform(entries, sort_key))
    has_duplicates = size(array_distinct(entries["key"])) < size(entries)
    return when(
        has_duplicates, _evaluate_once(sorted_entries, keep_first_per_key)
    ).otherwise(entries)


def flatten_object(document: Column, name: str) -> Column:
    """Extract the object ``name`` as ``,key:text,key:text``. A fast path for typical documents.

    Applies if ``name`` is the document's last member and all other values, outside and inside it,
    are numbers or strings without special characters. A single regex match then validates the
    document and extracts the object at a quarter of the cost of parsing. Otherwise returns null.
    """
    whitespace = r"[ \n]*+"
    member_pattern = rf'{whitespace}"\w*+"{whitespace}:{whitespace}(?:{_NUMBER_PATTERN}|"[\w./+-]*+"){whitespace}'
    object_pattern = rf'{whitespace}"{name}"{whitespace}:{whitespace}\{{({member_pattern}(?:,{member_pattern})*+)\}}{whitespace}'
    document_pattern = (
        rf"\A{whitespace}\{{(?:{member_pattern},)*+{object_pattern}\}}{whitespace}\z"
    )
    body = regexp_extract(document, document_pattern, 1)
    for character in '" \n':
        body = replace(body, lit(character))
    return _evaluate_once(body, lambda text: when(text != "", concat(lit(","), text)))


def parse_flat_entries(flattened: Column) -> Column:
    """Parse ``flatten_object`` output into a ``(key, value)`` array. Values match ``as_text``."""
    return transform(
        split(substr(flattened, lit(2)), ","),
        lambda pair: struct(
            substring_index(pair, ":", 1).alias("key"),
            substring_index(pair, ":", -1).alias("value"),
        ),
    )


def get_flat_member(flattened: Column, name: str) -> Column:
    """Return the value for key ``name`` in ``flatten_object`` output, or null if it is missing."""
    prefix = f",{name}:"
    remainder = substring_index(flattened, prefix, -1)
    return when(flattened.contains(prefix), substring_index(remainder, ",", 1))
