"""Column functions for text cleaning, null handling, keyword matching, listing URLs and timestamps.

All functions are independent of the session time zone.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    decode,
    encode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    trunc,
    try_to_binary,
    when,
)

from marketsift.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps each label to its keywords. Where priority matters, earlier labels take precedence.
Lexicon = Mapping[str, Sequence[str]]

# Matches valid 2- to 4-byte UTF-8 sequences (RFC 3629) in a string with one character per byte.
_UTF8_MULTIBYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

MICROS_PER_SECOND = 1_000_000


# --- Text


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return as_column(text).rlike(r"(?U)\S")


def or_default(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def first_non_empty(*columns: ColumnOrName, default: str | None = None) -> Column:
    """Return the first non-null, non-empty value, falling back to ``default``."""
    return coalesce(*map(empty_as_null, columns), lit(default))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract capture group 1 of the first regex match, or null if it is missing or empty."""
    return empty_as_null(regexp_extract(text, pattern, 1))


def remove_substrings(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    return reduce(
        lambda acc, substring: replace(acc, lit(substring)), substrings, as_column(text)
    )


def first_word(text: ColumnOrName) -> Column:
    """Return the text before the first space, or all of it if there is none. Marketplace titles start with the brand."""
    return substring_index(text, " ", 1)


def fold_address(address: ColumnOrName) -> Column:
    """Normalize an address for comparison by lowercasing it and trimming spaces."""
    return trim(lower(address))


def joined(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate parts with a separator. Unlike ``concat_ws``, returns null if any part is null."""
    separator_col = lit(separator)
    return concat(*[column for part in parts for column in (separator_col, part)][1:])


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword, or false for null input. Case- and accent-sensitive."""
    text = as_column(text)
    return reduce(or_, (text.contains(keyword) for keyword in keywords)).eqNullSafe(
        True
    )


def keyword_flags(text: ColumnOrName, lexicon: Lexicon) -> dict[str, Column]:
    """Build a 0/1 indicator column per label. Keywords match as substrings, so negated mentions also count."""
    text = as_column(text)
    return {
        label: contains_any(text, keywords).cast("int")
        for label, keywords in lexicon.items()
    }


def first_label(
    text: ColumnOrName, lexicon: Lexicon, default: str | None = None
) -> Column:
    """Return the first label with a matching keyword, falling back to ``default``."""
    text = as_column(text)
    (label, keywords), *remaining = lexicon.items()
    label_expr = when(contains_any(text, keywords), label)
    for label, keywords in remaining:
        label_expr = label_expr.when(contains_any(text, keywords), label)
    return label_expr.otherwise(default)


# --- Listing URLs


def canonical_link(link: ColumnOrName) -> Column:
    """Strip the fragment and query string from a URL to get a stable listing identifier."""
    return substring_index(substring_index(link, "#", 1), "?", 1)


def decode_base64(encoded: ColumnOrName) -> Column:
    """Decode base64 to text, dropping invalid UTF-8 bytes. Returns null for malformed input or bad padding."""
    encoded = as_column(encoded)
    is_well_formed = encoded.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        length(encoded) % 4 == 0
    )
    octets = decode(
        try_to_binary(when(is_well_formed, encoded), lit("base64")), "ISO-8859-1"
    )
    valid_octets = regexp_replace(octets, rf"({_UTF8_MULTIBYTE})|[\x80-\xFF]", "$1")
    return encode(valid_octets, "ISO-8859-1").cast("string")


# --- Timestamps without time zone


def parse_capture_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    text = as_column(text)
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, text).try_cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return trunc(day_of(timestamp), "week")


def clock_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for timestamp arithmetic."""
    elapsed = as_column(timestamp) - lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")
