"""Serialize typed columns to MongoDB Extended JSON, and parse arbitrary Extended JSON values.

Extended JSON represents types that JSON lacks with wrappers such as ``{"$numberLong":"7"}`` and ``{"$date":...}``.

An object is parsed into a map from key to the compact text of each value. Spark's parser would return the same
text for the string ``"7"`` and the number ``7``, so every string, including keys, is first marked with the prefix
``STRING_MARKER``. A variant would also distinguish them, but it reorders fields and cannot tell ``7.0`` from ``7``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    timestamp_add,
    to_csv,
    to_json,
    transform,
    transform_values,
    translate,
    unhex,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketsift.functions import ColumnOrName, as_column, let, quoted
from marketsift.functions.documents import STRICT_JSON_OPTIONS
from marketsift.functions.text import clock_micros

STRING_MARKER = "'"

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Matches a string after its opening quote. An unterminated string matches to the end, so no text is scanned twice.
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"
_DOUBLE = f"{JSON_NUMBER}|-?Infinity|NaN"
_MILLIS = "-?[0-9]{1,15}"
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:?\d\d)"


# --- Serialization


def _wrapped(wrapper_key: str, content: Column) -> Column:
    return when(content.isNotNull(), struct(content.alias(wrapper_key)))


def _to_canonical_value(value: Column, data_type: DataType) -> Column:
    """Recursively replace numeric, date, timestamp and binary values with their type wrappers."""
    match data_type:
        case ByteType() | ShortType() | IntegerType():
            return _wrapped("$numberInt", value.cast("string"))
        case LongType():
            return _wrapped("$numberLong", value.cast("string"))
        case FloatType() | DoubleType():
            return _wrapped("$numberDouble", value.cast("double").cast("string"))
        case DecimalType():
            return _wrapped("$numberDecimal", value.cast("string"))
        case TimestampType() | TimestampNTZType() | DateType():
            micros = (
                unix_micros(value)
                if data_type == TimestampType()
                else clock_micros(value.cast("timestamp_ntz"))
            )
            millis = call_function("div", micros - pmod(micros, 1000), lit(1000))
            content = struct(millis.cast("string").alias("$numberLong"))
            return when(value.isNotNull(), struct(content.alias("$date")))
        case BinaryType():
            content = struct(
                translate(base64(value), "\r\n", "").alias("base64"),
                lit("00").alias("subType"),
            )
            return _wrapped("$binary", when(value.isNotNull(), content))
        case StructType():
            fields = [
                _to_canonical_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(
                value,
                lambda element: _to_canonical_value(element, data_type.elementType),
            )
        case MapType():
            return transform_values(
                value,
                lambda _, map_value: _to_canonical_value(
                    map_value, data_type.valueType
                ),
            )
    return value


def to_canonical_json(df: DataFrame) -> Column:
    """Serialize each row as one line of canonical Extended JSON, omitting null fields.

    Timestamps are truncated to milliseconds. Those without a time zone are treated as UTC, and dates as midnight.
    """
    fields = [
        _to_canonical_value(col(quoted(field.name)), field.dataType).alias(field.name)
        for field in df.schema
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


# --- Parsing


def parse_marked_document(text: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON object into a map from marked key to marked value; otherwise return null.

    The parser ignores anything after the first value. To detect trailing content, the text is parsed as the first
    element of an array, followed by a sentinel whose key is unmarked and so cannot come from the input. The
    sentinel is the second element only if nothing follows the object.
    """
    marked = regexp_replace(text, f'"{_STRING_REST}', f'"{STRING_MARKER}$1')
    with_sentinel = concat(lit("["), marked, lit(',{"seal":0}]'))

    def extract_if_valid(parsed: Column) -> Column:
        return when(map_contains_key(get(parsed, 1), "seal"), parsed[0])

    fields = let(
        from_json(with_sentinel, "array<map<string,string>>", STRICT_JSON_OPTIONS),
        extract_if_valid,
    )
    return when(as_column(text).rlike(r"\A\s*+\{"), fields)


def parse_marked_object(value: Column) -> Column:
    """Parse an already marked object into a map like the one ``parse_marked_document`` returns."""
    return from_json(value, "map<string,string>", STRICT_JSON_OPTIONS)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` like ``2026-03-02T17:05:09.000Z``, regardless of the session time zone."""
    return to_csv(
        struct(timestamp), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )


def _compact_json(value: Column) -> Column:
    """Strip string markers from JSON and unescape the surrogate pairs the parser emits for characters like emoji."""

    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(rf"\A{_ESCAPED_SURROGATE_PAIR}"), character).otherwise(
            token
        )

    text = regexp_replace(value, f'"{STRING_MARKER}{_STRING_REST}', '"$1')
    tokens = regexp_extract_all(text, lit(rf"{_ESCAPED_SURROGATE_PAIR}|\\.|[^\\]++"), 0)
    return when(
        value.contains("\\uD"), array_join(transform(tokens, unescape), "")
    ).otherwise(text)


def as_json(value: Column) -> Column:
    """Serialize any marked value as compact JSON, with strings quoted."""
    requoted = regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")
    return coalesce(
        _compact_json(when(value.startswith(STRING_MARKER), requoted).otherwise(value)),
        lit("null"),
    )


def _array_elements(value: Column) -> Column:
    """Return each element of a marked array as compact JSON."""
    return transform(from_json(value, "array<string>", STRICT_JSON_OPTIONS), as_json)


def _wrapper_predicate(
    wrapper_key: str, content_pattern: str
) -> Callable[[Column], Column]:
    """Build a predicate for objects whose only key is ``wrapper_key`` and whose value matches ``content_pattern``."""
    prefix = f'{{"{STRING_MARKER}{wrapper_key}":'
    return lambda value: value.startswith(prefix) & value.rlike(
        rf"\A\Q{prefix}\E(?:{content_pattern})\}}\z"
    )


def _marked_string_pattern(pattern: str) -> str:
    return f'"{STRING_MARKER}(?:{pattern})"'


def _unwrap_string(value: Column) -> Column:
    """Extract the last string in a type wrapper."""
    return substring_index(substring_index(value, STRING_MARKER, -1), '"', 1)


def _unwrap_long(value: Column) -> Column:
    return _unwrap_string(value).try_cast("long")


def _millis_to_timestamp(millis: Column) -> Column:
    return timestamp_add(
        "MILLISECOND", millis, lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def _parse_iso_timestamp(value: Column) -> Column:
    return _millis_to_timestamp(
        unix_millis(_unwrap_string(value).try_cast("timestamp"))
    )


def _parse_epoch_timestamp(value: Column) -> Column:
    return _millis_to_timestamp(
        btrim(substring_index(value, ":", -1), lit(f'"{STRING_MARKER}}}')).try_cast(
            "long"
        )
    )


class Form(NamedTuple):
    """A serialization format for a type: ``fits`` tests whether a marked value matches it, and ``read`` parses it."""

    type: str
    fits: Callable[[Column], Column]
    read: Callable[[Column], Column]

    def if_readable(self) -> "Form":
        """Return a copy of this format that matches only values its type can represent."""
        return self._replace(
            fits=lambda value: self.fits(value) & self.read(value).isNotNull()
        )


# The first matching format applies, so a wrapper with invalid content is treated as a plain object.
VALUE_FORMATS = (
    Form(
        "string",
        lambda value: value.startswith(STRING_MARKER),
        lambda value: substr(value, lit(2)),
    ),
    Form(
        "bigint",
        _wrapper_predicate("$numberInt", _marked_string_pattern("-?[0-9]{1,18}")),
        _unwrap_long,
    ),
    Form(
        "bigint",
        _wrapper_predicate("$numberLong", _marked_string_pattern("-?[0-9]{1,19}")),
        _unwrap_long,
    ).if_readable(),
    Form(
        "double",
        _wrapper_predicate("$numberDouble", _marked_string_pattern(_DOUBLE)),
        lambda value: _unwrap_string(value).cast("double"),
    ),
    Form(
        "timestamp",
        _wrapper_predicate(
            "$date",
            rf'\{{"{STRING_MARKER}\$numberLong":{_marked_string_pattern(_MILLIS)}\}}|{_MILLIS}',
        ),
        _parse_epoch_timestamp,
    ),
    Form(
        "timestamp",
        _wrapper_predicate("$date", _marked_string_pattern(_ISO_TIME)),
        _parse_iso_timestamp,
    ).if_readable(),
    Form(
        "string",
        _wrapper_predicate("$oid", _marked_string_pattern(r"[\w-]*+")),
        _unwrap_string,
    ),
    Form("object", lambda value: value.startswith("{"), as_column),
    Form("array", lambda value: value.startswith("["), as_column),
    Form(
        "boolean",
        lambda value: value.isin("true", "false"),
        lambda value: value == "true",
    ),
    Form(
        "bigint",
        lambda value: value.rlike(r"\A-?[0-9]{1,19}\z"),
        lambda value: value.try_cast("long"),
    ).if_readable(),
    # The parser emits a quoted infinity for a number that overflows a double.
    Form("double", isnotnull, lambda value: btrim(value, lit('"')).try_cast("double")),
)


def value_format_bit(value: ColumnOrName) -> Column:
    """Return ``1 << index`` for a marked value's format in ``VALUE_FORMATS``; 0 for null. Combine with bitwise OR."""
    value = as_column(value)
    format_bit = when(value.isNull(), 0)
    for index, fmt in enumerate(VALUE_FORMATS):
        format_bit = format_bit.when(fmt.fits(value), 1 << index)
    return format_bit


def infer_value_type(value: Column) -> Column:
    """Infer the type of a single marked value, before any type widening."""
    return coalesce(*(when(fmt.fits(value), fmt.type) for fmt in VALUE_FORMATS))


def formats_from_bitmask(bitmask: int) -> list[Form]:
    """Return the formats whose bits are set in ``bitmask``."""
    return [fmt for index, fmt in enumerate(VALUE_FORMATS) if bitmask >> index & 1]


def cast_marked_value(value: Column, bitmask: int, column_type: str) -> Column:
    """Cast a marked value in one of the ``bitmask`` formats to ``column_type``, which they must all widen to.

    A field with a single format needs no format check. A ``timestamp`` is a ``timestamp_ntz`` in UTC, and an
    ``array`` holds each element as JSON.
    """

    def parse_and_widen(fmt: Form) -> Column:
        parsed = fmt.read(value)
        if fmt.type in ("array", "object"):
            return (
                _array_elements(parsed)
                if column_type == "array"
                else _compact_json(parsed)
            )
        if fmt.type == column_type:
            return parsed
        return (
            when(parsed.isNotNull(), format_utc_timestamp(parsed))
            if fmt.type == "timestamp"
            else parsed.cast(column_type)
        )

    *conditional_formats, fallback_format = (
        formats_from_bitmask(bitmask) or VALUE_FORMATS[:1]
    )
    result = parse_and_widen(fallback_format)
    for fmt in reversed(conditional_formats):
        result = when(fmt.fits(value), parse_and_widen(fmt)).otherwise(result)
    return result
