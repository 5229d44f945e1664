"""Typed access to schemaless JSON documents using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    coalesce,
    concat,
    create_map,
    element_at,
    from_json,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from marketsift.functions import ColumnOrName, as_column, let
from marketsift.functions.numbers import finite_or_null

# Maps the prefix of Spark's variant type name to the JSON type, for every type except numbers.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def _parse_as_variant(text: Column) -> Column:
    """Parse an object's fields with the variant parser, or return null if it rejects the text.

    The parser stops after the first value and ignores the rest. To detect trailing content, the text
    is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel
    is the second element only if nothing follows the object.
    """
    sentinel = xxhash64(text).cast("string")

    def extract_if_valid(parsed: Column) -> Column:
        fields = try_variant_get(parsed, "$[0]", "map<string,variant>")
        return when(try_variant_get(parsed, "$[1]", "string") == sentinel, fields)

    return let(
        try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]"))),
        extract_if_valid,
    )


def _is_well_formed(text: Column) -> Column:
    """Validate JSON without materializing it, by emptying its strings and parsing up to a trailing sentinel."""
    with_sentinel = concat(
        lit("["),
        regexp_replace(text, _JSON_STRING_PATTERN, '""'),
        lit(',{"seal":true}]'),
    )
    return get(
        from_json(with_sentinel, "array<struct<seal: boolean>>", STRICT_JSON_OPTIONS), 1
    )["seal"]


def _parse_top_level(text: Column) -> Column:
    """Parse a well-formed object's fields, emptying nested objects and arrays. Duplicate keys keep the last value."""

    def append_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("{", "[")
        is_closing = token.isin("}", "]")
        depth = acc["depth"] + is_opening.cast("int") - is_closing.cast("int")
        is_top_level = least(acc["depth"], depth) == 1
        output_token = when(~is_top_level, "").when(token == ":", ",").otherwise(token)
        return struct(
            depth.alias("depth"), concat(acc["flat"], output_token).alias("flat")
        )

    def to_map(items: Column) -> Column:
        keys = F.filter(items, lambda _, index: index % 2 == 0).cast("array<string>")

        def get_last_value(key: Column) -> Column:
            return element_at(
                items, (1 - 2 * array_position(reverse(keys), key)).cast("int")
            )

        return map_from_arrays(
            array_distinct(keys), transform(array_distinct(keys), get_last_value)
        )

    tokens = regexp_extract_all(
        text, lit(rf'(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}:]++)++|.'), 0
    )
    flattened = aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("flat")), append_token
    )["flat"]
    return let(
        from_json(
            concat(lit("["), flattened, lit("]")), "array<variant>", STRICT_JSON_OPTIONS
        ),
        to_map,
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON object into a map from top-level key to variant; otherwise return null.

    The variant parser rejects deep nesting, very long keys and numbers, and duplicate keys. Only rejected
    input goes through a slower fallback parser, which has none of those limits.
    """
    text = as_column(text)
    fields = coalesce(
        _parse_as_variant(text), when(_is_well_formed(text), _parse_top_level(text))
    )
    return when(text.rlike(r"\A\s*+\{"), fields)


def get_field(document: ColumnOrName, name: str) -> Column:
    """Return a top-level field as a variant, or SQL null if it is missing. A JSON null is a regular variant value."""
    return try_element_at(document, lit(name))


def json_type(value: ColumnOrName) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``; null for a missing value."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    type_names = create_map(
        *(lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return when(
        as_column(value).isNotNull(),
        coalesce(try_element_at(type_names, type_prefix), lit("number")),
    )


def string_or_null(value: ColumnOrName) -> Column:
    """Return the text of a JSON string, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def number_or_null(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for any other value, including quoted numbers."""
    is_number = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, finite_or_null(as_column(value).try_cast("double")))
