"""Test column expressions on edge-case inputs, with ANSI mode on and off."""

import base64
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from marketsift.functions import documents, numbers, text
from marketsift.functions.numbers import (
    comma_price,
    digits_price,
    exact_mean,
    first_amount,
    in_euros,
    join_price_parts,
    listed_unit_price,
    money_label,
    pack_weight,
    pack_weight_by_unit,
    pound_price,
    rounded_stddev,
    strict_price,
)
from marketsift.functions.text import (
    canonical_link,
    clock_micros,
    decode_base64,
    parse_capture_time,
    week_of,
)
from marketsift.plans.products.offers import NO_SPECIALTY, SPECIALTIES

HUGE_NUMBER = "9" * 400
DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000

CASES = {
    "strip": (text.strip, {"\xa0\n a b \t": "a b", "": "", None: None}),
    "is_filled": (
        text.is_filled,
        {" \xa0\n": False, "": False, " a": True, None: None},
    ),
    "first_word": (
        text.first_word,
        {"Acme seco": "Acme", " Acme": "", "A\xa0b c": "A\xa0b", "uno": "uno"},
    ),
    "fold_address": (text.fold_address, {"  ÑUÑOA \t ": "ñuñoa \t", None: None}),
    "joined": (
        lambda c: text.joined("_", lit("a"), c),
        {"b": "a_b", "": "a_", None: None},
    ),
    "first_label": (
        lambda c: text.first_label(c, SPECIALTIES, NO_SPECIALTY),
        {
            "urinary metabolic": "Weight management",
            "sensitive": NO_SPECIALTY,
            None: NO_SPECIALTY,
        },
    ),
    "plain_decimal": (
        numbers.plain_decimal,
        {
            " -4.5\xa0": -4.5,
            "+.5": 0.5,
            "5.": 5.0,
            "4,5": None,
            "12d": None,
            "1e3": None,
            "NaN": None,
        }
        | {
            ".": None,
            "1.2.3": None,
            HUGE_NUMBER: None,
            f"-{HUGE_NUMBER}": None,
            "٣": None,
        },
    ),
    "plain_integer": (
        numbers.plain_integer,
        {" +7\n": 7, "1.234": None, "2147483648": None, "": None},
    ),
    "decimal_comma": (
        numbers.decimal_comma,
        {"4,5": 4.5, "4.5": 4.5, "1.234,5": None, "": None},
    ),
    "joined_count": (
        numbers.joined_count,
        {"2 dorm.": 2, "1 a 2": 12, "-": 0, "90000000000": 0, None: 0},
    ),
    "digits_before": (
        lambda c: numbers.digits_before(c, ["m2", "m²"]),
        {"piso 3, 55\xa0m2": "55", "54,5 m²": "5", "55 km2": None, "1" * 200_000: None},
    ),
    "strict_price": (
        strict_price,
        {
            "$520.000": 520000.0,
            "$ 450.000/mes": 450000.0,
            "$520.000\n-5%": 0.0,
            "UF 15": 0.0,
            None: 0.0,
        },
    ),
    "digits_price": (
        digits_price,
        {"$520.000\n-5%": 5200005.0, "UF 15": 15.0, "Consultar": 0.0, HUGE_NUMBER: 0.0},
    ),
    "first_amount": (first_amount, {"$520.000\n-5%": 520000.0, "UF 15": 15.0, "": 0.0}),
    "pound_price": (pound_price, {"£1,045.17": 1045.17, "n/a": None, "Â£5": None}),
    "comma_price": (
        comma_price,
        {"54,99 €": 54.99, "1.234,56 €": None, "Agotado": None},
    ),
    "join_price_parts": (
        lambda c: join_price_parts(c, lit("99")),
        {"24,": "24.99", None: "0.99"},
    ),
    "in_euros": (
        lambda c: in_euros(lit(49000.0), c),
        {"CLP": 50.0, "EUR": 49000.0, None: 49000.0},
    ),
    "money_label": (
        lambda c: money_label(c.cast("double")),
        {"616500.5": "$616,501", "2.5": "$3", "1499999.49": "$1,499,999"},
    ),
    "listed_unit_price": (
        listed_unit_price,
        {"12 kg 5,42 €/kg": 5.42, "2,5 kg 8,00 €/kg": 2.5, "12 kg": None},
    ),
    "pack_weight": (
        pack_weight,
        {
            "2,5 kg": 2.5,
            "12 x 400 g": 0.4,
            "12 Kg": 0.012,
            "400 g 9,50 €/kg": 400.0,
            "3\xa0kg": None,
        },
    ),
    "pack_weight_by_unit": (
        pack_weight_by_unit,
        {"12 Kg": 12.0, "400 g 9,50 €/kg": 0.4, "800GR": 0.8},
    ),
    "canonical_link": (
        canonical_link,
        {"https://a.example/x?p=1#f": "https://a.example/x", "a#b?c": "a", "": ""},
    ),
    "decode_base64": (
        decode_base64,
        {"L2E=": "/a", "L2E": None, "a": None, "L2E=L2E=": None, "L2 E=": None},
    ),
    "json_type": (
        lambda c: documents.json_type(
            documents.get_field(documents.parse_json_object(c), "a")
        ),
        {
            '{"a": 1e3}': "number",
            '{"a": "1"}': "string",
            '{"a": null}': "null",
            '{"A": 1}': None,
        }
        | {
            '{"a": []}': "array",
            '{"a": 1} x': None,
            '{"a": 1}, 2]': None,
            '[{"a": 1}]': None,
        },
    ),
    "beyond the variant parser": (
        lambda c: documents.string_or_null(
            documents.get_field(documents.parse_json_object(c), "a")
        ),
        {
            f'{{"b": {DEEPLY_NESTED_JSON}, "a": "}}:\\"\\u00f1"}}': '}:"ñ',
            f'{{"{"n" * 60_000}": 1,\n"a": "x"}} ': "x",
        }
        | {
            '{"b": {"c": 1, "c": 2, "a": "y"}, "a": "x"}': "x",
            '{"a": "y", "a": "x"}': "x",
        }
        | {
            f'{{"b": {HUGE_NUMBER * 3}, "a": "x"}}': "x",
            f'{{"a": "x", "b": {DEEPLY_NESTED_JSON[:-1]}}}': None,
        }
        | {
            f'{{"a": "x", "b": {DEEPLY_NESTED_JSON}}}, {{"seal": true}}': None,
            '{"a": "x", "b": {"c": "\\q"}}': None,
        }
        | {
            '{"a": "x", "b": [1,]}': None,
            '{"a": "x", "b": [NaN]}': None,
            """{"a": "x", "b": ['c']}""": None,
        },
    ),
    "parse_capture_time": (
        parse_capture_time,
        {
            "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30),
            "2026-02-30 10:00:00": None,
        }
        | {
            "2026-03-02 24:00:00": None,
            "2026-03-02 10:00:00\n": None,
            "2026-03-02": None,
        },
    ),
    "week_of": (
        lambda c: week_of(c.cast("timestamp_ntz")),
        {
            "2026-03-08 23:59:59": date(2026, 3, 2),
            "2026-03-09 00:00:00": date(2026, 3, 9),
        },
    ),
    "clock_micros": (
        lambda c: clock_micros(c.cast("timestamp_ntz")),
        {
            "1969-12-31 23:59:59.5": -500_000,
            "2026-03-29 02:30:00": 1_774_751_400_000_000,
        },
    ),
    "above": (
        lambda c: numbers.above(c.cast("double"), 1000),
        {"1000": False, "1001": True, "NaN": False},
    ),
    "is_finite": (
        lambda c: numbers.is_finite(c.cast("double")),
        {"-0.0": True, "NaN": False, "-Infinity": False},
    ),
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


@pytest.mark.parametrize("name", CASES)
def test_expression(session, name):
    function, expected = CASES[name]
    input_df = session.range(1, numPartitions=1).select(
        explode(lit(list(expected))).alias("value")
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


def test_decode_base64_drops_only_invalid_utf8_bytes(spark):
    rng = random.Random(1)
    fragments = [
        b"a",
        "ñ".encode(),
        "�".encode(),
        "🌊".encode(),
        *(bytes([n]) for n in b"\x80\xa0\xbf\xc0\xe0\xed\xf0\xf4\xff"),
    ]
    payloads = [b"".join(rng.choices(fragments, k=8)) for _ in range(500)]
    encoded_df = spark.createDataFrame(
        [(base64.b64encode(payload).decode(),) for payload in payloads], "value string"
    )
    decoded = [row[0] for row in encoded_df.select(decode_base64("value")).collect()]
    assert decoded == [payload.decode("utf-8", "ignore") for payload in payloads]


def test_mean_and_stddev_round_half_up_using_decimal_values(spark):
    groups = {
        "mean": [1.0, 1.01],
        "spread": [8.1, 8.1, 8.1, 8.11],
        "vast": [1e30, 3e30],
        "none": [None],
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    result = df.groupBy("key").agg(exact_mean("v", 2), rounded_stddev("v", 2)).collect()
    assert {key: stats for key, *stats in result} == {
        "mean": [1.01, 0.01],
        "spread": [8.1, 0.01],
        "vast": [pytest.approx(2e30), pytest.approx(math.sqrt(2) * 1e30)],
        "none": [None, None],
    }
