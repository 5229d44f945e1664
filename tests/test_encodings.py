"""Test that saved pages are decoded as a browser would decode them, using synthetic pages and invalid bytes."""

import codecs
import hashlib
from pathlib import Path

import pytest
from marketsift.functions.encodings import (
    CODECS,
    ENCODING_LABELS,
    decode_page,
    detect_encoding,
)
from marketsift.plans.rentals.listings import extract_portal_cards
from marketsift.sources.files import create_file

KOI8_META_TAG = "<meta charset=koi8-r>"

# Each case is (text, codec used to encode it, expected encoding, expected detection source).
CASES = [
    ("\ufeff" + KOI8_META_TAG + "baños", "utf-8", "utf-8", "bom"),
    ("\ufeff\ufeff🌊\r\n", "utf-16-le", "utf-16le", "bom"),
    ("\ufeffbaños", "utf-16-be", "utf-16be", "bom"),
    ("\ufeff", "utf-8", "utf-8", "bom"),
    ('<META CharSet = " Latin1 ">baños €', "cp1252", "windows-1252", "meta"),
    ("<meta/charset='ISO_8859-15'/>€", "iso-8859-15", "iso-8859-15", "meta"),
    (
        "<meta content=\"text/html;charset='sjis'\" http-equiv=Content-Type>日本①",
        "cp932",
        "shift_jis",
        "meta",
    ),
    (
        "<meta charset=what><meta a=b><meta charset=cp1251 charset=l2>"
        + KOI8_META_TAG
        + "да",
        "cp1251",
        "windows-1251",
        "meta",
    ),
    ("<!--><meta title='a > b' charset=gb2312>中文", "gbk", "gbk", "meta"),
    ("<meta charset=utf-16>baños", "utf-8", "utf-8", "meta"),
    (
        " " * (1024 - len(KOI8_META_TAG)) + KOI8_META_TAG + "да",
        "koi8-r",
        "koi8-r",
        "meta",
    ),
    (
        " " * (1025 - len(KOI8_META_TAG)) + KOI8_META_TAG + "baños",
        "cp1252",
        "windows-1252",
        "default",
    ),
    (
        f"<!-- > {KOI8_META_TAG} --><a title='{KOI8_META_TAG}'><metadata charset=l2>baños",
        "utf-8",
        "utf-8",
        "default",
    ),
    (
        "<meta content='text/html; charset=koi8-r' data-charset=l2>baños €",
        "cp1252",
        "windows-1252",
        "default",
    ),
    ("<meta " + "a " * 600 + "charset=l2>", "ascii", "utf-8", "default"),
    ("<meta charset=rot13>plain", "ascii", "utf-8", "default"),
]


def decode_contents(spark, contents, **options):
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content binary"
    ).coalesce(1)
    detected_df = files_df.withColumn("decision", detect_encoding("content", **options))
    return detected_df.select(
        decode_page("content", "decision"), "decision.encoding", "decision.decided_by"
    ).collect()


def test_encoding_precedence_is_bom_then_meta_tag_then_content(spark):
    actual = decode_contents(spark, [text.encode(codec) for text, codec, *_ in CASES])
    assert actual == [
        (text.removeprefix("\ufeff"), *expected) for text, _, *expected in CASES
    ]


def test_replaces_invalid_bytes_and_uses_custom_fallback_encoding(spark):
    contents = [
        b"<meta charset=utf8>ba\xf1os",
        b"\xff\xfea\x00b",
        "да".encode("cp1251"),
    ]
    texts = [row[0] for row in decode_contents(spark, contents, fallback="CP1251")]
    assert texts == ["<meta charset=utf8>ba\ufffdos", "a\ufffd", "да"]
    with pytest.raises(ValueError, match="klingon"):
        detect_encoding("content", "klingon")


def test_every_encoding_label_resolves_to_a_codec():
    assert all(
        codecs.lookup(CODECS.get(name, name)) for name in ENCODING_LABELS.values()
    )
