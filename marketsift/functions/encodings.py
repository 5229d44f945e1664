"""Detect a saved page's character encoding from its bytes as a browser does, and decode the page.

Detection uses only column expressions. Spark decodes only a few encodings natively, so non-UTF-8 pages, and
only those, are sent to Python's codecs.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    decode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from marketsift.functions import ColumnOrName, as_column
from marketsift.functions.text import first_match

UTF_8, WESTERN = "utf-8", "windows-1252"

# Encodings from the WHATWG Encoding Standard and their aliases, excluding the numbered labels generated by
# ``_build_encoding_labels``. Several aliases name a legacy encoding that browsers decode as its superset.
_ALIASES = {
    UTF_8: "utf8 unicode-1-1-utf-8 unicode11utf8 unicode20utf8 x-unicode20utf8",
    "ibm866": "866 cp866 csibm866",
    "iso-8859-2": "l2 latin2",
    "iso-8859-3": "l3 latin3",
    "iso-8859-4": "l4 latin4",
    "iso-8859-5": "cyrillic",
    "iso-8859-6": "arabic asmo-708 ecma-114",
    "iso-8859-7": "ecma-118 greek greek8",
    "iso-8859-8": "hebrew iso-8859-8-i logical visual",
    "iso-8859-10": "l6 latin6",
    "iso-8859-15": "csisolatin9 l9",
    "koi8-r": "koi koi8 koi8_r",
    "koi8-u": "koi8-ru",
    "macintosh": "mac x-mac-roman",
    "x-mac-cyrillic": "x-mac-ukrainian",
    "windows-874": "dos-874 tis-620",
    WESTERN: "ansi_x3.4-1968 ascii cp819 csisolatin1 ibm819 iso-ir-100 iso_8859-1:1987 l1 latin1 us-ascii",
    "windows-1254": "l5 latin5",
    "gbk": "chinese gb2312 gb_2312 gb_2312-80 x-gbk",
    "gb18030": "",
    "big5": "big5-hkscs cn-big5 x-x-big5",
    "euc-jp": "x-euc-jp",
    "iso-2022-jp": "csiso2022jp",
    "shift_jis": "ms932 ms_kanji shift-jis sjis windows-31j x-sjis",
    "euc-kr": "korean ks_c_5601-1987 ksc5601 windows-949",
}
_ISO_SUPERSETS = {1: WESTERN, 9: "windows-1254", 11: "windows-874"}

# An ASCII-readable declaration of one of these encodings cannot be correct, so browsers override it.
_ENCODING_OVERRIDES = {
    **dict.fromkeys(("utf-16", "utf-16be", "utf-16le", "ucs-2", "unicode"), UTF_8),
    "x-user-defined": WESTERN,
}

_BYTE_ORDER_MARKS = {
    UTF_8: b"\xef\xbb\xbf",
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
}

# Codecs for encodings that Python names differently, or whose same-named codec covers only a subset.
CODECS = {
    "x-mac-cyrillic": "mac_cyrillic",
    "windows-874": "cp874",
    "gbk": "gb18030",
    "big5": "big5hkscs",
    "shift_jis": "cp932",
    "euc-kr": "cp949",
}

# Number of leading bytes scanned for an encoding declaration.
PRESCAN_BYTES = 1024

_ATTRIBUTE = (
    r"""(?:[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+)"""
)
# Also matches comments and other tags, so that anything resembling a declaration inside them is skipped.
_META_TAG = rf"(?s)<!(?=--).*?(?:-->|\z)|(<meta(?=[\s/]){_ATTRIBUTE}*+[\s/]*+>)|</?[a-z][^\s>]*+{_ATTRIBUTE}*+|<[!/?][^>]*+"


def _build_encoding_labels() -> dict[str, str]:
    labels = {
        label: name
        for name, aliases in _ALIASES.items()
        for label in (name, *aliases.split())
    }
    for part in (*range(1, 12), *range(13, 17)):
        iso_labels = (
            f"{prefix}{part}"
            for prefix in ("iso-8859-", "iso8859-", "iso8859", "iso_8859-")
        )
        labels |= dict.fromkeys(
            iso_labels, _ISO_SUPERSETS.get(part, f"iso-8859-{part}")
        )
    for code_page in range(1250, 1259):
        labels |= dict.fromkeys(
            (f"windows-{code_page}", f"cp{code_page}", f"x-cp{code_page}"),
            f"windows-{code_page}",
        )
    return labels


# Maps each lowercase label to its canonical encoding name.
ENCODING_LABELS = _build_encoding_labels()


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract the value of a meta tag's first attribute with the given name."""
    value = first_match(
        tag,
        rf"""\A<meta{_ATTRIBUTE}*?[\s/]*+{name}\s*+=\s*+("[^"]*+|'[^']*+|[^\s>]*+)""",
    )
    return btrim(value, lit("\"' \t\n\f\r"))


def declared_encoding(content: ColumnOrName) -> Column:
    """Return the first known encoding declared by a meta tag's ``charset`` or content type, or null if none."""
    encodings = from_json(
        lit(json.dumps(ENCODING_LABELS | _ENCODING_OVERRIDES)), "map<string,string>"
    )

    def extract_encoding(tag: Column) -> Column:
        content_type_charset = first_match(
            _extract_attribute(tag, "content"),
            r"""charset\s*+=\s*+["']?\s*+([^\s;"']++)""",
        )
        is_content_type = _extract_attribute(tag, "http-equiv") == "content-type"
        label = coalesce(
            _extract_attribute(tag, "charset"),
            when(is_content_type, content_type_charset),
        )
        return try_element_at(encodings, label)

    prescan_text = lower(decode(substring(content, 1, PRESCAN_BYTES), "ISO-8859-1"))
    tags = array_remove(regexp_extract_all(prescan_text, lit(_META_TAG), 1), "")
    return get(array_compact(transform(tags, extract_encoding)), 0)


def _detection_result(
    encoding: Column | str, decided_by: str, skipped_bytes: int = 0
) -> Column:
    fields = {"encoding": encoding, "decided_by": decided_by, "skipped": skipped_bytes}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def detect_encoding(content: ColumnOrName, fallback: str = WESTERN) -> Column:
    """Return a struct of a page's ``encoding``, detection method (``decided_by``) and BOM byte count (``skipped``).

    A byte-order mark takes precedence (``bom``), followed by ``declared_encoding`` (``meta``). With neither, the
    encoding is UTF-8 if the bytes are valid UTF-8, and ``fallback`` otherwise (``default``).
    """
    if fallback.lower() not in ENCODING_LABELS:
        raise ValueError(f"unknown encoding: {fallback!r}")
    content = as_column(content)
    bom_results = [
        when(
            substring(content, 1, len(bom)) == lit(bom),
            _detection_result(encoding, "bom", len(bom)),
        )
        for encoding, bom in _BYTE_ORDER_MARKS.items()
    ]
    meta_results = transform(
        array_compact(array(declared_encoding(content))),
        lambda name: _detection_result(name, "meta"),
    )
    default_encoding = when(is_valid_utf8(content.cast("string")), UTF_8).otherwise(
        ENCODING_LABELS[fallback.lower()]
    )
    return coalesce(
        *bom_results,
        get(meta_results, 0),
        _detection_result(default_encoding, "default"),
    )


def decode_page(content: ColumnOrName, detection: ColumnOrName) -> Column:
    """Decode a page's bytes using the result of ``detect_encoding``. Invalid bytes are replaced with U+FFFD."""
    # The UDF closure must capture only plain values, or executors would have to import this module.
    codecs = dict(CODECS)

    @arrow_udf("string")
    def transcode(contents: pa.Array, encodings: pa.Array) -> pa.Array:
        pages = zip(
            contents, (codecs.get(name, name) for name in encodings.to_pylist())
        )
        texts = (
            data.as_py().decode(codec, "replace") if data.is_valid else None
            for data, codec in pages
        )
        return pa.array(texts, pa.string())

    encoding = as_column(detection)["encoding"]
    body = substr(content, as_column(detection)["skipped"] + 1)
    transcoded = transcode(when(encoding != UTF_8, body), encoding)
    return when(encoding == UTF_8, make_valid_utf8(body.cast("string"))).otherwise(
        transcoded
    )
