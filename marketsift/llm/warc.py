"""Read and write web archives (WARC, ISO 28500; plain or gzipped) with payload deduplication.

The ``warc`` format is a Python data source. It assigns whole files to size-balanced partitions, pushes down
filters on record type and header fields, and decodes payloads only for matching records.
"""

import gzip
import heapq
import io
import math
import operator
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marketsift.llm.frames import non_null_id, spread, text_or_empty
from marketsift.llm.tasks import distribute_library
from marketsift.operators.merging import lookup_join
from marketsift.sources.files import list_names, qualified_uri
from marketsift.workspace import new_scratch_path, stage_as_table

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")

# A gzip header whose "sl" (skip lengths) extra field holds the member's compressed and uncompressed sizes,
# as the standard suggests, so readers can skip a record without decompressing it.
_GZIP_MEMBER_HEADER = struct.Struct("<4s6s6sII")
_MEMBER_START = b"\x1f\x8b\x08\x04"
_NO_TIME = b"\0\0\0\0\0\xff"
_SKIP_LENGTHS = b"\x0c\0sl\x08\0"
_GZIP_MEMBER_TRAILER = struct.Struct("<II")
_HEADER_READ_BYTES = 512

# Errors raised by corrupt data. Other errors may be transient, so they propagate and Spark retries the task.
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_HEADER_COLUMNS = {
    "file": pa.string(),
    **dict.fromkeys(FIELDS, pa.string()),
    "content_length": pa.int64(),
}
SCHEMA = pa.schema(
    {
        **_HEADER_COLUMNS,
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)

PARTITION_BYTES = 128 << 20
FILE_BYTES = 256 << 20

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2048
_BUFFER_BYTES = 1 << 18
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_PUSHDOWN_FILTER_TYPES = (
    *_COMPARISONS,
    datasource.In,
    datasource.EqualNullSafe,
    datasource.IsNull,
    datasource.IsNotNull,
)

MIN_REVISIT_BYTES = 1000

_PAGE_ID = "Marketsift-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_ORIGINAL_BYTES = 128

# DuckDB SQL equivalent of the ``archive_pages`` result, over a ``pages`` view.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


# --- Record encoding and parsing


class Record(NamedTuple):
    """A WARC record with header ``fields`` keyed by lowercase name and a lazy ``block`` reader.

    ``block`` is valid only until the next record is read. If the header could not be parsed, the record
    carries only an error message in ``damage``.
    """

    fields: dict[str, str]
    block: Callable[[], bytes]
    damage: str | None = None


def encode_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding control characters in its fields to prevent header injection."""
    lines = [
        _CONTROL.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member with skip lengths."""
    deflated = zlib.compress(record, 4, -zlib.MAX_WBITS)
    size = _GZIP_MEMBER_HEADER.size + len(deflated) + _GZIP_MEMBER_TRAILER.size
    header = _GZIP_MEMBER_HEADER.pack(
        _MEMBER_START, _NO_TIME, _SKIP_LENGTHS, size, len(record)
    )
    return (
        header + deflated + _GZIP_MEMBER_TRAILER.pack(zlib.crc32(record), len(record))
    )


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = (
        re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        .strip("\r\n")
        .split("\n")
    )
    fields = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not a WARC record: {header[:60]!r}")
    return fields


def _validate_block_length(block: bytes, fields: dict[str, str]) -> bytes:
    if len(block) < int(fields["content-length"]):
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
    return block


def _read_gzip_member(file: BinaryIO, end: int) -> Record:
    """Read the gzip member at the current offset, decompressing only enough to parse the WARC header."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = b""
    while _BLANK_LINE not in content and (
        chunk := file.read(min(_HEADER_READ_BYTES, end - file.tell()))
    ):
        content += decompressor.decompress(chunk)
    header, _, block_prefix = content.partition(_BLANK_LINE)
    fields = _parse_header(header)

    def read_block() -> bytes:
        rest = decompressor.decompress(file.read(end - file.tell()))
        return _validate_block_length(
            (block_prefix + rest)[: int(fields["content-length"])], fields
        )

    return Record(fields, read_block)


def _stream_records(stream: BinaryIO) -> Iterator[Record]:
    lines = []
    for line in iter(stream.readline, b""):
        if line.strip(b"\r\n"):
            lines.append(line)
        elif lines:
            fields, lines = _parse_header(b"".join(lines)), []
            end = stream.tell() + int(fields["content-length"])
            yield Record(
                fields,
                lambda: _validate_block_length(
                    stream.read(end - stream.tell()), fields
                ),
            )
            stream.seek(end)
    if lines:
        raise ValueError(f"the last record is cut off: {lines[0][:60]!r}")


def scan_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield each record with its header parsed and its block decoded on demand.

    Unread blocks are skipped by seeking in plain files and gzip members with skip lengths. Other gzip data
    must be decompressed to find the next record, but unread blocks are discarded without parsing.
    Recovering from corruption requires skip lengths; without them, the scan stops at the first error.
    """
    offset = 0
    while header := file.read(_GZIP_MEMBER_HEADER.size):
        file.seek(offset)
        magic, _, extra, size, _ = _GZIP_MEMBER_HEADER.unpack(
            header.ljust(_GZIP_MEMBER_HEADER.size)
        )
        if (magic, extra) != (
            _MEMBER_START,
            _SKIP_LENGTHS,
        ) or size <= _GZIP_MEMBER_HEADER.size:
            try:
                yield from _stream_records(
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if magic[:2] == b"\x1f\x8b"
                    else file
                )
            except _CORRUPTION_ERRORS as error:
                yield Record(
                    {},
                    bytes,
                    f"near byte {file.tell()}, and unreadable from there on: {error}",
                )
            return
        try:
            yield _read_gzip_member(file, offset + size)
        except _CORRUPTION_ERRORS as error:
            yield Record({}, bytes, f"at byte {offset}: {error}")
        file.seek(offset := offset + size)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into headers and payload, decoding any chunked transfer encoding."""
    headers, *rest = _HTTP_HEAD_END.split(block, maxsplit=1)
    body = b"".join(rest)
    return headers.decode("latin-1"), (
        _decode_chunked(body) if _CHUNKED.search(headers) else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if parsing fails, as some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = min(match.end() + size, len(body))
        chunks.append(body[match.end() : offset])
    return body


# --- Spark data source


def current_warc_date() -> str:
    """Return the current UTC time in ``WARC-Date`` format."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    return (
        isinstance(predicate, _PUSHDOWN_FILTER_TYPES)
        and predicate.attribute[0] in _HEADER_COLUMNS
    )


def _holds(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(predicate, datasource.Not):
        result = _holds(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, datasource.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class _FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Partitions input by whole files and applies pushed-down header filters before reading record blocks."""

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._reports_damage = options.get("report_damage", "false").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._conditions = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._conditions = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[_FilePartition]:
        """Greedily assign files, largest first, to the partition with the fewest bytes."""
        file_system, root = FileSystem.from_uri(self._uri)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            files = [
                file
                for file in file_system.get_file_info(
                    FileSelector(root, recursive=True)
                )
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
                if not any(
                    part.startswith(("_", "."))
                    for part in file.path.removeprefix(root).split("/")
                )
            ]
        target_count = max(
            self._min_partitions,
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
        )
        partitions = [
            _FilePartition([]) for _ in range(max(1, min(target_count, len(files))))
        ]
        size_heap = [(0, index) for index in range(len(partitions))]
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            partition_size, index = size_heap[0]
            partitions[index].paths.append(file.path)
            heapq.heapreplace(size_heap, (partition_size + file.size, index))
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = FileSystem.from_uri(self._uri)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            for record in scan_records(file):
                row = self._header(path, record)
                matches_filters = all(
                    _holds(predicate, row) for predicate in self._conditions
                )
                if matches_filters and self._payloads and not record.damage:
                    try:
                        row |= self._content(record)
                    except _CORRUPTION_ERRORS as error:
                        row["damage"] = f"near byte {file.tell()}: {error}"
                if row["damage"] and not self._reports_damage:
                    raise ValueError(f"{path} is damaged {row['damage']}")
                if matches_filters:
                    yield row

    @staticmethod
    def _header(path: str, record: Record) -> dict:
        other_fields = dict(record.fields)
        row = {
            column: other_fields.pop(name.lower(), None)
            for column, name in FIELDS.items()
        }
        row["content_length"] = (
            None if record.damage else int(other_fields.pop("content-length"))
        )
        return row | {
            "file": path,
            "other_fields": list(other_fields.items()),
            "damage": record.damage,
        }

    @staticmethod
    def _content(record: Record) -> dict:
        if record.fields.get("content-type", "").lower().startswith("application/http"):
            return dict(zip(("http_headers", "payload"), split_http(record.block())))
        return {"payload": record.block()}


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes uniquely named hidden files per task, then publishes those from successful tasks by renaming on commit."""

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._gzip = options.get("compression", "gzip").lower() == "gzip"
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FilePartition:
        file_system, root = FileSystem.from_uri(self._uri)
        slices = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self._gzip)
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                size = file.write(self._encode(self._about(names[-1]))) + file.write(
                    first_record
                )
                while size < self._file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return _FilePartition(names)

    def commit(self, messages: list[_FilePartition]) -> None:
        file_system, root = FileSystem.from_uri(self._uri)
        file_system.create_dir(root)
        for name in chain.from_iterable(message.paths for message in messages):
            file_system.move(f"{root}/_{name}", f"{root}/{name}")

    @staticmethod
    def _about(filename: str) -> dict:
        return {
            "record_type": "warcinfo",
            "record_id": f"<{uuid.uuid4().urn}>",
            "date": current_warc_date(),
            "content_type": "application/warc-fields",
            "other_fields": [("WARC-Filename", filename)],
            "payload": b"software: marketsift\r\nformat: WARC File Format 1.1\r\n",
        }

    def _encode(self, row: dict) -> bytes:
        fields = [(name, row.get(column)) for column, name in FIELDS.items()] + (
            row.get("other_fields") or []
        )
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = f"{row['http_headers']}\r\n\r\n".encode("latin-1") + block
        record = encode_record(
            [(name, value) for name, value in fields if value is not None], block
        )
        return gzip_member(record) if self._gzip else record


class WarcDataSource(datasource.DataSource):
    """WARC data source with one row per record. Unmapped headers go in ``other_fields``, with keys lowercased on read.

    Read options are ``payloads``, ``report_damage``, ``partition_bytes`` and ``min_partitions``. Writes are
    append-only and accept ``compression`` (gzip or none) and ``file_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


# --- Archiving and reading pages


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcDataSource.name())
    ):
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str | None = None, **options
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Filters on record type and other header fields are applied before blocks are decoded, and ``payloads=False``
    skips block decoding entirely. Missing fields are null, and a directory without archives returns no rows.
    A corrupt file raises an error naming the file. With ``report_damage=True``, reading continues and
    corrupt records are returned with an error message in ``damage``, any readable fields, and no payload.
    """
    register(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    records = (
        spark.read.format("warc").options(**options).load(qualified_uri(spark, path))
    )
    if where is not None:
        records = records.where(where)
    # Spark 4.1 reuses one reader per load, so a filter pushed down by one query would leak into all other
    # queries on this DataFrame. A predicate Spark treats as non-deterministic blocks further pushdown.
    return records.where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append records to a directory as new WARC files. Columns outside the ``read_warc`` schema are ignored."""
    spark = records.sparkSession
    register(spark)
    projected = records.select(
        *(name for name in SCHEMA.names if name in records.columns)
    )
    projected.write.format("warc").options(**options).mode("append").save(
        qualified_uri(spark, path)
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page ID and content hash, so a revisit can reference its response without a join."""
    digest = md5(concat_ws(":", page_id, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str | None = None,
) -> DataFrame:
    """Build one WARC record per ``(page_id, url, html)`` row. ``date`` defaults to the current time.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is the ``response``,
    and the rest are ``revisit`` records that reference it and have no payload. Null HTML is treated as empty,
    and pages are never truncated. Null URLs become ``about:blank``, and null IDs sort first. Duplicate rows
    produce identical records. Other columns are ignored, and empty input produces no records.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id",
        non_null_id("page_id").alias("order"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    by_hash = hashed.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.max("order").alias("original"), count("*").alias("pages")
    ).where(col("pages") > 1)
    originals = stage_as_table(duplicates.drop("pages"))
    joined = lookup_join(
        hashed, originals.rows, "content", "left", originals.size * _ORIGINAL_BYTES
    )

    is_revisit = col("original").isNotNull() & (col("order") != col("original"))
    other_fields = create_map(
        lit(_PAGE_ID),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, _REVISIT_PROFILE),
    )
    return joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("order")).alias("record_id"),
        lit(date or current_warc_date()).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        other_fields.alias("other_fields"),
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_archived_pages(
    spark: SparkSession, path: str, **payload_exprs: Column
) -> DataFrame:
    """Read responses and revisits as ``page_id``, ``url``, ``record_type``, ``refers_to`` and derived columns.

    ``payload_exprs`` are named expressions over ``payload``, defaulting to the decoded ``html``. Each is evaluated
    once per response. A revisit inherits the values of the response it references, or gets nulls if that response
    is missing. ``refers_to`` is the referenced page's ID. Page IDs are null in third-party archives.
    """
    payload_exprs = payload_exprs or {
        "html": make_valid_utf8(col("payload").cast("string"))
    }
    page_cols = [
        try_element_at("other_fields", lit(_PAGE_ID.lower()))
        .try_cast("long")
        .alias("page_id"),
        col("target_uri").alias("url"),
        col("record_type"),
    ]
    derived_struct = F.struct(
        *(expr.alias(name) for name, expr in payload_exprs.items())
    ).alias("read")
    responses = read_warc(spark, path, col("record_type") == "response")
    responses = stage_as_table(
        responses.select(*page_cols, "record_id", derived_struct)
    ).rows
    revisits = read_warc(spark, path, col("record_type") == "revisit", payloads=False)
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), "read"
    ).dropDuplicates(["record_id"])
    resolved = lookup_join(
        revisits.select(*page_cols, col("refers_to").alias("record_id")),
        originals,
        "record_id",
    )
    records = responses.unionByName(resolved, allowMissingColumns=True)
    return records.select("page_id", "url", "record_type", "refers_to", "read.*")


def archive_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read back a summary of each record.

    Raises ``FileExistsError`` if ``out`` is not empty, since existing records would be read back too.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = out or new_scratch_path(spark)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    write_warc(build_page_records(spread(pages, "page_id")), folder)

    payload_exprs = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    return read_archived_pages(spark, folder, **payload_exprs).select(
        "page_id", *payload_exprs, "record_type", "refers_to"
    )
