"""Test WARC round trips, reading third-party archives and skipping decoding of unneeded payloads."""

import gzip
import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from marketsift.llm.warc import (
    ARCHIVED_PAGES_SQL,
    WarcReader,
    archive_pages,
    encode_record,
    gzip_member,
    build_page_records,
    read_archived_pages,
    read_warc,
    write_warc,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def record(record_type, uri, block, extra_headers=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}" + (
        f"WARC-Target-URI: {uri}\r\n" if uri else ""
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


# Synthetic crawl records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    record("warcinfo", None, b"software: other"),
    record(
        "request",
        "http://a.example/",
        b"GET / HTTP/1.1\r\n\r\n",
        "Content-Type: application/http\r\n",
    ),
    record(
        "response",
        "http://a.example/",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\n<p>\r\n4;x=y\r\nhola\r\n0\r\n\r\n",
        "Content-Type: application/http;\r\n msgtype=response\r\nWARC-IP-Address: 192.0.2.1\r\n",
    ),
    record(
        "resource",
        "http://b.example/inner.warc",
        record("response", "http://inner.example/", b"inner"),
    ),
]


@pytest.fixture(scope="module")
def foreign(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    (archive_dir / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (archive_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (archive_dir / "mixed.warc.gz").write_bytes(
        b"".join(
            [
                *map(gzip_member, THIRD_PARTY_RECORDS[:2]),
                *map(gzip.compress, THIRD_PARTY_RECORDS[2:]),
            ]
        )
    )
    (archive_dir / "_unfinished.warc").write_bytes(b"WARC/1.")
    return str(archive_dir)


def test_reads_third_party_archives(spark, foreign):
    records_df = read_warc(spark, foreign)
    responses = records_df.filter("record_type = 'response'").collect()
    assert [
        (row.payload, row.other_fields["warc-ip-address"]) for row in responses
    ] == [(b"<p>hola", "192.0.2.1")] * 3
    assert records_df.count() == 12
    pages_df = read_archived_pages(spark, foreign)
    assert (
        pages_df.collect()
        == [(None, "http://a.example/", "response", None, "<p>hola")] * 3
    )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            "record_type IN ('request', 'resource') AND content_length > 20",
            ["resource"],
        ),
        ("NOT startswith(target_uri, 'http://a')", ["resource"]),
        ("NOT target_uri <=> 'http://a.example/'", ["resource", "warcinfo"]),
        ("target_uri LIKE '%a.example%' AND length(payload) > 0", ["response"]),
    ],
)
def test_predicate_pushdown_preserves_sql_semantics(spark, foreign, condition, kinds):
    assert Counter(
        row.record_type for row in read_warc(spark, foreign, condition).collect()
    ) == Counter(3 * kinds)


def test_skips_decoding_unneeded_payloads(spark, tmp_path):
    # Deliberately corrupt the payload after compression.
    corrupt_member = bytearray(
        gzip_member(
            encode_record([("WARC-Type", "resource")], random.Random(1).randbytes(5000))
        )
    )
    corrupt_member[3000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(THIRD_PARTY_RECORDS[2])
    )
    assert (
        read_warc(spark, str(tmp_path), col("record_type") == "response")
        .first()
        .payload
        == b"<p>hola"
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_reports_corrupt_records_and_reads_valid_records(spark, tmp_path):
    # Cover a corrupt payload, corrupt header fields and a truncated file.
    intact = gzip_member(
        encode_record([("WARC-Type", "resource")], random.Random(1).randbytes(5000))
    )
    bad_payload = intact[:3000] + b"x" * 10 + intact[3010:]
    bad_fields = gzip_member(b"no record\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(
        bad_payload + bad_fields + gzip_member(THIRD_PARTY_RECORDS[2])
    )
    (tmp_path / "b.warc").write_bytes(
        THIRD_PARTY_RECORDS[0] + THIRD_PARTY_RECORDS[1][:25]
    )
    records = read_warc(spark, str(tmp_path), report_damage=True).collect()
    assert Counter(
        (row.record_type, row.payload, row.damage is not None) for row in records
    ) == {
        ("resource", None, True): 1,
        (None, None, True): 2,
        ("response", b"<p>hola", False): 1,
        ("warcinfo", b"software: other", False): 1,
    }
    with pytest.raises(Exception, match="b.warc is damaged"):
        read_warc(
            spark, f"{tmp_path}/b.warc", "record_type = 'warcinfo'", payloads=False
        ).collect()


def test_partitions_are_balanced_by_file_size(tmp_path):
    for name, size in zip("abcd", (600, 300, 200, 100)):
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": tmp_path.as_uri(), "partition_bytes": "600"}
    ).partitions()
    assert [
        "".join(path[-6] for path in partition.paths) for partition in partitions
    ] == ["a", "bcd"]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_edge_case_pages_round_trip(spark, tmp_path, compression):
    long_text = prose(1, 300_000)
    archive_dir = tmp_path / "two words"
    rows = [
        (1, "a\r\nWARC-Type: forged", THIRD_PARTY_RECORDS[2].decode()),
        (2, None, None),
    ]
    rows += [(None, "ñ", long_text), (3, "c", long_text), (3, "c", long_text)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    write_warc(
        build_page_records(pages_df),
        str(archive_dir),
        compression=compression,
        file_bytes=100,
    )
    assert Counter(read_archived_pages(spark, str(archive_dir)).collect()) == {
        (1, "a%0D%0AWARC-Type: forged", "response", None, rows[0][2]): 1,
        (2, "about:blank", "response", None, ""): 1,
        (None, "ñ", "revisit", 3, long_text): 1,
        (3, "c", "response", None, long_text): 2,
    }
    decompress = gzip.decompress if compression == "gzip" else bytes
    assert all(
        decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for file in archive_dir.iterdir()
    )


def test_archive_pages_matches_reference_sql(spark, sample_dir, tmp_path):
    htmls = ["é" * 500, "x" * 999, None, ""] * 3
    pages = [{"page_id": -1 - i, "html": html} for i, html in enumerate(htmls)]
    data_dir = write_tables(
        tmp_path / "full",
        pages=[*pages, *map(vars, read_table_rows(sample_dir, "pages"))],
    )
    assert_same_rows(
        archive_pages(spark, data_dir), run_sql(data_dir, ARCHIVED_PAGES_SQL)
    )
    assert (
        archive_pages(spark, write_tables(tmp_path / "empty", pages=[])).collect() == []
    )


def test_archive_pages_matches_python_reference_and_rejects_existing_output(
    spark, tmp_path
):
    payloads = dict(enumerate(["é".encode() * 500, b"x" * 999, b""] * 2))
    data_dir = write_tables(
        tmp_path,
        pages=[
            {"page_id": page_id, "html": data.decode()}
            for page_id, data in payloads.items()
        ],
    )
    expected = [
        (page_id, len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for page_id, data in payloads.items()
    ]
    expected[0] = (*expected[0][:3], "revisit", 3)
    assert (
        sorted(archive_pages(spark, data_dir, f"{tmp_path}/out").collect()) == expected
    )
    with pytest.raises(FileExistsError):
        archive_pages(spark, data_dir, f"{tmp_path}/out")


def test_writes_and_reads_archives_from_worker_threads(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "<p>hola")], "page_id long, url string, html string"
    )
    with ThreadPoolExecutor(1) as writer, ThreadPoolExecutor(1) as reader:
        writer.submit(write_warc, build_page_records(pages_df), str(tmp_path)).result()
        archived_pages = reader.submit(
            lambda: read_archived_pages(spark, str(tmp_path)).collect()
        ).result()
    assert archived_pages == [(1, "a", "response", None, "<p>hola")]
