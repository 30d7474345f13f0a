import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coursetally.llm import warc, warc_format
from tests.llm.corpus import generate_text
from tests.support import assert_rows

# Synthetic test pages; one payload contains text that looks like a WARC record.
PAGES = [
    *((i, f"https://example.org/{i}", "é" * 500) for i in range(30)),
    (40, "https://example.org/a\r\nWARC-Type: revisit", "x" * 999),
    (41, None, "x" * 999),
    (42, "https://example.org/ü", None),
    (43, "https://example.org/", ""),
    (44, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (45, "https://example.org/long", generate_text(1, 40_000)),
    (None, "https://example.org/", "é" * 500),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit("other") for name in ("payload", "digest", "size", "record_id")}
    )


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda row: row[0] or 0)
    }
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def read_archive_records(archives_df):
    records_df = warc.summarize_records(warc.read_chunks(archives_df, chunk_bytes=700))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def test_round_trip_and_copy_via_chunk_table(spark, tmp_path, spread_out):
    source_path = str(tmp_path / "first run")
    copy_path = f"file://{tmp_path}/second run"
    warc.write_pages(
        make_pages_df(spark, PAGES), source_path, chunk_bytes=300, archive_bytes=1500
    )
    assert_rows(
        read_archive_records(warc.read_manifest(spark, source_path)),
        expected_records(PAGES),
    )

    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(source_path).glob("*.warc.gz")
    )
    assert (
        content.count(b"\r\nWARC-Type: revisit\r\n") == 30
        and content.count("é".encode() * 500) == 1
    )
    assert (
        content.count(
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"").digest())
        )
        == 2
    )
    assert content.count(b"WARC-Refers-To-Target-URI: https://example.org/29\r\n") == 30

    chunks_df = warc.read_chunks(
        warc.find_archives(spark, source_path), chunk_bytes=4096
    )
    long_page_chunks = (
        chunks_df.filter(warc.header("page-id") == "45")
        .orderBy("chunk_number")
        .collect()
    )
    for chunk_number, row in enumerate(long_page_chunks):
        payload_prefix = generate_text(1, 40_000).encode()[: 4096 * (chunk_number + 1)]
        assert row["data"] == payload_prefix[4096 * chunk_number :]
        assert row["sha1_so_far"] == hashlib.sha1(payload_prefix).hexdigest()
    warc.write_chunks(chunks_df.orderBy("sha1_so_far"), copy_path)
    assert_rows(
        read_archive_records(warc.read_manifest(spark, copy_path)),
        expected_records(PAGES),
    )


def test_duplicate_rows_are_written_as_revisit_records(spark, space):
    warc.write_pages(make_pages_df(spark, PAGES[:1] * 3), space.path("warc"))
    records_df = warc.summarize_records(
        warc.read_chunks(warc.read_manifest(spark, space.path("warc")))
    )
    assert_rows(
        records_df.select("record_type", "refers_to"),
        [("response", None), *[("revisit", 0)] * 2],
    )
    assert records_df.select("record_id").distinct().count() == 3


def test_duplicate_rows_do_not_skew_archives(spark, space, spread_out):
    rows = PAGES[1:2] * 300 + [(None, None, None)] * 300 + PAGES[:1]
    warc.write_pages(make_pages_df(spark, rows), space.path("warc"))
    chunks_df = warc.read_chunks(warc.read_manifest(spark, space.path("warc")))
    assert (
        max(
            n_records for _, n_records in chunks_df.groupBy("archive").count().collect()
        )
        < 150
    )

    records = warc.summarize_records(chunks_df).collect()
    assert len({row["record_id"] for row in records}) == len(rows)
    assert Counter(
        (row["page_id"], row["record_type"], row["refers_to"]) for row in records
    ) == {
        (1, "response", None): 1,
        (1, "revisit", 1): 299,
        (0, "revisit", 1): 1,
        (None, "response", None): 300,
    }


def test_handles_empty_input(spark, space):
    warc.write_pages(make_pages_df(spark, []), space.path("warc"))
    assert (
        read_archive_records(warc.read_manifest(spark, space.path("warc"))).collect()
        == []
    )


def test_oversized_record_is_streamed_with_bounded_memory():
    archive, block = io.BytesIO(), bytes(1 << 16)
    tracemalloc.start()
    writer = warc_format.RecordWriter(
        archive, {"WARC-Type": "resource"}, b"", 1000 * len(block)
    )
    for _ in range(1000):
        writer.write(block)
    writer.close()
    archive.seek(0)
    chunk_sizes = [
        len(chunk.data)
        for chunk in warc_format.read_chunks(gzip.open(archive), len(block))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunk_sizes == [len(block)] * 1000 and peak_bytes < 2 << 20


def test_parses_folded_and_case_insensitive_headers():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n  b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    chunks = list(warc_format.read_chunks(io.BytesIO(record * 2), 10))
    assert [(chunk.headers["Note"], chunk.data) for chunk in chunks] == [
        ("a b", b"hi")
    ] * 2


# Deliberately malformed archives.
@pytest.mark.parametrize(
    "broken",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nhi"],
)
def test_rejects_malformed_archives(broken):
    with pytest.raises(ValueError, match="record"):
        list(warc_format.read_chunks(io.BytesIO(broken), 10))
