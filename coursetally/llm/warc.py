"""Read and write WARC archives as a chunked record table.

Each record spans one or more rows keyed by `record_id` and `chunk_number`, with a size-limited
chunk of the payload in `data`. Reads and writes are streamed chunk by chunk, so memory use stays
low regardless of record size. Each task processes one archive at a time.

Archives can be on any filesystem that Spark and Arrow both access through the same URI, such as
S3, HDFS or a mounted directory.
"""

import io
import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from string import ascii_uppercase, digits
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursetally.llm import warc_format
from coursetally.llm.tasks import Batches, map_batches, with_salt
from coursetally.operators.evaluation import materialize
from coursetally.operators.joins import null_safe_join
from coursetally.operators.skew import find_hot_keys
from coursetally.session import shuffle_partitions

_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
    }
)
_BYTES_PER_BATCH, _BYTES_PER_ROW = 8 << 20, 1 << 10
_MANIFEST = "manifest"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _iter_chunk_rows(archive_uri: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive_uri)
    with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
        try:
            for chunk in warc_format.read_chunks(stream, chunk_bytes):
                record_id = warc_format.get_header(chunk.headers, "WARC-Record-ID")
                yield {
                    "archive": archive_uri,
                    "record_id": record_id,
                    **chunk._asdict(),
                }
        except (ValueError, OSError) as error:
            error.add_note(f"While reading {archive_uri}")
            raise


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list externally written *.warc and *.warc.gz files as an `archive` column."""
    options = {"pathGlobFilter": "*.warc{,.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(input_dir, "binaryFile", **options).select(
        F.col("path").alias("archive")
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the `archive` paths committed by `write_chunks`, excluding orphan files from failed tasks."""
    manifest_df = spark.read.parquet(f"{input_dir}/{_MANIFEST}")
    return manifest_df.select(F.concat(F.lit(f"{input_dir}/"), "name").alias("archive"))


def read_chunks(archives_df: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Read each `archive` into a chunked record table.

    Each row has `record_id`, a zero-based `chunk_number` and `data`, plus the record's `archive`,
    WARC `headers`, `http_head` and `payload_bytes`. `bytes_so_far` and `sha1_so_far` are the
    cumulative payload size and digest through that chunk. An empty payload produces one empty
    chunk. A corrupt archive fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive_uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _iter_chunk_rows(archive_uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += (
                    len(row["data"]) + len(row["http_head"]) + _BYTES_PER_ROW
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    paths_df = (
        archives_df.select("archive")
        .dropna()
        .repartition(shuffle_partitions(archives_df.sparkSession))
    )
    return map_batches(paths_df, read_partition, _CHUNK_SCHEMA)


def _group_chunks_by_record(batches: Batches) -> Iterator[Iterator[dict]]:
    """Group consecutive chunk rows into one iterator per record."""
    record_count = 0

    def assign_record_number(row: dict) -> int:
        nonlocal record_count
        record_count += row["chunk_number"] == 0
        return record_count

    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return (chunks for _, chunks in groupby(rows, assign_record_number))


def _write_record(stream: pa.NativeFile, chunks: Iterator[dict]) -> None:
    first_chunk = next(chunks)
    headers = dict(first_chunk["headers"])
    writer = warc_format.RecordWriter(
        stream, headers, first_chunk["http_head"], first_chunk["payload_bytes"]
    )
    for chunk in chain([first_chunk], chunks):
        writer.write(chunk["data"])
    writer.close()


def _write_sorted_chunks(
    chunks_df: DataFrame, output_dir: str, archive_bytes: int
) -> None:
    """Write chunks to archives. Each record's chunks must be contiguous and ordered in one partition.

    Each task attempt uses unique file names and renames an archive once it is complete. Spark
    commits the file names from only one attempt to the manifest.
    """

    def write_partition(batches: Batches) -> Batches:
        filesystem, path = _resolve_filesystem(output_dir)
        prefix = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
        records = _group_chunks_by_record(batches)
        for file_index, first_record in zip(count(), records):
            filename = f"{prefix}-{file_index:03}.warc.gz"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{filename}.open", compression=None
            ) as stream:
                for record in chain([first_record], records):
                    _write_record(stream, record)
                    if stream.tell() >= archive_bytes:
                        break
            filesystem.move(f"{path}/{filename}.open", f"{path}/{filename}")
            yield pa.record_batch({"name": [filename]})

    projected_df = chunks_df.select(
        "chunk_number", "headers", "http_head", "payload_bytes", "data"
    )
    map_batches(projected_df, write_partition, "name string").write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )


def write_chunks(
    chunks_df: DataFrame, output_dir: str, archive_bytes: int = 1 << 30
) -> None:
    """Write a chunked record table to archives, rolling over once a file reaches `archive_bytes`.

    The input does not need to be sorted. Fails if the directory already has a manifest, or if a
    record has missing or duplicate chunks.
    """
    partitioned_df = chunks_df.repartition("archive", "record_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "archive", "record_id", "chunk_number"
    )
    _write_sorted_chunks(sorted_df, output_dir, archive_bytes)


def header(name: str) -> Column:
    """Look up a WARC header in the `headers` column by case-insensitive name."""
    matching_headers = F.map_filter(
        "headers", lambda key, _: F.lower(key) == name.lower()
    )
    return F.get(F.map_values(matching_headers), 0)


def _record_id(page_key: Column, occurrence: Column) -> Column:
    digest = F.md5(F.concat_ws(":", page_key, occurrence))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(digest_col: str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32, the conventional encoding in WARC files."""
    hex_groups = (F.substring(digest_col, start, 10) for start in range(1, 40, 10))
    base32_groups = (
        F.lpad(F.conv(hex_group, 16, 32), 8, "0") for hex_group in hex_groups
    )
    return F.translate(
        F.concat(*base32_groups),
        (digits + ascii_uppercase)[:32],
        ascii_uppercase + "234567",
    )


def _with_page_key(pages_df: DataFrame) -> DataFrame:
    """Add a `page_key` shared only by duplicate rows. Hot ids, including null, are salted per row."""
    salted_df = pages_df.withColumn("ticket", F.lit(None).cast("long"))
    is_hot_key = find_hot_keys(pages_df, ["page_id"])
    if is_hot_key is not None:
        salted_df = salted_df.filter(~is_hot_key).unionByName(
            with_salt(pages_df.filter(is_hot_key))
        )
    return salted_df.withColumn(
        "page_key", F.concat_ws(":", "page_id", "digest", "ticket")
    ).drop("ticket")


def _resolve_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `record_id` and, for revisits, a `response` struct with the referenced `id` and `url`.

    Duplicate payloads are detected by digest. The payloads themselves are shuffled by page key.
    """
    by_page = pages_df.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "page_id", "digest", "page_key"
    )
    counts_df = materialize(
        by_page.agg(F.count("*").alias("n_rows"), F.min("url").alias("url"))
    )
    canonical_page = F.max(F.struct("page_id", "page_key", "url")).alias("largest")
    responses_df = (
        counts_df.groupBy("digest")
        .agg(canonical_page, F.sum("n_rows").alias("n_copies"))
        .filter("n_copies > 1")
    )
    response = F.struct(
        _record_id(F.col("largest.page_key"), F.lit(1)).alias("id"), "largest.url"
    )
    duplicates_df = null_safe_join(counts_df, responses_df, ["digest"]).select(
        "page_key", response.alias("response")
    )
    occurrence = F.row_number().over(Window.partitionBy("page_key").orderBy("url"))
    return (
        pages_df.join(duplicates_df, "page_key", "left")
        .withColumn("record_id", _record_id(F.col("page_key"), occurrence))
        .withColumn(
            "response",
            F.when(F.col("response.id") != F.col("record_id"), F.col("response")),
        )
    )


def write_pages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = 1 << 20,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row. `captured_at` defaults to now.

    The payload is the UTF-8 encoded HTML. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with
    the largest page id is stored as a response, and all others, including duplicates of that row,
    as revisits referencing it. Null ids sort lowest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )

    is_revisit = F.col("response").isNotNull()
    warc_date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Refers-To": F.col("response.id"),
        "WARC-Refers-To-Target-URI": F.col("response.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Profile": F.when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records_df = _resolve_revisits(_with_page_key(pages_df), min_revisit_bytes).select(
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        F.format_string(http_head_template, "size").cast("binary").alias("http_head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length("payload"), F.lit(1)), F.lit(chunk_bytes)
    )
    payload_chunks = F.transform(
        chunk_starts, lambda start: F.substr("payload", start, F.lit(chunk_bytes))
    )
    chunks_df = records_df.withColumn("payload_bytes", F.length("payload"))
    chunks_df = chunks_df.select(
        "*", F.posexplode(payload_chunks).alias("chunk_number", "data")
    )
    _write_sorted_chunks(chunks_df, output_dir, archive_bytes)


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, taking the size and SHA-1 of the bytes read from its last chunk.

    The columns are `record_id`, `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`
    and `refers_to`. For revisits, the last three come from the referenced record, with `refers_to`
    holding its page id. They are null if that record is not in the input.
    """
    records_df = materialize(
        chunks_df.filter(F.col("bytes_so_far") == F.col("payload_bytes")).select(
            "record_id",
            header("Page-ID").try_cast("long").alias("page_id"),
            header("WARC-Target-URI").alias("url"),
            header("WARC-Type").alias("record_type"),
            "payload_bytes",
            F.col("sha1_so_far").alias("payload_digest"),
            header("WARC-Refers-To").alias("response_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_df = records_df.filter(~is_revisit)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = originals_df.select("record_id", *payload_cols, "page_id").toDF(
        "response_id", *payload_cols, "refers_to"
    )
    responses_df = responses_df.filter(F.col("response_id").isNotNull()).distinct()
    revisits_df = null_safe_join(
        records_df.filter(is_revisit).drop(*payload_cols),
        responses_df,
        ["response_id"],
        "left",
    )
    return originals_df.unionByName(revisits_df, allowMissingColumns=True).drop(
        "response_id"
    )
