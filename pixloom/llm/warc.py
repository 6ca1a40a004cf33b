"""Read and write WARC 1.1 archives through a chunked record table.

Payloads are streamed between Spark and the files as rows of record ID, chunk number and size-bounded chunk, and
digests are computed incrementally. Neither the writer nor the reader buffers a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sequence,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pixloom.llm.tasks import BATCH_BYTES, prepare_session, iter_rows
from pixloom.operators.joins import lookup_join
from pixloom.runtime import parallelism
from pixloom.storage import (
    atomic_file,
    list_names,
    materialize,
    qualify_path,
    resolve_uri,
)

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 1 << 24
_ROW_BYTES = 512
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not a WARC file, or has a payload digest mismatch."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write each ``page_id``, ``url`` and ``html`` row as a gzipped record to a new directory, one archive per task.

    Returns each ``archive`` with its ``n_records``. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest ID becomes a response and the rest become revisit records. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and null IDs sort first. Duplicate rows produce identical records.
    Spaces, control and non-ASCII characters in URLs are percent-encoded. Each archive is written atomically.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if list_names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_rows(batches)
        if (first := next(chunks, None)) is not None:
            archive = f"{output_dir}/pages-{TaskContext.get().partitionId():05}.warc.gz"
            with atomic_file(archive) as file:
                n_records = _write_records(
                    file, itertools.chain([first], chunks), date, compression_level
                )
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    prepare_session(spark)
    chunked = _chunk_records(_build_records(pages, min_revisit_bytes), chunk_bytes)
    return materialize(
        chunked.mapInArrow(write_partition, "archive STRING, n_records BIGINT"),
        "archives",
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the ``archive`` column into a chunked record table.

    Each row has its record's headers, ``chunk_no``, ``chunk``, and the cumulative length and hex SHA-1 of the
    payload, so the ``last`` row describes the full payload. An empty payload has one empty chunk. Payloads exclude
    HTTP headers. A corrupt archive fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_row in iter_rows(batches):
            for row in _read_archive(archive_row["archive"], chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["chunk"]) + _ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    prepare_session(archives.sparkSession)
    partitioned = (
        archives.select("archive")
        .dropna()
        .repartition(parallelism(archives.sparkSession))
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    A revisit gets the page ID (as ``refers_to``), length and digest of its response, or nulls if that is missing.
    """
    renames = {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"}
    records = materialize(
        chunks.filter("last").drop("chunk", "archive").withColumnsRenamed(renames),
        "records",
    )
    payload_cols = list(renames.values())
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn(
        "original", lit(None).cast("long")
    )
    originals = non_revisits.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *payload_cols,
    )
    revisits = records.filter(is_revisit).drop(*payload_cols)
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], ["record_id"]
    )
    columns = (
        "page_id",
        *payload_cols,
        "record_type",
        col("original").alias("refers_to"),
        "url",
    )
    return non_revisits.select(*columns).union(resolved.select(*columns))


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build a record with header fields for each page. For revisits, ``original`` is the referenced response."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    url = coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url")
    records = pages.select(col("page_id").cast("long"), url, payload)
    records = records.withColumns(
        {"size": length("payload"), "digest": sha1("payload")}
    )
    # Use a name-based UUID so that task retries write identical records.
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", uuid)

    candidates = records.filter(col("size") >= min_revisit_bytes)
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicates = (
        candidates.groupBy("digest")
        .agg(original, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        records, materialize(duplicates, "payloads"), ["digest"], ["page_id"]
    )
    return joined.withColumn(
        "original", when(col("original.record_id") != col("record_id"), col("original"))
    )


def _chunk_records(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record into ordered, contiguous chunk rows. A revisit has one empty chunk."""
    stored_bytes = when(isnull("original"), col("size")).otherwise(0)
    last_chunk_no = floor(greatest(stored_bytes - 1, lit(0)) / chunk_bytes).cast("int")
    exploded = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    chunk = col("payload").substr(
        col("chunk_no") * chunk_bytes + 1, least(stored_bytes, lit(chunk_bytes))
    )
    return exploded.withColumns(
        {"chunk": chunk, "last": col("chunk_no") == last_chunk_no}
    ).drop("payload")


def _write_records(
    file: BinaryIO, chunks: Iterable[dict], date: str, compression_level: int
) -> int:
    n_records = 0
    for row in chunks:
        if row["chunk_no"] == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            digest = hashlib.sha1()
            file.write(compressor.compress(_format_headers(row, date)))
        digest.update(row["chunk"])
        file.write(compressor.compress(row["chunk"]))
        if row["last"]:
            if not row["original"] and digest.hexdigest() != row["digest"]:
                raise CorruptArchiveError(
                    f"the chunks of {row['record_id']} do not make up its payload"
                )
            file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            n_records += 1
    return n_records


def _format_headers(record: dict, date: str) -> bytes:
    """Serialize the WARC and HTTP headers of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    original = record["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"], string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record['digest'])).decode()}",
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if original else record["size"]),
    }
    if original:
        headers["WARC-Profile"], headers["WARC-Refers-To"] = (
            _REVISIT_PROFILE,
            original["record_id"],
        )
        headers["WARC-Refers-To-Target-URI"] = quote(
            original["url"], string.punctuation
        )
        headers["WARC-Refers-To-Date"] = date
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def _read_archive(archive: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = resolve_uri(archive)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None)
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, archive, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not begin where it should")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{archive}: {error!r}") from error


def _read_record(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    headers = _read_headers(stream)
    remaining = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        while line := stream.readline(min(remaining, _MAX_LINE_BYTES)):
            remaining -= len(line)
            if not line.strip():
                break
    record = {
        "archive": archive,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
    }
    digest, size = hashlib.sha1(), remaining
    for chunk_no in range(max(-(-size // chunk_bytes), 1)):
        chunk = stream.read(expected_bytes := min(remaining, chunk_bytes))
        if len(chunk) != expected_bytes:
            raise EOFError(f"{record['record_id']} is cut off")
        digest.update(chunk)
        remaining -= expected_bytes
        if not remaining and record["record_type"] != "revisit":
            _check_digest(headers, digest.digest())
        progress = {
            "last": not remaining,
            "bytes_so_far": size - remaining,
            "digest_so_far": digest.hexdigest(),
        }
        yield {**record, "chunk_no": chunk_no, "chunk": chunk, **progress}


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line into a dictionary keyed by lowercase name."""
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _check_digest(headers: dict[str, str], digest: bytes) -> None:
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if (
        algorithm == "SHA1"
        and not is_partial
        and expected not in (base64.b32encode(digest).decode(), digest.hex().upper())
    ):
        raise ValueError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
