"""Write web pages to ``.warc.gz`` archives and read those archives in parallel byte ranges.

Tasks access files through ``pyarrow.fs``, so the directory may be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    md5,
    sequence,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daymark.llm.batches import split_batches_by_size, resolve_filesystem
from daymark.llm.frames import (
    map_batches,
    salted_lookup,
    store,
    utf8,
    with_group_aggregates,
)
from daymark.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    to_gzip_member,
)
from daymark.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_BYTES_PER_BATCH = 8 << 20

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_dedup_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new directory; return ``(path, records, bytes)`` per file.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_dedup_bytes`` are deduplicated: the page with the largest ID becomes the response record, and pages
    with other IDs become revisit records. Null IDs sort lowest, and duplicate rows produce identical records.
    A null ID or URL omits its header, and spaces and control characters in a URL are percent-encoded.
    Each task writes a temporary file and renames it on completion, so retries do not duplicate output.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    fs, fs_path = files.get_fs_and_path(spark, output_dir)
    fs.mkdirs(fs_path)
    output_dir, timestamp = (
        files.qualify_path(spark, output_dir),
        f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(
                batches, "payload", _PAYLOAD_BYTES_PER_BATCH
            )
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task, (arrow_fs, base_path) = TaskContext.get(), resolve_filesystem(output_dir)
        filename = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{base_path}/_attempt-{task.taskAttemptId()}"
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            sizes = [
                stream.write(_page_to_gzip_member(row, timestamp))
                for row in itertools.chain([first_row], rows)
            ]
        arrow_fs.move(temp_path, f"{base_path}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{output_dir}/{filename}"],
                "records": [len(sizes)],
                "bytes": [sum(sizes)],
            }
        )

    records = _mark_revisits(pages, min_dedup_bytes)
    return store(
        map_batches(records, write_archive, "path string, records long, bytes long")
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Return ``(path, offset, length, headers, payload)`` for each record in the ``*.warc.gz`` files under ``path``.

    No index is needed. Each task scans ``split_bytes`` of a file for the gzip magic, takes the first candidate
    that decodes to WARC records, and reads the records that start in its range. Header names are lowercased.
    Corrupt data, or a file that was compressed as a whole, raises an error with the file path and offset.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, fs_path = resolve_filesystem(split["path"])
            with fs.open_input_file(fs_path) as file:
                stop = min(split["start"] + split_bytes, split["length"])
                try:
                    yield from _to_batches(
                        split["path"],
                        ArchiveReader(file, split["length"]).records(
                            split["start"], stop
                        ),
                    )
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{split['path']}: {error}") from None

    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files_df.where(col("length") > 0).select(
        "path", "length", start_offsets.alias("start")
    )
    return map_batches(
        splits.repartition(max(splits.count(), 1)),
        read_splits,
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_warc``, resolving revisits through ``WARC-Refers-To``.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and hexadecimal SHA-1 ``payload_digest``,
    ``record_type``, ``refers_to`` (the response's page ID) and ``url``. If a revisit's response is missing,
    the columns looked up from that response are null.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    captures = store(
        records.where(is_revisit | (headers["warc-type"] == "response")).select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "offset",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses, revisits = (
        captures.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    response_lookup = responses.select(
        "response_id", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    resolved_revisits = salted_lookup(
        revisits.drop(*payload_cols), response_lookup, "response_id", "offset"
    )
    index_df = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return index_df.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _mark_revisits(pages: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Add each page's ``record_id`` and, for revisits, the response's record ID. Only digests are aggregated."""
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        utf8("html").alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    df = df.withColumn("record_id", _digest_columns("page_id", "url", "content"))
    digests = store(
        df.where(length("payload") >= min_dedup_bytes).select(
            "page_id", "content", "record_id"
        )
    )
    agg_exprs = [
        count("*").alias("copies"),
        F.max(struct("page_id", "record_id")).alias("response"),
    ]
    duplicates = with_group_aggregates(
        digests,
        "content",
        "page_id",
        agg_exprs,
        lambda groups: groups.where("copies > 1"),
    )
    revisits = duplicates.where(~col("page_id").eqNullSafe(col("response.page_id")))
    join_key = _digest_columns("page_id", "content").alias("capture")
    revisits = store(
        revisits.select(
            join_key, col("response.record_id").alias("refers_to")
        ).distinct()
    )
    marked_df = df.select("*", join_key).join(revisits, "capture", "left")
    return marked_df.drop("capture", "content").withColumn(
        "sha1", unhex(sha1("payload"))
    )


def _digest_columns(*columns: str) -> Column:
    """Return a 16-byte MD5 digest of the given columns."""
    return unhex(md5(to_json(struct(*columns))))


def _page_to_gzip_member(page: dict, timestamp: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _urn(page["record_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _urn(page["refers_to"]),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return to_gzip_member(
        headers,
        f"{http_header}\r\n\r\n".encode() + (b"" if is_revisit else page["payload"]),
    )


def _urn(digest: bytes) -> str:
    return f"<{uuid.UUID(bytes=digest, version=3).urn}>"


def _to_batches(path: str, records: Iterator[Record]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        location = {
            "path": path,
            "offset": record.offset,
            "length": record.end - record.offset,
        }
        rows.append(location | {"headers": record.headers, "payload": record.payload})
        buffered_bytes += len(record.block) + location["length"]
        if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
