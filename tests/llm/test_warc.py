import gzip
import hashlib
import io
import random

import pytest

from daymark.llm import queries
from daymark.llm.warc import index_captures, read_warc, write_warc
from daymark.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    to_gzip_member,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_split(data, split_bytes):
    splits = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block
        for split in splits
        for record in ArchiveReader(io.BytesIO(data), len(data)).records(*split)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 4096, 10**6])
def test_splits_read_each_record_once_and_ignore_nested_records(split_bytes):
    nested_archive = b"".join(
        to_gzip_member({"WARC-Type": "resource"}, b"inner %d" % i) for i in range(3)
    )
    blocks = [
        b"",
        nested_archive,
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        random.Random(1).randbytes(9000),
        nested_archive,
    ]
    data = b"".join(
        to_gzip_member({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert nested_archive in data
    assert read_blocks_by_split(data, split_bytes) == blocks


def test_reads_large_nested_archive_as_single_record():
    nested_archive = b"".join(
        to_gzip_member({}, random.Random(seed).randbytes(500)) for seed in range(300)
    )
    assert read_blocks_by_split(
        to_gzip_member({}, nested_archive, level=0) + to_gzip_member({}, b"last"),
        30_000,
    ) == [nested_archive, b"last"]


@pytest.mark.parametrize("split_bytes", [700, 10**6])
def test_corrupt_archive_raises_error(split_bytes):
    data = b"".join(
        to_gzip_member({}, random.Random(seed).randbytes(500)) for seed in range(200)
    )
    # Deliberately corrupt inputs: overwritten bytes, truncation, and whole-file instead of per-record gzip.
    for corrupt_data in (
        data[:90_000] + b"????" + data[90_004:],
        data[:-3],
        gzip.compress(gzip.decompress(data)),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupt_data, split_bytes)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = generate_text(1, 400)
    threshold_html = "é" * 500
    small_html = "x" * 999
    pages = [
        (1, "http://a.example/1", large_html, 9),
        (1, "http://a.example/1", large_html, 9),
        (None, None, large_html, 9),
        (9, "http://a.example/a b\r\nWARC-Type: revisit", large_html, None),
        (2, "", threshold_html, 3),
        (3, "http://a.example/ü", threshold_html, None),
        (3, "http://a.example/ü", threshold_html, None),
        (4, None, small_html, None),
        (5, None, small_html, None),
        (6, None, None, None),
        (7, None, "\r\n\r\nWARC/1.1\r\n\r\n", None),
        (8, None, generate_text(2, 300_000), None),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([page[:3] for page in pages], PAGES_SCHEMA).coalesce(2)
    )
    output_dir = tmp_path / "my crawl"
    assert sum(
        row.records for row in write_warc(pages_df, str(output_dir)).collect()
    ) == len(pages)
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC-Record-ID")
        for path in output_dir.iterdir()
    ) == len(pages)

    expected = []
    for page_id, url, html, refers_to in pages:
        payload = (html or "").encode()
        record_type = "response" if refers_to is None else "revisit"
        escaped_url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
                escaped_url,
            )
        )
    assert_same_rows(
        index_captures(
            read_warc(spark, str(output_dir), split_bytes=100_000)
        ).collect(),
        expected,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_no_pages(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], PAGES_SCHEMA).coalesce(1), str(tmp_path)
        ).collect()
        == []
    )
    assert index_captures(read_warc(spark, str(tmp_path))).collect() == []


def test_archive_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.archive_pages(spark, small_dir), queries.ARCHIVE_PAGES_SQL, small_dir
    )
