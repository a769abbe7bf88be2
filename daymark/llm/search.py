"""Exact top-k BM25 search over a sharded inverted index.

Shards store only counts. The document count, mean document length and per-term document frequencies are computed
over the whole corpus and sent with the queries. Scores are therefore comparable across shards, and merging the
per-shard top-k results gives the global top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    log1p,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from daymark.llm import postings
from daymark.llm.batches import split_batches_by_size, resolve_filesystem
from daymark.llm.frames import (
    doc_id,
    map_batches,
    store,
    top_per_group,
    total,
    sanitized_text,
)
from daymark.llm.postings import Postings
from daymark.llm.wand import Bm25, TopKSearch

_QUERY_BLOCK_BYTES = 12 << 20
_QUERIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class Index:
    """A materialized table with one shard per row, plus corpus-wide statistics."""

    shards: DataFrame
    documents: int
    mean_length: float

    @staticmethod
    def of(shards: DataFrame) -> Index:
        num_docs, mean_length = (
            shards.select(explode("lengths")).agg(count("col"), avg("col")).first()
        )
        return Index(shards, num_docs, mean_length or 1.0)

    @staticmethod
    def load(spark: SparkSession, index_dir: str) -> Index:
        return Index.of(spark.read.schema(postings.SCHEMA).parquet(index_dir))

    def lanes(self, lane_terms: int, at_least: int = 1) -> list[list[str]]:
        """Assign whole index files round-robin to groups (lanes) of up to roughly ``lane_terms`` term occurrences."""
        paths = sorted(self.shards.inputFiles())
        num_groups = max(
            min(
                max(
                    math.ceil(self.documents * self.mean_length / lane_terms), at_least
                ),
                len(paths),
            ),
            1,
        )
        return [paths[group_idx::num_groups] for group_idx in range(num_groups)]


def build_index(
    docs: DataFrame, index_dir: str | None = None, shard_bytes: int = 12 << 20
) -> Index:
    """Index all documents, without a shuffle, in shards of about ``shard_bytes`` of text.

    Terms are lower-cased runs of letters and digits. Every row with a non-null id is indexed, including duplicates;
    null text is treated as empty. ``index_dir`` must be a new path readable by ``pyarrow.fs``; by default the index
    is written under the shared directory.
    """
    texts = docs.select(doc_id().alias("id"), sanitized_text()).dropna()
    return Index.of(
        store(_build_postings(texts, shard_bytes, postings.MAX_TEXTS // 2), index_dir)
    )


def search(
    index: Index,
    queries: DataFrame,
    top: int = 10,
    scorer: Bm25 = Bm25(),
    lane_terms: int = 100_000_000,
) -> DataFrame:
    """Return the ``top`` documents for each ``(query_id, text)`` as ``(query_id, rank, doc_id, score)``.

    Each distinct query term counts once, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by
    ascending ``doc_id``. Only documents containing a query term match, so a query with no terms returns no rows.
    Null query ids are ignored, and duplicate ids keep the lexicographically greatest text.

    The query set can be as large as the corpus. Queries are split into blocks, and index files into groups of up
    to roughly ``lane_terms`` term occurrences. Each task searches one file group for one query block, carrying the
    score thresholds from shard to shard, so task size and retry cost do not grow with the corpus. Tasks read both
    inputs directly from storage, which avoids a shuffle or broadcast for each block and group pair.
    """
    if top < 1:
        raise ValueError("At least one result must be asked for.")
    spark = queries.sparkSession
    mean_length = index.mean_length
    blocks = _query_blocks(queries)
    num_blocks = max(blocks.count(), 1)
    block_files = sorted(
        store(
            _with_idf(blocks, index).repartitionById(num_blocks, "block")
        ).inputFiles()
    )
    file_groups = index.lanes(
        lane_terms,
        at_least=math.ceil(2 * spark.sparkContext.defaultParallelism / num_blocks),
    )

    def search_file_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_idx, group_idx in (
            divmod(task_id, len(file_groups))
            for batch in batches
            for task_id in batch["id"].to_pylist()
        ):
            for row in _read_rows(block_files[block_idx]):
                idf = row["idf"].flatten().to_numpy()
                searcher = TopKSearch(
                    Postings.from_row(row), idf, mean_length, scorer, top
                )
                for shard in (
                    shard
                    for path in file_groups[group_idx]
                    for shard in _read_rows(path)
                ):
                    searcher.scan(Postings.from_row(shard))
                yield searcher.results()

    tasks = spark.range(
        len(block_files) * len(file_groups),
        numPartitions=len(block_files) * len(file_groups),
    )
    candidates = map_batches(
        tasks, search_file_groups, "query_id long, doc_id long, score double"
    )
    ranked = top_per_group(candidates, "query_id", [desc("score"), asc("doc_id")], top)
    return ranked.select("query_id", "rank", "doc_id", "score")


def _build_postings(texts: DataFrame, row_bytes: int, max_texts: int) -> DataFrame:
    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, "text", row_bytes, row_cost=-(-row_bytes // max_texts)
        ):
            yield Postings.invert(batch["id"], batch["text"]).to_row()

    return map_batches(texts, invert_batches, postings.SCHEMA)


def _query_blocks(queries: DataFrame) -> DataFrame:
    """Build an inverted index of the queries, with one block per row, keyed by its minimum query id (``first_id``)."""
    texts = queries.select(
        col("query_id").cast("long").alias("id"), sanitized_text()
    ).dropna()
    texts = store(texts.groupBy("id").agg(F.max("text").alias("text")))
    estimated_bytes = total(
        texts, octet_length("text") + _QUERY_BLOCK_BYTES // _QUERIES_PER_BLOCK
    )
    repartitioned = texts.repartition(
        int(1.1 * estimated_bytes / _QUERY_BLOCK_BYTES) + 1, "id"
    )
    return store(
        _build_postings(
            repartitioned, _QUERY_BLOCK_BYTES, _QUERIES_PER_BLOCK
        ).withColumn("first_id", array_min("ids"))
    )


def _with_idf(blocks: DataFrame, index: Index) -> DataFrame:
    """Add a block number and each term's corpus-wide ``idf``. Both join inputs are pre-aggregated by shard or block."""
    shard_terms = index.shards.select(
        posexplode("terms").alias("place", "term"), "holders"
    )
    doc_freqs = shard_terms.groupBy("term").agg(
        F.sum(col("holders")[col("place")]).alias("holders")
    )
    query_terms = blocks.select(
        "first_id", posexplode("terms").alias("place", "term")
    ).join(doc_freqs, "term", "left")
    doc_freq = zeroifnull("holders")
    idf = log1p((index.documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    weights = query_terms.groupBy("first_id").agg(
        sort_array(collect_list(struct("place", idf)))["idf"].alias("idf")
    )
    block_numbers = blocks.select(
        "first_id", (row_number().over(Window.orderBy("first_id")) - 1).alias("block")
    )
    return blocks.join(weights, "first_id").join(block_numbers, "first_id")


def _read_rows(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(unquote(uri))
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        yield from file.iter_batches(batch_size=1, use_threads=False)
