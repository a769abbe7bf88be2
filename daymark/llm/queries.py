"""Ready-made corpus jobs over a folder with ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that tokenise use ``word_bpe_49k.json`` from
``tokenizer_dir``, by default the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from daymark.llm import (
    language,
    near_duplicates,
    neighbours,
    packing,
    search,
    sharding,
    suffix_dedup,
    token_counts,
    tokens,
    warc,
)
from daymark.llm.vocabulary import Vocabulary
from daymark.runtime import new_scratch_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1

# The search jobs use rows whose id is a multiple of this value as queries.
QUERY_EVERY = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output``, deduplicating large payloads, and return the capture index."""
    output = output or new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output)
    return warc.index_captures(warc.read_warc(spark, output)).drop("url")


ARCHIVE_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    marked AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM marked"""


def search_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every 50th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % QUERY_EVERY == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries, top=10)


SEARCH_SIMILAR_DOCUMENTS_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms FROM documents),
    corpus AS (SELECT count(*) AS n, avg(len(terms)) AS mean_length FROM split),
    postings AS (
        SELECT doc_id, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, len(terms) AS length, unnest(terms) AS term FROM split) GROUP BY doc_id, length, term),
    scored AS (
        SELECT query.doc_id AS query_id, hit.doc_id, sum(
            ln(1 + (n - hit.df + 0.5) / (hit.df + 0.5))
            * hit.tf * 2.2 / (hit.tf + 1.2 * (0.25 + 0.75 * hit.length / mean_length))) AS score
        FROM postings query JOIN postings hit USING (term), corpus
        WHERE query.doc_id % 50 = 0 GROUP BY ALL)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 8) DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scored QUALIFY rank <= 10"""


def search_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for every 50th vector, excluding the vector itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_vector_index(embeddings), queries
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), load_word_vocabulary(tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte passage, with a digest of the remaining bytes."""
    marked = suffix_dedup.mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    decoded = tokens.decode(
        tokens.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests)


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilaritySettings(shingle_words=2)
    )


def shard_by_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts.

    ``law`` is the balancing criterion, always ``bytes``. ``grown_shard`` is null because adding a shard would
    reassign rows across all shards.
    """
    sharded = sharding.shard_documents(
        read_table(spark, data_dir, "documents"), shards=8
    )
    balance_criterion = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_criterion, "shard", "slot", grown_shard
    )


def pack_by_source(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences that follow the corpus's source mixture, and return each piece with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, load_word_vocabulary(tokenizer_dir), END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
