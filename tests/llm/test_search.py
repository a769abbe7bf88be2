import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from daymark.llm import queries
from daymark.llm.postings import Postings
from daymark.llm.search import Index, build_index, search
from daymark.llm.wand import Bm25, TopKSearch
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text


def count_terms(text):
    return Counter(
        regex.findall(
            r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
        )
    )


class BruteForceBM25:
    def __init__(self, docs):
        self.docs = [
            (doc.doc_id, count_terms(doc.text))
            for doc in docs
            if doc.doc_id is not None
        ]
        self.holders = Counter(
            term for _, term_counts in self.docs for term in term_counts
        )
        self.mean_length = sum(
            term_counts.total() for _, term_counts in self.docs
        ) / len(self.docs)

    def idf(self, term):
        return math.log1p(
            (len(self.docs) - self.holders[term] + 0.5) / (self.holders[term] + 0.5)
        )

    def check(self, hits, query_text, top_k):
        scored_docs = []
        query_terms = count_terms(query_text)
        for doc_id, term_counts in self.docs:
            length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / self.mean_length)
            if matched_terms := query_terms & term_counts:
                scored_docs.append(
                    (
                        -math.fsum(
                            self.idf(t)
                            * term_counts[t]
                            * 2.2
                            / (term_counts[t] + length_norm)
                            for t in matched_terms
                        ),
                        doc_id,
                    )
                )
        expected = sorted(scored_docs)[:top_k]
        assert [hit["doc_id"] for hit in hits] == [doc_id for _, doc_id in expected]
        assert [hit["score"] for hit in hits] == pytest.approx(
            [-score for score, _ in expected], rel=1e-8
        )


@pytest.mark.parametrize(("words", "top", "most_scored"), [(2, 3, 0.5), (40, 10, 1)])
def test_pruning_scores_fewer_documents_without_changing_results(
    words, top, most_scored
):
    docs = [
        Doc(doc_id, generate_text(doc_id % 1500, 5 + doc_id % 1500 % 40))
        for doc_id in range(2000)
    ]
    reference = BruteForceBM25(docs)
    query_texts = [generate_text(9000 + query_id, words) for query_id in range(20)]
    query_postings = Postings.invert(
        pa.array(range(len(query_texts))), pa.array(query_texts)
    )
    idf = np.array([reference.idf(term) for term in query_postings.terms.to_pylist()])
    searcher = TopKSearch(
        query_postings, idf, reference.mean_length, Bm25(), top, block_size=16
    )
    for shard in (docs[1200:], docs[:1200]):
        searcher.scan(
            Postings.invert(
                pa.array(doc.doc_id for doc in shard),
                pa.array(doc.text for doc in shard),
            )
        )
    hits = searcher.results().to_pylist()
    for query_id, text in enumerate(query_texts):
        reference.check([hit for hit in hits if hit["query_id"] == query_id], text, top)
    assert searcher.work["scored"] < min(
        searcher.work["entered"], most_scored * len(docs) * len(query_texts)
    )


@pytest.mark.parametrize("block_size", [1, 256])
def test_ranks_nearly_equal_scores_correctly(block_size):
    words = [f"w{i}" for i in range(200)]
    query_postings = Postings.invert(pa.array([0]), pa.array([" ".join(words)]))
    idf = np.array(
        [8 + int(term[1:]) * 1e-9 for term in query_postings.terms.to_pylist()]
    )
    searcher = TopKSearch(query_postings, idf, 1.0, Bm25(), 3, block_size)
    searcher.scan(Postings.invert(pa.array(range(200)), pa.array(words)))
    assert searcher.results()["doc_id"].to_pylist() == [199, 198, 197]


@pytest.mark.parametrize("shard_bytes", [600, 10**7])
def test_sharded_search_matches_brute_force(spark, odd_docs, tmp_path, shard_bytes):
    build_index(odd_docs, str(tmp_path / "my index"), shard_bytes)
    query_texts = {
        1: generate_text(1, 80),
        2: "LONE",
        3: None,
        4: "absent",
        5: "46 漢字 absent",
        6: generate_text(3, 40),
        None: "lone",
    }
    queries_df = spark.createDataFrame(
        [*query_texts.items(), (2, "LONE")], "query_id long, text string"
    ).coalesce(1)
    hits = (
        search(Index.load(spark, str(tmp_path / "my index")), queries_df, top=3)
        .orderBy("rank")
        .collect()
    )
    reference = BruteForceBM25(EDGE_CASE_DOCS)
    for query_id, text in query_texts.items():
        reference.check(
            [hit for hit in hits if hit.query_id == query_id], query_id and text, 3
        )


def test_lane_count_scales_with_index_size_without_changing_results(spark):
    docs = [
        Doc(doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(120)
    ]
    index = build_index(create_docs_df(spark, docs).repartition(6))
    assert [len(index.lanes(lane_terms)) for lane_terms in (2400, 800, 1)] == [1, 3, 6]
    assert sorted(path for lane in index.lanes(800) for path in lane) == sorted(
        index.shards.inputFiles()
    )
    queries_df = create_docs_df(spark, docs[:4]).withColumnRenamed("doc_id", "query_id")
    hits = search(index, queries_df, lane_terms=1).orderBy("rank").collect()
    reference = BruteForceBM25(docs)
    for doc in docs[:4]:
        reference.check(
            [hit for hit in hits if hit.query_id == doc.doc_id], doc.text, 10
        )


def test_no_documents_or_no_queries(no_docs, odd_docs):
    query_exprs = ["doc_id AS query_id", "text"]
    assert (
        search(build_index(no_docs), odd_docs.selectExpr(query_exprs)).collect() == []
    )
    assert (
        search(build_index(odd_docs), no_docs.selectExpr(query_exprs)).collect() == []
    )


def test_search_job_matches_reference_sql(spark, medium_dir):
    result_df = queries.search_similar_documents(spark, medium_dir)
    assert_matches_sql(result_df, queries.SEARCH_SIMILAR_DOCUMENTS_SQL, medium_dir)
