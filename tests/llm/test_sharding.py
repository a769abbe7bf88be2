import random
import zlib
from collections import Counter

from daymark.llm.sharding import shard_documents
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df, generate_text


def validate_and_get_shard_sizes(assignments, docs, num_shards):
    """Assert that each row is assigned exactly once and slots are contiguous, then return shard sizes in bytes."""
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    row_counts = Counter(row.shard for row in assignments)
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(row_counts[shard])
    ]
    assert sorted(row[3:] for row in assignments) == expected_slots
    return [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_duplicate_texts_are_colocated_in_balanced_shards(spark):
    docs = [
        Doc(doc_id, generate_text(doc_id % 400, 5 + doc_id % 400 % 30))
        for doc_id in [*range(500), *range(800, 830)]
    ]
    result_df = shard_documents(create_docs_df(spark, docs), 8)
    assignments = result_df.collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, docs, 8)
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in assignments)
        for size in shard_sizes
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == 400
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_heavily_duplicated_text_is_split_across_shards_to_avoid_skew(
    spark, no_broadcast
):
    docs = [
        Doc(doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(600)
    ]
    assignments = shard_documents(create_docs_df(spark, docs), 8).collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, docs, 8)
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in assignments)
        for size in shard_sizes
    )
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        > 60
    )


def test_label_propagation_reduces_edge_cut_within_shard_capacity(spark):
    rng = random.Random(0)
    docs = [Doc(doc_id, f"{doc_id:04}") for doc_id in range(400)]
    communities = [range(start, 400, 20) for start in range(20)]
    links = [
        tuple(rng.sample(members, 2)) for members in communities for _ in range(70)
    ]
    links_df = spark.createDataFrame(
        [*links, (1, None), (1, 9999), (2, 2)], "source long, target long"
    ).coalesce(1)
    edge_cuts = []
    for rounds in (0, 4):
        assignments = shard_documents(
            create_docs_df(spark, docs), 4, links_df, rounds, slack=0.2
        ).collect()
        assert max(validate_and_get_shard_sizes(assignments, docs, 4)) <= 1.2 * 500
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        edge_cuts.append(
            sum(
                shard_by_doc[source] != shard_by_doc[target] for source, target in links
            )
        )
    assert edge_cuts[1] < 0.6 * edge_cuts[0]


def test_handles_edge_case_documents(odd_docs):
    validate_and_get_shard_sizes(
        shard_documents(odd_docs, 3).collect(), EDGE_CASE_DOCS, 3
    )


def test_no_documents(no_docs):
    assert shard_documents(no_docs, 1).collect() == []
