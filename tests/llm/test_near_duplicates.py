import itertools
import random

import numpy as np
import pytest

from daymark.llm import queries
from daymark.llm.batches import sizes_to_offsets
from daymark.llm.components import connected_components
from daymark.llm.minhash import super_minhash
from daymark.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    mutate_text,
    create_docs_df,
    generate_text,
)


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        if dst not in (component := components.setdefault(src, {src})):
            component |= components.get(dst, {dst})
            components |= dict.fromkeys(component, component)
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(docs, shingle_size):
    shingle_sets = []
    for doc_id, text in (doc[:2] for doc in docs):
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[start : start + shingle_size])
                    for start in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    pairs = itertools.combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    component_ids = find_connected_components(
        (id_a, id_b)
        for (id_a, shingles_a), (id_b, shingles_b) in pairs
        if 5 * len(shingles_a & shingles_b) >= 4 * len(shingles_a | shingles_b)
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def compute_signatures(hash_sets, signature_size):
    return super_minhash(
        np.concatenate(hash_sets),
        sizes_to_offsets([len(hashes) for hashes in hash_sets]),
        signature_size,
    )


def test_early_termination_does_not_change_signatures():
    hashes = np.random.default_rng(0).integers(2**64, size=400, dtype=np.uint64)
    singleton_signatures = compute_signatures(np.split(hashes, 400), 32)
    assert (np.sort(singleton_signatures >> 56) == np.arange(32)).all()
    set_signatures = compute_signatures(
        [hashes[:3], hashes[:0], hashes[:40], hashes], 32
    )
    assert (
        set_signatures[[0, 2, 3]]
        == [singleton_signatures[:size].min(axis=0) for size in (3, 40, 400)]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(1000, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(unions[:, :30], 64) == compute_signatures(unions[:, 10:], 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


@pytest.mark.parametrize("links_per_task", [150, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(120)),
        *((500, leaf) for leaf in range(300, 500)),
    ]
    edges += [tuple(rng.sample(range(600, 800), 2)) for _ in range(100)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1), links_per_task
    )
    assert sorted(components_df.collect()) == sorted(
        find_connected_components(edges).items()
    )


@pytest.mark.parametrize("block_size", [7, 512])
def test_grouping_matches_brute_force_near_similarity_threshold(spark, block_size):
    base_text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    texts = [mutate_text(base_text, seed, seed % 14) for seed in range(1, 90)] + [
        mutate_text(other_text, seed, 7) for seed in range(90)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 11)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        *[generate_text(3, 20)] * 30,
    ]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in zip(random.Random(0).sample(range(999), len(texts)), texts)
    ]
    groups_df = group_near_duplicates(
        create_docs_df(spark, docs), SimilaritySettings(shingle_words=2), block_size
    )
    assert_same_rows(groups_df.collect(), brute_force_deduplicate(docs, 2))


def test_grouping_matches_brute_force_on_edge_cases(odd_docs):
    assert_same_rows(
        group_near_duplicates(odd_docs).collect(),
        brute_force_deduplicate(EDGE_CASE_DOCS, 5),
    )


def test_deduplication_keeps_lowest_id_per_group_unchanged(odd_docs):
    expected_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_deduplicate(EDGE_CASE_DOCS, 5)
        if is_kept
    }
    assert_same_rows(
        drop_near_duplicates(odd_docs).collect(),
        [row for row in odd_docs.collect() if row[0] in expected_ids],
    )


def test_deduplication_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    assert_same_rows(
        queries.report_near_duplicates(spark, small_dir).collect(),
        brute_force_deduplicate(docs, 2),
    )
