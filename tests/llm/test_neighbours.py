import math

import numpy as np
import pyarrow as pa
import pytest

from daymark.llm import queries
from daymark.llm.neighbours import build_vector_index, nearest_neighbours
from daymark.llm.partition_model import balanced_partition, neighbour_graph
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    arrow_table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[
        rng.integers(40, size=count)
    ] + 0.4 * rng.normal(size=(count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(results, vectors):
    """Compute recall@5 against brute force, assuming IDs start at 0 and every 50th vector is a query."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(unit_vectors), 50):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert [score for _, _, score in neighbours] == pytest.approx(
            [cosines[vec_id] for _, vec_id, _ in neighbours], abs=1e-12
        )
        hits += [score >= np.sort(cosines)[-5] - 1e-12 for _, _, score in neighbours]
    return np.mean(hits)


def test_graph_partition_is_balanced_with_low_edge_cut():
    graph = neighbour_graph(make_clustered_vectors(2001), 10)
    partition_ids = balanced_partition(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {250, 251}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_reach_high_recall_with_few_probes_and_small_cells(spark):
    vectors = make_clustered_vectors(6000)
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_vector_index(vectors_df, sample_rows=2000)
    assert (
        index.sizes.sum() == len(vectors)
        and index.probes_for(0.98) <= len(index.sizes) / 8
    )
    assert (
        compute_recall(
            nearest_neighbours(
                index, vectors_df.filter("vec_id % 50 = 0"), cell_rows=40
            ).collect(),
            vectors,
        )
        > 0.95
    )


def test_duplicate_vectors_break_ties_by_id(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    results = nearest_neighbours(
        build_vector_index(vectors_df),
        vectors_df.filter("vec_id % 3 = 0"),
        cell_rows=100,
    ).collect()
    for query_id, expected_ids in {0: [3, 6, 9, 12, 15], 450: [0, 3, 6, 9, 12]}.items():
        assert [
            row.vec_id for row in sorted(results) if row.query_id == query_id
        ] == expected_ids


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (3, [-1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    )
    actual = nearest_neighbours(build_vector_index(vectors_df), vectors_df).collect()
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1),
    ]
    assert_same_rows(actual, [(*row[:3], float(row[3])) for row in expected])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert (
        nearest_neighbours(
            build_vector_index(table(spark, rows)), table(spark, rows)
        ).collect()
        == []
    )


def test_vector_search_job_meets_recall_target(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    results = queries.search_similar_vectors(spark, medium_dir).collect()
    assert compute_recall(results, np.array([row.embedding for row in rows])) >= 0.9
