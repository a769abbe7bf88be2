import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from daymark.layout import CATEGORICAL_COLUMNS, CROSSES, HIGH_CARDINALITY_COLUMNS
from daymark.operators.metrics import approx_auc, roc_auc
from daymark.operators.sketches import (
    CountMinSketch,
    approx_cardinalities,
    approx_quantile_edges,
)
from daymark.queries import audits, encoders, measures, scores
from daymark.queries.inputs import load_all_rows, train_rows
from tests.comparison import get_executed_plan


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_auc_matches_pairwise_concordance(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (rng.randrange(2), rng.choice([0.0, 0.5, 1.0, rng.random()]))
        for _ in range(300)
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for y_pos, pos in rows
        if y_pos
        for y_neg, neg in rows
        if not y_neg
    ]
    scored_df = spark.createDataFrame(
        [*rows, (None, 0.5), (1, None)], "y int, score double"
    )
    assert roc_auc(scored_df, "y", "score").first().auc == pytest.approx(
        sum(concordance) / len(concordance), abs=1e-12
    )


@pytest.mark.parametrize(
    "score", ["u + y / 4", "0.3 + (u + y / 4) * 1e-12", "IF(u < 0.6, 0.5, u + y / 9)"]
)
def test_approximate_auc_is_within_tolerance_across_score_distributions(spark, score):
    df = (
        spark.range(100_000)
        .selectExpr("int(id % 7 = 0) AS y", "rand(3) AS u")
        .withColumn("score", expr(score))
    )
    exact, estimate = (
        auc_fn(df, "y", "score", []).first() for auc_fn in (roc_auc, approx_auc)
    )
    assert estimate[:2] == exact[:2] and estimate.auc == pytest.approx(
        exact.auc, abs=0.002
    )


def test_approximate_run_auc(spark, data_dir):
    exact, estimate = (
        sorted(job(spark, data_dir).collect())
        for job in (scores.run_auc, scores.approx_run_auc)
    )
    assert [run[:3] for run in estimate] == [run[:3] for run in exact]
    assert [run.auc for run in estimate] == pytest.approx(
        [run.auc for run in exact], abs=0.002
    )


def test_approximate_cardinalities(spark, data_dir):
    columns = (
        load_all_rows(spark, data_dir)
        .select(*CATEGORICAL_COLUMNS)
        .toArrow()
        .to_pydict()
    )
    estimates = audits.approx_cardinalities(spark, data_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(
        [*CATEGORICAL_COLUMNS, *CROSSES]
    )
    for feature, n_values, n_null in estimates:
        values = list(zip(*(columns[name] for name in CROSSES.get(feature, [feature]))))
        assert n_values == pytest.approx(len(set(values)), rel=0.05, abs=2)
        assert n_null == sum(None in value for value in values)


def test_approximate_cardinalities_of_large_and_empty_inputs(spark):
    assert approx_cardinalities(
        spark.range(10**6), {"id": ["id"]}
    ).first().n_values == pytest.approx(10**6, rel=0.03)
    assert approx_cardinalities(spark.range(0), {"id": ["id"]}).collect() == [
        ("id", 0, 0)
    ]


def test_approximate_deciles_are_within_rank_error(spark, data_dir):
    columns = train_rows(spark, data_dir).toArrow().to_pydict()
    edges = measures.approx_decile_edges(spark, data_dir).collect()
    assert len(edges) == 38 * 9
    for feature, k, edge, n in edges:
        values = sorted(value for value in columns[feature] if value is not None)
        assert n == len(values) and (edge in values if values else edge is None)
        if values:
            assert bisect_left(values, edge) <= k * n / 10 + 0.001 * n + 1
            assert bisect_right(values, edge) >= k * n / 10 - 0.001 * n - 1


def test_approximate_counts_are_within_tolerance_and_never_underestimate(
    spark, data_dir
):
    rows_by_id = {
        row.f_0: row
        for row in load_all_rows(spark, data_dir)
        .select("f_0", "split", *HIGH_CARDINALITY_COLUMNS)
        .collect()
    }
    encoded = encoders.approx_count_encode(spark, data_dir).collect()
    assert len(encoded) == len(rows_by_id)
    for name in HIGH_CARDINALITY_COLUMNS:
        exact = Counter(row[name] for row in rows_by_id.values() if row.split != "test")
        pairs = [
            (rows_by_id[row.f_0][name], row[f"feat_frequency_{name}"])
            for row in encoded
        ]
        assert all((value is None) == (estimate is None) for value, estimate in pairs)
        errors = [
            estimate - exact[value] for value, estimate in pairs if value is not None
        ]
        assert (
            min(errors) >= 0
            and sum(error > 0.0005 * exact.total() + 1 for error in errors)
            <= len(errors) / 100
        )


def test_count_min_sketch_size_is_bounded(spark):
    df = spark.range(50_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    sketch = CountMinSketch.fit(df, ["key"], width=256, depth=3)
    assert sketch.counters.count() == 256 * 3
    assert (
        16_667
        <= sketch.encode(df.filter("key = 0"), "{}_n").first().key_n
        < 16_667 + 200
    )


def test_sketches_from_many_partitions_use_tree_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "130")
    df = session.range(200_000, numPartitions=130)
    assert approx_cardinalities(df, {"id": ["id"]}).first().n_values == pytest.approx(
        200_000, rel=0.03
    )
    edges_df = approx_quantile_edges(df, ["id"], 4)
    assert get_executed_plan(edges_df).count("Exchange") == 3
    assert [row.edge for row in edges_df.collect()] == pytest.approx(
        [50_000, 100_000, 150_000], abs=200
    )


def test_unachievable_rank_error_is_rejected(spark):
    with pytest.raises(ValueError, match="exact quantiles"):
        approx_quantile_edges(spark.range(9), ["id"], 2, rank_error=1e-5)
