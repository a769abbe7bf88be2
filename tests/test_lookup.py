from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from daymark.operators import crosses, skew
from daymark.operators.columns import add_columns, get_input_columns
from daymark.operators.encoders import fit_counts
from daymark.operators.lookup import (
    BROADCAST_BYTES_KEY,
    Lookup,
    Probe,
    attach,
    join_side_tables,
)
from daymark.operators.skew import find_hot_keys
from tests.comparison import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(40_000, numPartitions=32).select(
        key.alias("big"), (key % 3).alias("small")
    )


def test_broadcast_and_shuffle_joins_match_null_keys_and_fill_defaults(spark, request):
    lookup_df = spark.sql(
        "VALUES ('a', 1L, 0.5D), ('a', NULL, 0.25D), ('b', 2L, 9D) AS t(feature, value, rate)"
    )
    lookup = Lookup.build(
        lookup_df, ["value"], [Probe("a", ["a"], {"a_rate": "rate"})], {"rate": -1.0}
    )
    df = spark.sql("VALUES (1), (1), (NULL), (2), (0) AS t(a)")
    expected = [(1, 0.5), (1, 0.5), (None, 0.25), (2, -1.0), (0, -1.0)]
    assert_same_rows(attach(df, lookup).collect(), expected)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(attach(df, lookup).collect(), expected)


def test_only_features_within_the_size_limit_are_broadcast(spark, skewed, no_broadcast):
    spark.conf.set(BROADCAST_BYTES_KEY, "10000")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        attach(skewed, fit_counts(skewed, ["small"], "{}_n"))
    )
    assert (
        get_executed_plan(
            attach(skewed, fit_counts(skewed, ["big", "small"], "{}_n"))
        ).count("ShuffledHashJoin")
        == 1
    )


def test_lookup_exceeding_task_memory_uses_sort_merge_join(skewed):
    counts = fit_counts(skewed, ["big"], "{}_n")
    joined_df = attach(skewed, replace(counts, sizes={"big": 2**40}))
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df.collect(), attach(skewed, counts).collect())


def test_shuffle_join_distributes_hot_key_across_partitions(skewed, no_broadcast):
    encoded_df = attach(skewed, fit_counts(skewed, ["big"], "{}_n")).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        encoded_df.groupBy("task")
        .agg(count("*"), count_if(col("big_n") == 20_000))
        .collect()
    )
    assert [
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ] == [40_000, 20_000]
    assert max(row[1] for row in partition_counts) < 10_000


def test_shuffle_join_distributes_hot_key_from_single_input_partition(
    spark, no_broadcast
):
    df = spark.range(40_000, numPartitions=2).withColumn(
        "big", greatest("id", lit(19_999))
    )
    by_partition = (
        attach(df, fit_counts(df, ["big"], "{}_n"))
        .filter("big_n = 20000")
        .groupBy(spark_partition_id())
    )
    assert max(size for _, size in by_partition.count().collect()) < 10_000


def test_hot_key_detection_scan_count_is_independent_of_column_count(
    spark, no_broadcast
):
    df = spark.range(100).withColumns({name: col("id") % 7 for name in "abcdef"})
    scan_counts = []
    for columns in ("a", "abcdef"):
        counts = fit_counts(df, list(columns), "{}_n")
        with mock.patch.object(
            skew, "materialize", wraps=skew.materialize
        ) as materialize_spy:
            attach(df, counts)
        (call,) = materialize_spy.call_args_list
        scan_counts.append(get_executed_plan(call.args[0]).count("Range ("))
    assert 0 < scan_counts[0] == scan_counts[1]


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert {row[0] for row in find_hot_keys(skewed, [col("big")]).collect()} == {
        0,
        None,
    }


def test_columns_of_different_types_are_encoded_together(spark):
    df = spark.sql(
        "VALUES (1, 'x', true), (1, '1', true), (2, 'x', NULL) AS t(number, `odd name`, flag)"
    )
    encoded_df = attach(df, fit_counts(df, df.columns, "{}_n"))
    assert_same_rows(
        encoded_df.drop(*df.columns).collect(), [(2, 2, 2), (2, 1, 2), (1, 2, None)]
    )


def test_empty_lookup_preserves_all_rows(skewed):
    encoded_df = attach(skewed, fit_counts(skewed.filter("big < 0"), ["big"], "{}_n"))
    assert tuple(encoded_df.agg(count("*"), count("big_n")).first()) == (40_000, 0)


def test_side_table_join_does_not_drop_or_duplicate_rows(spark):
    side_df = spark.range(1, 9).withColumn("twice", col("id") * 2)
    assert_same_rows(
        join_side_tables(spark.range(3), [side_df], ["id"]).collect(),
        [(0, None), (1, 2), (2, 4)],
    )


def test_feature_name_collision_raises_error(skewed):
    with pytest.raises(ValueError, match="already exists"):
        attach(skewed, fit_counts(skewed, ["small"], "{}"))
    with pytest.raises(ValueError, match="already exists"):
        add_columns(skewed, {"BIG": lit(1)})
    assert get_input_columns(skewed, exclude=["big", "absent"]) == ["small"]


def test_many_large_features_share_one_shuffle_join(skewed, request):
    df = skewed.withColumns({"tens": col("big") % 10, "odd one": col("big") % 1001})
    counts = replace(
        fit_counts(df.filter("big < 30000"), df.columns, "{}_n"), defaults={"n": -1}
    )
    expected_df = attach(df, counts)
    request.getfixturevalue("no_broadcast")
    shuffled_df = attach(df, counts)
    assert get_executed_plan(shuffled_df).count("ShuffledHashJoin") == 1
    assert shuffled_df.dtypes == expected_df.dtypes
    assert Counter(shuffled_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize(("step", "aggregates"), [(3, 2), (2**53, 4)])
def test_cross_vocabulary_is_indexed_by_first_occurrence_for_any_id_range(
    spark, no_broadcast, step, aggregates
):
    rows = [
        (n * 7 % 5 - 2, (n * 37 % 401 - 200) * step, n % 11 or None, n % 13)
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "day int, id bigint, a int, b int")
    first_seen = {}
    for day, row_id, *pair in sorted(rows):
        first_seen.setdefault(tuple(pair), (day, row_id, len(first_seen)))
    with mock.patch.object(
        crosses, "number_by_range", wraps=crosses.number_by_range
    ) as numbering_spy:
        vocabulary = crosses.build_cross_vocabulary(
            df, {"ab": ("a", "b"), "ba": ("b", "a")}, "day", "id"
        ).collect()
    assert (
        get_executed_plan(numbering_spy.call_args.args[0]).count("HashAggregate")
        == aggregates
    )
    for cross, direction in (("ab", 1), ("ba", -1)):
        cross_rows = (row for row in vocabulary if row.feature == cross)
        assert {
            row[1:3][::direction]: (row.first_day, row.first_id, row.code)
            for row in cross_rows
        } == first_seen
