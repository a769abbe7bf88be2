import math
import time
from collections import Counter
from dataclasses import asdict, replace
from unittest import mock

import pytest

from daymark.operators import lookup
from daymark.plans import features
from daymark.plans.features import FeatureBuilder, save_splits
from daymark.plans.recipes import EVERYTHING, STANDARD, SWITCHES, Recipe, resolve_recipe
from daymark.queries import encoders, history, measures
from daymark.queries.inputs import load_labelled_rows, load_unlabelled_rows
from daymark.sources.impressions import SchemaError
from daymark.sources.tables import Table
from tests.comparison import assert_same_rows, get_executed_plan
from tests.failures import crash_before_commit

WEEKLY_RECIPE = Recipe("weekly", ("share_trailing_week",))


@pytest.fixture(scope="module")
def labelled(spark, odd_dir):
    return load_labelled_rows(spark, odd_dir)


@pytest.fixture(scope="module")
def unlabelled(spark, odd_dir):
    return load_unlabelled_rows(spark, odd_dir)


def test_recipe_inputs_are_unique_and_independent_of_switch_order():
    assert (len(SWITCHES), len(STANDARD.inputs)) == (46, 112)
    assert len(set(EVERYTHING.inputs)) == len(EVERYTHING.inputs)
    assert (
        replace(STANDARD, switches=STANDARD.switches[::-1])
        == resolve_recipe(asdict(STANDARD))
        == STANDARD
    )


@pytest.mark.parametrize(
    "recipe",
    [
        "absent",
        {"name": "x", "switches": ["absent"]},
        {"name": "x", "excluded": ["f_99"]},
    ],
)
def test_resolve_recipe_rejects_unknown_names(recipe):
    with pytest.raises(ValueError, match="Unknown"):
        resolve_recipe(recipe)


def test_feature_builder_rejects_missing_column(labelled):
    with pytest.raises(SchemaError, match="f_17 is missing"):
        FeatureBuilder(labelled.drop("f_17"), None, STANDARD)


def sorts_per_stage(rows):
    """Return the maximum number of Sort nodes between exchanges in the executed plan."""
    stage_stack, sort_counts = [(-1, 0)], Counter()
    for line_no, line in enumerate(get_executed_plan(rows).splitlines(), 1):
        node = line.lstrip(" :+-")
        while stage_stack[-1][0] >= len(line) - len(node):
            stage_stack.pop()
        if node.startswith(("Exchange", "BroadcastExchange")):
            stage_stack.append((len(line) - len(node), line_no))
        sort_counts[stage_stack[-1]] += node.startswith("Sort ")
    return max(sort_counts.values())


def test_combined_build_matches_individual_jobs_with_bounded_sorts(
    spark, odd_dir, labelled, unlabelled, request
):
    """Some switches are disabled because they would change the rows or values that the single-family jobs use."""
    jobs = [
        *(measures.count_ratios, measures.decile_bins, measures.calendar_features),
        *(
            encoders.count_encode,
            encoders.target_encode_out_of_fold,
            encoders.cross_codes,
        ),
        *(
            history.share_previous_day,
            history.share_trailing_week,
            history.share_all_earlier_days,
        ),
        *(
            history.share_hybrid,
            history.target_previous_day,
            history.target_all_earlier_days,
            history.target_hybrid,
        ),
        *(history.prior_mean_all_earlier_days, history.daily_mean_history),
        *(history.running_count, history.running_mean_carry_forward),
    ]
    expected_by_job = {
        job: job(spark, odd_dir).toArrow().sort_by("f_0") for job in jobs
    }
    request.getfixturevalue("no_broadcast")
    disabled = {"recent_days_only", "recover_counts", "log_counts", "fill_missing"}
    with mock.patch.object(
        lookup, "materialize", wraps=lookup.materialize
    ) as materialize_spy:
        wide_df = FeatureBuilder(
            labelled, unlabelled, Recipe("wide", tuple(SWITCHES.keys() - disabled))
        ).build()
    assert (
        2
        <= max(
            map(
                sorts_per_stage,
                [wide_df, *(call.args[0] for call in materialize_spy.call_args_list)],
            )
        )
        <= 5
    )

    actual = wide_df.toArrow().sort_by("f_0")
    renames = {
        measures.count_ratios: ("feat_", "count_ratio_"),
        encoders.target_encode_out_of_fold: ("_te_", "_oof_"),
    }
    for job, expected in expected_by_job.items():
        aliases = {
            name: name.replace(*renames.get(job, ("", "")))
            for name in expected.column_names
        }
        shared = {
            name: alias
            for name, alias in aliases.items()
            if any(alias in outputs for outputs in SWITCHES.values())
        }
        assert shared, job.__name__
        for name, alias in shared.items():
            assert actual[alias].to_pylist() == pytest.approx(
                expected[name].to_pylist()
            ), alias


def test_cached_feature_table_is_reused_only_after_commit(
    spark, labelled, unlabelled, tmp_path
):
    with crash_before_commit("share_trailing_week"):
        FeatureBuilder(labelled, unlabelled, WEEKLY_RECIPE, str(tmp_path)).build()
    first_df = FeatureBuilder(
        labelled, unlabelled, WEEKLY_RECIPE, str(tmp_path)
    ).build()
    with mock.patch.object(
        features, "encode_history", side_effect=AssertionError("computed again")
    ):
        second_df = FeatureBuilder(
            labelled.repartition(3), unlabelled, WEEKLY_RECIPE, str(tmp_path)
        ).build()
    assert Table(spark, f"{tmp_path}/share_trailing_week").read().columns == [
        "f_0",
        *SWITCHES["share_trailing_week"],
    ]
    for cached_df in (first_df, second_df):
        assert_same_rows(
            cached_df.collect(),
            FeatureBuilder(labelled, unlabelled, WEEKLY_RECIPE).build().collect(),
        )


def test_cached_feature_table_is_rebuilt_when_data_or_parameters_change(
    spark, labelled, tmp_path
):
    hybrid = Recipe("hybrid", ("share_hybrid",))
    builds = [
        (labelled, hybrid),
        (labelled.fillna(0, "f_15"), hybrid),
        (labelled, replace(hybrid, valid_day=65)),
        (labelled, hybrid.with_switches("recent", ["recent_days_only"])),
    ]
    for version, (df, recipe) in enumerate(builds, 1):
        FeatureBuilder(df, None, recipe, str(tmp_path)).build()
        assert Table(spark, f"{tmp_path}/share_hybrid").version == version


def test_save_splits_streams_rows_without_sorting(spark, tmp_path):
    """A task that sorted its rows would not open any output file until it had consumed all its input."""

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("part-*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are being held back")
            time.sleep(0.1)

    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "array('train', 'valid', 'test')[id % 3] AS split"
    )
    table = save_splits(
        df.mapInArrow(yield_then_wait_for_files, df.schema), f"{tmp_path}/splits"
    )
    assert [table.read([split]).count() for split in ("train", "valid", "test")] == [
        66_667,
        66_667,
        66_666,
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_broadcast_lookups_share_one_key_shuffle(
    spark, labelled, unlabelled, tmp_path, request
):
    recipe = WEEKLY_RECIPE.with_switches(
        "mixed", ["install_prior_mean", "cross_f_2_4", "cross_f_3_15"]
    )
    broadcast_df = FeatureBuilder(labelled, unlabelled, recipe).build()
    assert get_executed_plan(broadcast_df).count("Exchange hashpartitioning") == 2
    request.getfixturevalue("no_broadcast")
    spark.conf.set(lookup.BROADCAST_BYTES_KEY, "12000")
    mixed_join_df = FeatureBuilder(labelled, unlabelled, recipe, str(tmp_path)).build()
    assert_same_rows(mixed_join_df.collect(), broadcast_df.collect())


def test_only_day_uses_full_history_but_filters_before_lookup(labelled, request):
    recipe = WEEKLY_RECIPE.with_switches("crossed", ["cross_f_3_15"])
    expected = (
        FeatureBuilder(labelled, None, recipe).build().filter("f_1 = 65").collect()
    )
    request.getfixturevalue("no_broadcast")
    with mock.patch.object(features, "look_up", wraps=features.look_up) as lookup_spy:
        assert_same_rows(
            FeatureBuilder(labelled, None, recipe, only_day=65).build().collect(),
            expected,
        )
    assert (
        expected
        and [call.args[0].count() for call in lookup_spy.call_args_list]
        == [len(expected)] * 2
    )


@pytest.mark.parametrize(("given", "used"), [(None, "8000"), ("20000", "20000")])
def test_sets_codegen_huge_method_limit_unless_already_configured(
    spark, odd_dir, given, used
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    if given:
        session.conf.set(conf_key, given)
    FeatureBuilder(load_labelled_rows(session, odd_dir), None, WEEKLY_RECIPE)
    assert session.conf.get(conf_key) == used


def test_numeric_transforms_run_after_join(labelled):
    df = FeatureBuilder(
        labelled, None, Recipe("counts", ("recover_counts", "share_trailing_week"))
    ).build()
    post_join, pre_join = get_executed_plan(
        df.select("f_42", *SWITCHES["share_trailing_week"])
    ).split("SortMergeJoin", 1)
    assert "rint(" in post_join and "rint(" not in pre_join
