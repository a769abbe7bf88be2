"""Test jobs against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from math import exp, log

import pytest

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    RUN_SCORES_SCHEMA,
    UNLABELLED_SCHEMA,
)
from daymark.queries import audits, delivery, encoders, history, scores, splits
from tests import made_up
from tests.comparison import assert_same_rows

# Columns: row ID, day, f_13, is_clicked, is_installed.
LABELLED_ROWS = [
    (1, 54, 7, 1, 1),
    (2, 64, 7, 1, 0),
    (3, 64, 8, 0, 0),
    (4, 65, 7, 0, 1),
    (5, 65, None, 0, 1),
    (6, 66, 7, 1, 0),
    (7, 66, 8, 0, 1),
    (8, 66, 9, 0, 0),
]
TEST_ROWS = [(9, 67, None, None, None), (10, 67, 5, None, None)]
SCORE_COLUMNS = ("row_id", "run_name", "fold", "score")
SCORES = [
    (4, "a", 0, 0.5),
    (6, "a", 0, 0.2),
    (6, "a", 0, 0.2),
    (7, "a", 1, 0.9),
    (8, "a", 1, 0.4),
    (5, "a", 1, None),
]
SCORES += [(99, "a", 1, 0.3), (6, "b", 0, 0.5), (7, "b", 0, 0.5)]


def make_impression(row_id, day, category, click, install):
    fields = {
        "f_0": row_id,
        "f_1": day,
        "f_13": category,
        "is_clicked": click,
        "is_installed": install,
        "file_name": "0",
    }
    return (
        dict.fromkeys(CATEGORICAL_COLUMNS, 1)
        | dict.fromkeys(NUMERIC_COLUMNS, 1.0)
        | {"f_9": 31372}
        | fields
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    labelled = [make_impression(*row) for row in LABELLED_ROWS]
    shards = {
        "train/a.csv": [
            made_up.make_header(),
            *map(made_up.line, labelled[:3]),
            "",
            "cut\tshort",
        ],
        "train/b.csv": [made_up.make_header(), made_up.line(labelled[2])],
        "train/c.txt": [made_up.line(labelled[0])],
    }
    events = [
        (1, 1, "purchase"),
        (1, 1, "view"),
        (2, None, "view"),
        (2, None, "Purchase"),
    ]
    events += [(9, 1, None), (9, None, "view")]
    tables = {
        "impressions_train": (labelled,),
        "impressions_test": (
            [make_impression(*row) for row in TEST_ROWS],
            UNLABELLED_SCHEMA,
        ),
        "impressions_late": (
            [
                labelled[0],
                labelled[0],
                labelled[0] | {"f_0": 11},
                labelled[1] | {"f_42": -1.0},
            ],
        ),
        "valid_scores": (
            [dict(zip(SCORE_COLUMNS, row)) for row in SCORES],
            RUN_SCORES_SCHEMA,
        ),
        "shard_lines": (
            [
                {"shard_path": path, "line_no": line_no, "line_text": line}
                for path, lines in shards.items()
                for line_no, line in enumerate(lines, 1)
            ],
            None,
        ),
        "events": (
            [
                {
                    "event_id": event_id,
                    "ts": datetime(2024, 1, day, 23),
                    "user_id": user_id,
                    "event_type": event_type,
                }
                for event_id, (day, user_id, event_type) in enumerate(events)
            ],
            None,
        ),
    }
    for name, write_args in tables.items():
        made_up.write_parquet(data_dir / f"{name}.parquet", *write_args)
    return lambda job: job(spark, str(data_dir))


def test_share_hybrid_switches_from_previous_day_to_full_history_on_day_66(run):
    expected = [None, None, None, 1 / 2, None, 3 / 5, 1 / 5, None, 1 / 8, None]
    assert_same_rows(
        run(history.share_hybrid)["f_0", "f_13_count_full_daysv2"].collect(),
        enumerate(expected, 1),
    )


def test_target_hybrid_switches_from_previous_day_to_full_history_on_day_66(run):
    rates = (
        [(None, None)] * 3
        + [(1 / 2, 0.0)] * 2
        + [(2 / 5, 3 / 5)] * 3
        + [(3 / 8, 4 / 8)] * 2
    )
    actual_df = run(history.target_hybrid)["f_0", "click_te_f_13", "install_te_f_13"]
    assert_same_rows(
        actual_df.collect(), [(row_id, *pair) for row_id, pair in enumerate(rates, 1)]
    )


def test_daily_label_rates(run):
    expected = [
        (54, 1, 1.0, 1.0, None, 4 / 8),
        (64, 2, 1 / 2, 0.0, 1.0, 3 / 7),
        (65, 2, 0.0, 1.0, 1 / 3, 3 / 5),
        (66, 3, 1 / 3, 1 / 3, 3 / 5, 1 / 3),
    ]
    assert_same_rows(run(audits.daily_label_rates).collect(), expected)


def filter_to_f_13(report_df):
    return report_df.filter("feature = 'f_13'").drop("feature")


def test_category_counts(run):
    expected = [(7, 4, 4 / 8), (8, 2, 2 / 8), (9, 1, 1 / 8), (None, 1, 1 / 8)]
    assert_same_rows(filter_to_f_13(run(encoders.category_counts)).collect(), expected)


def test_unseen_category_rates(run):
    expected = [
        (54, 1, 1, 1, 1.0),
        (64, 2, 2, 1, 0.5),
        (65, 2, 2, 1, 0.5),
        (66, 3, 3, 1, 1 / 3),
        (67, 2, 2, 1, 0.5),
    ]
    assert_same_rows(
        filter_to_f_13(run(audits.unseen_category_rates)).collect(), expected
    )


def test_next_day_encoding_tables(run):
    click_prior, install_prior = 3 / 8, 4 / 8
    expected = [
        (7, 4, 3 / 7, (3 + click_prior) / 5, (2 + install_prior) / 5),
        (8, 2, 2 / 7, click_prior / 3, (1 + install_prior) / 3),
        (9, 1, 1 / 7, click_prior, install_prior),
        (None, 1, 1 / 7, click_prior, install_prior),
    ]
    actual_df = filter_to_f_13(run(encoders.next_day_encoding_tables))
    assert_same_rows(
        actual_df.collect(), [(*row, click_prior, install_prior) for row in expected]
    )


def test_encoder_backtest(run):
    expected = [
        ("previous_day", 66, 3, -(log(1e-7) + 2 * log(1 - 1e-7)) / 3),
        ("all_earlier", 66, 3, -(log(0.4) + 2 * log(0.6)) / 3),
        ("prior_mean", 66, 3, -(log(2.4 / 4) + 2 * log(0.6)) / 3),
    ]
    actual = filter_to_f_13(run(audits.encoder_backtest)).collect()
    assert_same_rows([row for row in actual if row.f_1 == 66], expected)
    assert sorted(row.f_1 for row in actual) == [64, 64, 65, 65, 65, 66, 66, 66]


def test_smoothing_sweep(run):
    weight_n3 = 1 / (1 + exp(1.7))
    weight_n1 = 1 / (1 + exp(1.9))
    loss = (
        -(
            log(weight_n3 * 2 / 3 + (1 - weight_n3) * 0.4)
            + log(1 - (1 - weight_n1) * 0.4)
            + log(0.6)
        )
        / 3
    )
    actual_df = filter_to_f_13(run(audits.smoothing_sweep)).filter(
        "label = 'is_clicked' AND smoothing = 10"
    )
    assert_same_rows(actual_df.select("log_loss").collect(), [(loss,)])


def test_fold_losses(run):
    last_day_loss = -log(0.8 * 0.9 * 0.6) / 3
    expected = [
        ("a", 0, 2, -log(0.5 * 0.8) / 2, last_day_loss),
        ("a", 1, 2, -log(0.9 * 0.6) / 2, last_day_loss),
        ("b", 0, 2, log(2), log(2)),
    ]
    assert_same_rows(run(scores.fold_losses).collect(), expected)


def test_cold_start_metrics(run):
    loss = -log(0.5 * 0.8 * 0.9) / 3
    entropy = -log(2 / 3 * 2 / 3 * 1 / 3) / 3
    expected = [
        ("a", True, 3, 2 / 3, 1.6 / 3, loss, loss / entropy),
        ("a", False, 1, 0.0, 0.4, -log(0.6), None),
        ("b", True, 2, 0.5, 0.5, log(2), 1.0),
    ]
    assert_same_rows(filter_to_f_13(run(scores.cold_start_metrics)).collect(), expected)


def test_compare_runs_paired(run):
    expected = (
        "a",
        "b",
        2,
        -log(0.8 * 0.9) / 2,
        log(2),
        -log(0.8 * 0.9) / 2 - log(2),
        log(0.9 / 0.8) / 2,
    )
    assert_same_rows(run(scores.compare_runs_paired).collect(), [expected])


def test_validate_inputs(run):
    actual = run(audits.validate_inputs).collect()
    assert len(actual) == 15
    assert {(row.table_name, row.rule): row.n_bad for row in actual if row.n_bad} == {
        ("impressions_train", "missing_category"): 1,
        ("impressions_train", "unlisted_f_9"): 4,
        ("impressions_test", "missing_category"): 1,
        ("impressions_test", "unlisted_f_9"): 2,
        ("impressions_late", "repeated_id"): 2,
        ("impressions_late", "repeated_content"): 3,
        ("impressions_late", "bad_count"): 1,
        ("impressions_late", "unlisted_f_9"): 3,
    }


def test_shard_load_report(run):
    expected = [
        ("train/a.csv", True, 6, 2, 1, 3, 1, 54, 64),
        ("train/b.csv", True, 2, 1, 0, 1, 1, 64, 64),
        ("train/c.txt", False, 1, 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(run(delivery.shard_load_report).collect(), expected)


def test_event_log_history(run):
    jan_1, jan_2, jan_9 = (date(2024, 1, day) for day in (1, 2, 9))
    expected = [(1, jan_1, None, None)] * 2 + [(None, jan_2, None, 1 / 2)] * 2
    expected += [(1, jan_9, None, (1 + 1 / 4) / 3), (None, jan_9, 1.0, (0 + 1 / 4) / 3)]
    assert_same_rows(
        run(history.event_log_history).drop("event_id").collect(), expected
    )


def test_trim_recent_days(run):
    actual_df = run(splits.trim_recent_days).selectExpr(
        "f_0", "source", "size(codes)", "codes[10]", "is_clicked"
    )
    expected = [
        (row[0], "test" if row in TEST_ROWS else "train", 34, *row[2:4])
        for row in [*LABELLED_ROWS[1:], *TEST_ROWS]
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_serving_skew_audit_flags_frequencies_and_unseen_cross_on_day_65(run):
    report = {row.feature: row[1:] for row in run(audits.serving_skew_audit).collect()}
    assert len(report) == 112
    frequency_features = {name for name in report if name.startswith("feat_frequency_")}
    assert {name for name, (_, n_changed, _, _) in report.items() if n_changed} == {
        *frequency_features,
        "f_13_15",
    }
    assert report["f_13_15"] == (2, 1, (0 + 2) / 2, (0 - 1) / 2)
    assert report["feat_frequency_f_13"] == (2, 1, 4, 2) and report[
        "feat_frequency_f_2"
    ] == (2, 2, 8, 3)
    assert report["f_13_count_full_7days"] == (2, 0, 0.5, 0.5)
