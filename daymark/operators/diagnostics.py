"""Diagnostic reports for choosing the training window and encoders.

Rows with the same value and day share an encoding, so encoders are evaluated on aggregates, with no join back to rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from daymark.functions.losses import FOLD_CLIP, group_log_loss
from daymark.functions.statistics import (
    ROW_COUNT,
    Statistic,
    TargetMean,
    constant_aggregates,
    label_count_name,
    label_mean,
    label_sum_name,
    aggregate_names,
)
from daymark.operators.columns import (
    FEATURE,
    PAIR,
    VALUE,
    create_feature_names_df,
    unpivot_pairs,
    unpivot_values,
)
from daymark.operators.history import (
    HistoryEncoding,
    LookbackWindow,
    encode_daily_aggregates,
    aggregate_history,
)
from daymark.operators.lookup import Lookup, Probe, attach
from daymark.operators.metrics import (
    LOSS_TOTALS,
    compute_loss_metrics,
    aggregate_loss_totals,
)
from daymark.operators.tallies import sum_exprs, count_and_sum_exprs
from daymark.runtime import materialize


def compute_daily_rates(
    df: DataFrame, day_col: str, label_prefixes: Mapping[str, str]
) -> DataFrame:
    """Compute each day's row count ``n`` and three rates per label: ``<prefix>_rate`` (that day),
    ``<prefix>_rate_before`` (all earlier days) and ``<prefix>_rate_since`` (that day onward).
    """
    day_window = Window.orderBy(day_col)
    before_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    since_window = day_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rates = {}
    for label, prefix in label_prefixes.items():
        rates[f"{prefix}_rate"] = label_mean(col, label)
        rates[f"{prefix}_rate_before"] = label_mean(
            lambda agg_col: F.sum(agg_col).over(before_window), label
        )
        rates[f"{prefix}_rate_since"] = label_mean(
            lambda agg_col: F.sum(agg_col).over(since_window), label
        )
    return (
        df.groupBy(day_col)
        .agg(*count_and_sum_exprs(list(label_prefixes)))
        .withColumns(rates)
        .select(day_col, ROW_COUNT, *rates)
    )


def compute_unseen_rates(
    df: DataFrame,
    features: Mapping[str, Sequence[str]],
    day_col: str,
    history_filter: Column,
) -> DataFrame:
    """Report rows, distinct values and how many are unseen in prior history, per feature (column or pair) and day."""
    pairs = {name: (columns[0], columns[-1]) for name, columns in features.items()}
    daily_counts = (
        unpivot_pairs(
            df.withColumn("_known", history_filter), pairs, [day_col, "_known"]
        )
        .groupBy(FEATURE, *PAIR, day_col)
        .agg(F.count("*").alias(ROW_COUNT), bool_or("_known").alias("_known"))
    )
    first_seen_day = F.min(when(col("_known"), col(day_col))).over(
        Window.partitionBy(*reversed(PAIR), FEATURE)
    )
    flagged_df = daily_counts.withColumn(
        "_new", coalesce(first_seen_day >= col(day_col), lit(True))
    )
    return flagged_df.groupBy(FEATURE, day_col).agg(
        F.sum(ROW_COUNT).alias("n_rows"),
        F.count("*").alias("n_values"),
        count_if("_new").alias("n_new_values"),
        (F.sum(col(ROW_COUNT) * col("_new").cast("int")) / F.sum(ROW_COUNT)).alias(
            "new_row_share"
        ),
    )


def backtest_encoders(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    day_col: str,
    encoders: Mapping[str, tuple[Statistic, LookbackWindow]],
) -> DataFrame:
    """Compute ``log_loss`` per feature, encoder and day, using the encoded value directly as the prediction.

    Days for which an encoder has no history are omitted.
    """
    encodings = [
        HistoryEncoding(name, columns, statistic, lookback)
        for name, (statistic, lookback) in encoders.items()
    ]
    encoded_df = encode_daily_aggregates(
        aggregate_history(df, encodings, day_col), encodings
    )
    count_col = label_count_name(label_col)
    positives_col = label_sum_name(label_col)
    scores = encoded_df.unpivot(
        [FEATURE, day_col, count_col, positives_col], list(encoders), "encoder", "score"
    )
    loss = F.sum(
        group_log_loss(col(positives_col), col(count_col), col("score"), FOLD_CLIP)
    )
    report = scores.groupBy(FEATURE, "encoder", day_col).agg(
        F.sum(count_col).alias("n_rows"),
        try_divide(loss, F.sum(count_col)).alias("log_loss"),
    )
    return report.dropna(subset=["log_loss"])


def sweep_smoothing(
    df: DataFrame,
    columns: Sequence[str],
    labels: Sequence[str],
    smoothing_values: Sequence[float],
    is_holdout: Column,
) -> DataFrame:
    """Compute holdout ``log_loss`` per ``label``, ``feature`` and ``smoothing`` for a target encoder fitted on the
    remaining rows. The loss is null if either split is empty. All settings share one aggregation.
    """
    agg_cols = aggregate_names(labels)
    train_totals = df.filter(~is_holdout).agg(*count_and_sum_exprs(labels)).first()
    unpivoted_df = unpivot_values(
        df.withColumn("_held", is_holdout), columns, ["_held", *labels]
    )
    per_value = (
        unpivoted_df.groupBy(FEATURE, VALUE, "_held")
        .agg(*count_and_sum_exprs(labels))
        .groupBy(FEATURE, VALUE)
        .agg(
            *(
                F.sum(when(~col("_held"), col(agg_col))).alias(agg_col)
                for agg_col in agg_cols
            ),
            *(
                F.sum(when(col("_held"), col(agg_col))).alias(f"held_{agg_col}")
                for agg_col in agg_cols
            ),
        )
    )

    def build_trial(label: str, smoothing: float) -> Column:
        score = TargetMean(label, smoothing).of(col, constant_aggregates(train_totals))
        count = col(f"held_{label_count_name(label)}")
        loss = try_divide(
            F.sum(
                group_log_loss(
                    col(f"held_{label_sum_name(label)}"), count, score, FOLD_CLIP
                )
            ),
            F.sum(count),
        )
        return struct(
            lit(label).alias("label"),
            lit(float(smoothing)).alias("smoothing"),
            loss.alias("log_loss"),
        )

    features_df = create_feature_names_df(df.sparkSession, columns)
    trials = array(
        *(
            build_trial(label, smoothing)
            for label in labels
            for smoothing in smoothing_values
        )
    )
    report = (
        per_value.unionByName(features_df, allowMissingColumns=True)
        .groupBy(FEATURE)
        .agg(trials.alias("trials"))
    )
    return report.select(FEATURE, inline("trials")).select(
        "label", FEATURE, "smoothing", "log_loss"
    )


def cold_start_report(
    scored_df: DataFrame,
    history_df: DataFrame,
    columns: Sequence[str],
    day_col: str,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Report loss per group, ``feature`` and ``is_seen`` (whether ``history_df`` has the value on an earlier day)."""
    first_seen_df = (
        unpivot_values(history_df, columns, [day_col])
        .groupBy(FEATURE, VALUE)
        .agg(F.min(day_col).alias("first_day"))
    )
    probes = [Probe(name, [name], {f"_first_{name}": "first_day"}) for name in columns]
    seen_flags = {
        name: coalesce(col(f"_first_{name}") < col(day_col), lit(False))
        for name in columns
    }
    flagged_df = attach(
        materialize(scored_df), Lookup.build(first_seen_df, [VALUE], probes)
    ).withColumns(seen_flags)

    loss_totals = aggregate_loss_totals(
        flagged_df, label_col, score_col, [*group_cols, *columns]
    )
    keys = [*group_cols, FEATURE, "is_seen"]
    unpivoted_df = loss_totals.unpivot(
        [*group_cols, *LOSS_TOTALS], list(columns), FEATURE, "is_seen"
    )
    return compute_loss_metrics(
        unpivoted_df.groupBy(*keys).agg(*sum_exprs(LOSS_TOTALS)), keys
    )
