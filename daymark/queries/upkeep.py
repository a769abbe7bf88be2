"""Incremental table updates for late-arriving and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.statistics import ROW_COUNT, label_sum_name
from daymark.layout import (
    DAY,
    ID,
    LABEL_PREFIXES,
    LABELS,
    HIGH_CARDINALITY_COLUMNS,
    SHARD,
)
from daymark.operators.columns import FEATURE, VALUE
from daymark.plans.late_rows import (
    OUTCOME,
    DailyCounts,
    merge_late_rows,
    refresh_history_features,
)
from daymark.plans.recipes import HISTORY
from daymark.queries.inputs import (
    load_labelled_rows,
    load_late_rows,
    packed_columns,
    load_unlabelled_rows,
)
from daymark.queries.sql_parts import (
    ALL_EARLIER_DAYS_SQL,
    LAST_WEEK_SQL,
    PRIOR_MEAN_SQL,
    SHARE_SQL,
    history_encoding_sql,
    packed_columns_sql,
    unpivot_sql,
)
from daymark.runtime import new_scratch_path

_MERGED_ROWS_SQL = """
merged AS (
    SELECT *, 'kept' AS outcome FROM impressions_train WHERE f_0 NOT IN (SELECT f_0 FROM impressions_late)
    UNION ALL BY NAME
    SELECT *, CASE WHEN f_0 IN (SELECT f_0 FROM impressions_train) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM (SELECT DISTINCT * FROM impressions_late) l
    WHERE file_name = (SELECT max(file_name) FROM impressions_late o WHERE o.f_0 = l.f_0)
)"""


def merge_late_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled table, upsert the late-arriving rows, and return the result with each ID's merge outcome."""
    merged_df = merge_late_rows(
        load_labelled_rows(spark, data_dir),
        load_late_rows(spark, data_dir),
        output or new_scratch_path(spark, "labelled"),
    )
    return merged_df.select(ID, DAY, *packed_columns(), *LABELS, SHARD, OUTCOME)


MERGE_LATE_SHARDS_SQL = f"""
WITH {_MERGED_ROWS_SQL} SELECT f_0, f_1, {packed_columns_sql()}, is_clicked, is_installed, file_name, outcome FROM merged
"""


def update_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily category counts, then update them incrementally with the late-arriving rows."""
    counts = DailyCounts(
        load_labelled_rows(spark, data_dir), output or new_scratch_path(spark, "counts")
    )
    counts.apply(load_late_rows(spark, data_dir))
    label_sums = (
        col(label_sum_name(label)).alias(f"n_{prefix}s")
        for label, prefix in LABEL_PREFIXES.items()
    )
    return counts.read().select(FEATURE, VALUE, DAY, ROW_COUNT, *label_sums)


UPDATE_DAILY_COUNTS_SQL = f"""
WITH {_MERGED_ROWS_SQL}
SELECT feature, value, f_1, count(*) AS n, sum(is_clicked)::BIGINT AS n_clicks, sum(is_installed)::BIGINT AS n_installs
FROM {unpivot_sql("merged", HIGH_CARDINALITY_COLUMNS, "f_1, is_clicked, is_installed")}
GROUP BY feature, value, f_1
"""


def backfill_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly frequency and install rate features, then backfill from the earliest day affected by late rows."""
    output = output or new_scratch_path(spark, "history")
    test_df = load_unlabelled_rows(spark, data_dir)
    encodings = [HISTORY["share_trailing_week"], HISTORY["install_prior_mean"]]
    counts = DailyCounts(load_labelled_rows(spark, data_dir), output)
    refresh_history_features(counts, test_df, encodings, f"{output}/features")
    counts.apply(load_late_rows(spark, data_dir))
    return refresh_history_features(counts, test_df, encodings, f"{output}/features")


BACKFILL_HISTORY_FEATURES_SQL = f"""
WITH {_MERGED_ROWS_SQL},
stored AS (SELECT * FROM merged UNION ALL BY NAME SELECT * FROM impressions_test)
SELECT f_0, f_1,
       {history_encoding_sql("{0}_count_full_7days", SHARE_SQL, LAST_WEEK_SQL, history="merged", rows="stored")},
       {history_encoding_sql("install_ce_{0}", PRIOR_MEAN_SQL, ALL_EARLIER_DAYS_SQL, "is_installed", history="merged", rows="stored")}
FROM stored r
"""
