"""Point-in-time features: each row is encoded using only labelled rows from earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    to_date,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

from daymark.functions.statistics import PriorMean, RelativeFrequency
from daymark.layout import (
    COUNT_ENCODED_COLUMNS,
    DAY,
    ID,
    LABELS,
    HIGH_CARDINALITY_COLUMNS,
    SPLIT,
    field_names,
)
from daymark.operators.folds import is_labelled, is_train
from daymark.operators.history import (
    ALL_EARLIER,
    TRAILING_WEEK,
    HistoryEncoding,
    encode_history,
    get_source_columns,
    fit_period_means,
)
from daymark.operators.lookup import attach
from daymark.operators.running import add_running_counts, add_running_mean
from daymark.plans.recipes import (
    DAILY_MEANS,
    HISTORY,
    MAIN_COUNT,
    RUNNING_COUNT,
    RUNNING_MEAN,
    RUNNING_MEAN_KEYS,
    SWITCHES,
)
from daymark.queries.inputs import load_all_rows, table_path
from daymark.queries.sql_parts import (
    ALL_EARLIER_DAYS_SQL,
    HYBRID_SQL,
    LAST_WEEK_SQL,
    PRIOR_MEAN_SQL,
    SHARE_SQL,
    SPLITS_SQL,
    TARGET_MEAN_SQL,
    YESTERDAY_SQL,
    format_per_column,
    history_encoding_sql,
    per_row_sql,
)
from daymark.runtime import materialize, new_scratch_path
from daymark.sources.tables import Table


def share_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode 20 categorical columns using each value's share of the previous day's rows."""
    return _encode_history_features(spark, data_dir, "share_previous_day")


SHARE_PREVIOUS_DAY_SQL = per_row_sql(
    history_encoding_sql(
        "{0}_count_full", SHARE_SQL, YESTERDAY_SQL, columns=COUNT_ENCODED_COLUMNS
    )
)


def share_trailing_week(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Frequency-encode high-cardinality columns over the previous seven days and save the result as a side table."""
    return _encode_and_save(spark, data_dir, "share_trailing_week", output)


SHARE_TRAILING_WEEK_SQL = per_row_sql(
    history_encoding_sql("{0}_count_full_7days", SHARE_SQL, LAST_WEEK_SQL)
)


def share_all_earlier_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Frequency-encode high-cardinality columns over all earlier days and save the result as a side table."""
    return _encode_and_save(spark, data_dir, "share_all_earlier", output)


SHARE_ALL_EARLIER_DAYS_SQL = per_row_sql(
    history_encoding_sql("{0}_count_full_days", SHARE_SQL, ALL_EARLIER_DAYS_SQL)
)


def share_hybrid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Frequency-encode with a hybrid lookback window and save the result as a side table.

    Training rows use the previous day; validation and test rows use all earlier days.
    """
    return _encode_and_save(spark, data_dir, "share_hybrid", output)


SHARE_HYBRID_SQL = per_row_sql(
    history_encoding_sql("{0}_count_full_daysv2", SHARE_SQL, HYBRID_SQL)
)


def target_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode high-cardinality columns with the previous day's smoothed click rate."""
    return _encode_history_features(spark, data_dir, "click_target_previous_day")


TARGET_PREVIOUS_DAY_SQL = per_row_sql(
    history_encoding_sql("click_tev2_{0}", TARGET_MEAN_SQL, YESTERDAY_SQL, "is_clicked")
)


def target_all_earlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode high-cardinality columns with the smoothed click rate over all earlier days."""
    return _encode_history_features(spark, data_dir, "click_target_all_earlier")


TARGET_ALL_EARLIER_DAYS_SQL = per_row_sql(
    history_encoding_sql(
        "click_tev3_{0}", TARGET_MEAN_SQL, ALL_EARLIER_DAYS_SQL, "is_clicked"
    )
)


def target_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode with smoothed click and install rates over a hybrid lookback window.

    Training rows use the previous day; validation and test rows use all earlier days.
    """
    return _encode_history_features(
        spark, data_dir, "click_target_hybrid", "install_target_hybrid"
    )


TARGET_HYBRID_SQL = per_row_sql(
    history_encoding_sql("click_te_{0}", TARGET_MEAN_SQL, HYBRID_SQL, "is_clicked"),
    history_encoding_sql(
        "install_te_{0}",
        TARGET_MEAN_SQL,
        HYBRID_SQL,
        "is_installed",
        field_names(13, 15, 18),
    ),
)


def prior_mean_all_earlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and install rates over all earlier days, shrunk towards the global mean of the same period."""
    return _encode_history_features(
        spark, data_dir, "click_prior_mean", "install_prior_mean"
    )


PRIOR_MEAN_ALL_EARLIER_DAYS_SQL = per_row_sql(
    history_encoding_sql(
        "click_ce_{0}", PRIOR_MEAN_SQL, ALL_EARLIER_DAYS_SQL, "is_clicked"
    ),
    history_encoding_sql(
        "install_ce_{0}", PRIOR_MEAN_SQL, ALL_EARLIER_DAYS_SQL, "is_installed"
    ),
)


def daily_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean of ``f_42`` over four lookback windows, giving the model a time-varying baseline."""
    windows = dict(DAILY_MEANS.values())
    df = load_all_rows(spark, data_dir).select(ID, DAY, SPLIT, MAIN_COUNT)
    return attach(
        df, fit_period_means(df, MAIN_COUNT, windows, DAY, is_labelled())
    ).select(ID, DAY, *windows)


DAILY_MEAN_HISTORY_SQL = per_row_sql(
    f"(SELECT avg(f_42) FROM impressions_train h WHERE {ALL_EARLIER_DAYS_SQL}) AS daily_f_42_all_days",
    "(SELECT avg(f_42) FROM impressions_train h WHERE h.f_1 BETWEEN r.f_1 - 7 AND r.f_1 - 2) AS daily_f_42_7_days",
    "(SELECT avg(f_42) FROM impressions_train h WHERE h.f_1 = r.f_1 - 7) AS daily_f_42_before_7_days",
    f"(SELECT avg(f_42) FROM impressions_train h WHERE {YESTERDAY_SQL}) AS daily_f_42_1_days",
)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per category value for training rows; held-out rows get each column's overall maximum."""
    df = load_all_rows(spark, data_dir).select(
        ID, DAY, SPLIT, *HIGH_CARDINALITY_COLUMNS
    )
    counts_df = add_running_counts(
        df, HIGH_CARDINALITY_COLUMNS, RUNNING_COUNT, DAY, ID, is_train()
    )
    return counts_df.select(ID, DAY, *SWITCHES["running_counts"])


RUNNING_COUNT_SQL = f"""
WITH {SPLITS_SQL},
counted AS (
    SELECT f_0, f_1,
           {format_per_column("row_number() OVER (PARTITION BY {0} ORDER BY f_1, f_0) - 1 AS cumcount_{0}", HIGH_CARDINALITY_COLUMNS)}
    FROM train
)
SELECT * FROM counted
UNION ALL
SELECT f_0, f_1, {format_per_column("(SELECT max(cumcount_{0}) FROM counted)", HIGH_CARDINALITY_COLUMNS)}
FROM all_rows WHERE split <> 'train'
"""


def running_mean_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of ``f_42`` per (``f_2``, ``f_4``); held-out rows get the key's last training value."""
    df = load_all_rows(spark, data_dir).select(
        ID, DAY, SPLIT, MAIN_COUNT, *RUNNING_MEAN_KEYS
    )
    means_df = add_running_mean(
        df, RUNNING_MEAN_KEYS, MAIN_COUNT, RUNNING_MEAN, DAY, ID, is_train()
    )
    return means_df.select(ID, DAY, RUNNING_MEAN)


RUNNING_MEAN_CARRY_FORWARD_SQL = f"""
WITH {SPLITS_SQL},
running AS (
    SELECT f_0, f_1, f_2, f_4,
           CASE WHEN f_42 IS NOT NULL AND f_2 IS NOT NULL AND f_4 IS NOT NULL
                THEN sum(f_42) OVER so_far / count(*) OVER so_far END AS cummean_f42
    FROM train
    WINDOW so_far AS (PARTITION BY f_2, f_4 ORDER BY f_1, f_0)
),
last_rows AS (SELECT * FROM running QUALIFY row_number() OVER (PARTITION BY f_2, f_4 ORDER BY f_1 DESC, f_0 DESC) = 1)
SELECT f_0, f_1, cummean_f42 FROM running
UNION ALL
SELECT r.f_0, r.f_1, l.cummean_f42 FROM all_rows r LEFT JOIN last_rows l USING (f_2, f_4) WHERE split <> 'train'
"""


def event_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing-week event share and historical purchase rate from a timestamped event log."""
    events_df = spark.read.parquet(table_path(data_dir, "events"))
    if isinstance(events_df.schema["ts"].dataType, TimestampType):
        epoch_day = floor(unix_seconds("ts") / 86_400).cast("int")
    else:
        epoch_day = unix_date(to_date("ts"))
    is_purchase = col("event_type").eqNullSafe("purchase").cast("int")
    encodings = [
        HistoryEncoding("share_7days", ["user_id"], RelativeFrequency(), TRAILING_WEEK),
        HistoryEncoding(
            "purchase_rate", ["user_id"], PriorMean("purchase"), ALL_EARLIER
        ),
    ]
    encoded_df = encode_history(
        events_df.select(
            "event_id", "user_id", epoch_day.alias("day"), is_purchase.alias("purchase")
        ),
        encodings,
        "day",
    )
    return encoded_df.select(
        "event_id",
        "user_id",
        date_from_unix_date("day").alias("event_day"),
        "share_7days",
        "purchase_rate",
    )


EVENT_LOG_HISTORY_SQL = f"""
WITH dated AS (
    SELECT event_id, user_id, ts::DATE AS f_1, (event_type IS NOT DISTINCT FROM 'purchase')::INT AS purchase FROM events
)
SELECT event_id, user_id, f_1 AS event_day,
       {history_encoding_sql("share_7days", SHARE_SQL, LAST_WEEK_SQL, "purchase", ["user_id"], "dated", "dated")},
       {history_encoding_sql("purchase_rate", PRIOR_MEAN_SQL, ALL_EARLIER_DAYS_SQL, "purchase", ["user_id"], "dated", "dated")}
FROM dated r
"""


def _encode_history_features(
    spark: SparkSession, data_dir: str, *encoding_names: str
) -> DataFrame:
    encodings = [HISTORY[encoding_name] for encoding_name in encoding_names]
    df = load_all_rows(spark, data_dir).select(
        ID, DAY, SPLIT, *LABELS, *get_source_columns(encodings)
    )
    output_columns = (name for encoding in encodings for name in encoding.outputs)
    return encode_history(df, encodings, DAY, is_labelled()).select(
        ID, DAY, *output_columns
    )


def _encode_and_save(
    spark: SparkSession, data_dir: str, encoding_name: str, output: str | None
) -> DataFrame:
    encoded_df = materialize(_encode_history_features(spark, data_dir, encoding_name))
    Table(spark, output or new_scratch_path(spark, encoding_name)).write(
        encoded_df.drop(DAY)
    )
    return encoded_df
