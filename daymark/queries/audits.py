"""Data quality reports on the impression tables: validation, types, redundancy, drift and encoder performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.statistics import PriorMean, TargetMean
from daymark.layout import (
    CLICK,
    CATEGORICAL_COLUMNS,
    COUNTS,
    CROSSES,
    DAY,
    ID,
    INGESTED_SCHEMA,
    LABEL_PREFIXES,
    LABELLED_SCHEMA,
    LABELS,
    HIGH_CARDINALITY_COLUMNS,
    MAIN_CROSSES,
    NUMERIC_COLUMNS,
    TEST,
    TRAIN,
    UNLABELLED_SCHEMA,
    VALID_DAY,
)
from daymark.operators import diagnostics, sketches
from daymark.operators.audits import find_redundant_columns
from daymark.operators.drift import adversarial_scores, binned_drift
from daymark.operators.folds import is_labelled
from daymark.operators.history import ALL_EARLIER, PREVIOUS_DAY
from daymark.plans.quality import write_downcast_tables, validate_tables
from daymark.plans.recipes import STANDARD, Recipe
from daymark.plans.serving_skew import measure_serving_skew
from daymark.queries.inputs import (
    LABELLED_TABLE,
    LATE_TABLE,
    TEST_TABLE,
    load_all_rows,
    load_labelled_rows,
    table_path,
    load_unlabelled_rows,
)
from daymark.queries.measures import WEEKDAY_PHASE_SQL
from daymark.queries.sql_parts import (
    ALL_EARLIER_DAYS_SQL,
    PRIOR_MEAN_SQL,
    SPLITS_SQL,
    TARGET_MEAN_SQL,
    YESTERDAY_SQL,
    format_per_column,
    history_encoding_sql,
    log_loss_sql,
    unpivot_sql,
)
from daymark.runtime import new_scratch_path

SMOOTHINGS = (0.1, 1, 10, 100)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each validation rule, per impression table. Raises on a schema mismatch."""
    schemas = {
        LABELLED_TABLE: INGESTED_SCHEMA,
        TEST_TABLE: UNLABELLED_SCHEMA,
        LATE_TABLE: INGESTED_SCHEMA,
    }
    return validate_tables(
        {
            name: (spark.read.parquet(table_path(data_dir, name)), schema)
            for name, schema in schemas.items()
        }
    )


_RULE_VIOLATIONS_SQL = f"""
SELECT '{{0}}' AS table_name,
       unnest(['repeated_id', 'repeated_content', 'missing_category', 'bad_count', 'unlisted_f_9']) AS rule,
       count(*) AS n_rows,
       unnest([
           count(*) FILTER (same_id > 1),
           count(*) FILTER (ids_with_content > 1),
           count(*) FILTER ({format_per_column("{0} IS NULL", HIGH_CARDINALITY_COLUMNS, " OR ")}),
           count(*) FILTER ({format_per_column("{0} IS NULL OR {0} < 0", COUNTS, " OR ")}),
           count(*) FILTER ({WEEKDAY_PHASE_SQL} IS NULL)
       ]) AS n_bad
FROM (
    SELECT *, count(*) OVER (PARTITION BY f_0) AS same_id,
           count(DISTINCT f_0) OVER (PARTITION BY f_1, {", ".join(CATEGORICAL_COLUMNS + NUMERIC_COLUMNS)}) AS ids_with_content
    FROM {{0}}
)"""

VALIDATE_INPUTS_SQL = format_per_column(
    _RULE_VIOLATIONS_SQL, [LABELLED_TABLE, TEST_TABLE, LATE_TABLE], " UNION ALL "
)


def narrow_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the train and test tables downcast to their narrowest common types; return column ranges and types."""
    tables = {
        TRAIN: load_labelled_rows(spark, data_dir),
        TEST: load_unlabelled_rows(spark, data_dir),
    }
    return write_downcast_tables(tables, output or new_scratch_path(spark, "narrowed"))


def _narrowest_type_sql(predicate: str) -> str:
    return f"""CASE
        WHEN fractional
            THEN CASE WHEN bool_or({predicate} AND abs(value) > 3.4028234663852886e38) THEN 'double' ELSE 'float' END
        WHEN bool_or({predicate} AND value NOT BETWEEN -2147483648 AND 2147483647) THEN 'bigint'
        WHEN bool_or({predicate} AND value NOT BETWEEN -32768 AND 32767) THEN 'int'
        WHEN bool_or({predicate} AND value NOT BETWEEN -128 AND 127) THEN 'smallint'
        ELSE 'tinyint' END"""


NARROW_COLUMN_TYPES_SQL = f"""
WITH {SPLITS_SQL}
SELECT feature AS column_name, min(value) AS min_value, max(value) AS max_value,
       {_narrowest_type_sql("split <> 'test'")} AS train_type,
       CASE WHEN feature NOT IN {LABELS} THEN {_narrowest_type_sql("split = 'test'")} END AS test_type,
       {_narrowest_type_sql("true")} AS shared_type
FROM (SELECT *, feature IN {NUMERIC_COLUMNS} AS fractional FROM {unpivot_sql("all_rows", LABELLED_SCHEMA.names, "split")})
GROUP BY feature, fractional
"""


def redundant_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categorical columns that can be dropped because they are constant or duplicate another column."""
    return find_redundant_columns(
        load_all_rows(spark, data_dir), CATEGORICAL_COLUMNS, ID
    )


REDUNDANT_COLUMN_AUDIT_SQL = f"""
WITH {SPLITS_SQL},
groups AS (
    SELECT feature, list(f_0 ORDER BY f_0) AS ids FROM {unpivot_sql("all_rows", CATEGORICAL_COLUMNS, "f_0")} GROUP BY feature, value
),
divisions AS (SELECT feature, count(*) AS n_values, list(ids ORDER BY ids) AS division FROM groups GROUP BY feature),
firsts AS (SELECT *, arg_min(feature, feature[3:]::INT) OVER (PARTITION BY division) AS first_alike FROM divisions)
SELECT feature, n_values,
       CASE WHEN n_values <= 1 THEN 'constant' WHEN first_alike <> feature THEN 'duplicate' ELSE 'keep' END AS verdict,
       CASE WHEN verdict = 'duplicate' THEN first_alike END AS same_as
FROM firsts
"""


def serving_skew_audit(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = STANDARD,
    day: int = VALID_DAY - 1,
) -> DataFrame:
    """Measure training-serving skew by replaying a past day as serving data and counting mismatches per feature."""
    return measure_serving_skew(load_labelled_rows(spark, data_dir), recipe, day)


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column and feature cross, to size its vocabulary."""
    return sketches.approx_cardinalities(
        load_all_rows(spark, data_dir),
        {name: [name] for name in CATEGORICAL_COLUMNS} | CROSSES,
    )


def drift_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw columns by univariate adversarial validation of the validation day against earlier days.

    The day column is included as a positive control and should always rank first.
    """
    return adversarial_scores(
        load_labelled_rows(spark, data_dir),
        [DAY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS],
        col(DAY) == VALID_DAY,
        ID,
    )


def next_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw column's drift between the labelled rows and the test day, using 20 quantile bins."""
    return binned_drift(
        load_all_rows(spark, data_dir),
        [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS],
        ~is_labelled(),
    )


_BINS_SQL = """
SELECT feature, CASE WHEN value IS NOT NULL THEN len([cut FOR cut IN cuts IF cut < value]) END AS bin,
       count(*) FILTER (split = 'test') AS fresh, count(*) FILTER (split <> 'test') AS known
FROM {0} LEFT JOIN (
    SELECT feature, [sorted[(k * len(sorted) + 19) // 20] FOR k IN range(1, 20)] AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM {0} WHERE value IS NOT NULL GROUP BY feature)
) USING (feature)
GROUP BY feature, bin"""

NEXT_DAY_DRIFT_SQL = f"""
WITH {SPLITS_SQL},
codes AS {unpivot_sql("all_rows", CATEGORICAL_COLUMNS, "split")},
measures AS {unpivot_sql("all_rows", NUMERIC_COLUMNS, "split")},
bins AS (SELECT *, fresh / (fresh + known) AS score FROM ({format_per_column(_BINS_SQL, ["codes", "measures"], " UNION ALL ")}))
SELECT feature, count(DISTINCT coalesce(a.bin, -1))::INT AS n_bins,
       sum(a.fresh * b.known * (sign(a.score - b.score) + 1) / 2) / nullif(sum(a.fresh * b.known), 0) AS auc
FROM bins a JOIN bins b USING (feature)
GROUP BY feature
"""


def daily_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and label rates. The largest before/since gap indicates a shift in the base rate."""
    rates_df = diagnostics.compute_daily_rates(
        load_labelled_rows(spark, data_dir), DAY, LABEL_PREFIXES
    )
    return rates_df.drop("click_rate_before", "click_rate_since")


DAILY_LABEL_RATES_SQL = """
SELECT f_1, count(*) AS n, avg(is_clicked) AS click_rate, avg(is_installed) AS install_rate,
       (SELECT avg(is_installed) FROM impressions_train h WHERE h.f_1 < r.f_1) AS install_rate_before,
       (SELECT avg(is_installed) FROM impressions_train h WHERE h.f_1 >= r.f_1) AS install_rate_since
FROM impressions_train r
GROUP BY f_1
"""

_MONITORED_FEATURES = {
    name: (name,) for name in HIGH_CARDINALITY_COLUMNS
} | MAIN_CROSSES


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of rows with category or cross values not seen on any earlier labelled day."""
    return diagnostics.compute_unseen_rates(
        load_all_rows(spark, data_dir), _MONITORED_FEATURES, DAY, is_labelled()
    )


_MONITORED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT f_1, split, '{name}' AS feature, [{', '.join(columns)}]::VARCHAR AS value FROM all_rows"
    for name, columns in _MONITORED_FEATURES.items()
)

UNSEEN_CATEGORY_RATES_SQL = f"""
WITH {SPLITS_SQL},
cells AS ({_MONITORED_VALUES_SQL}),
marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM cells h WHERE h.split <> 'test' AND h.feature = r.feature AND h.value = r.value AND {ALL_EARLIER_DAYS_SQL}
    ) AS is_new
    FROM cells r
)
SELECT feature, f_1, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT value) FILTER (is_new) AS n_new_values, avg(is_new::INT) AS new_row_share
FROM marked
GROUP BY feature, f_1
"""


def encoder_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three history encoders by daily log loss, using each encoding directly as the click prediction."""
    encoders = {
        "previous_day": (TargetMean(CLICK), PREVIOUS_DAY),
        "all_earlier": (TargetMean(CLICK), ALL_EARLIER),
        "prior_mean": (PriorMean(CLICK), ALL_EARLIER),
    }
    return diagnostics.backtest_encoders(
        load_labelled_rows(spark, data_dir),
        HIGH_CARDINALITY_COLUMNS,
        CLICK,
        DAY,
        encoders,
    )


def _backtest_sql(encoder: str, formula: str, window_predicate: str) -> str:
    encoded_sql = f"(SELECT f_1, is_clicked, {history_encoding_sql('{0}', formula, window_predicate, 'is_clicked')} FROM impressions_train r)"
    return f"""
        SELECT feature, '{encoder}' AS encoder, f_1, count(*) AS n_rows,
               avg({log_loss_sql("is_clicked", "value", "1e-7")}) AS log_loss
        FROM (UNPIVOT {encoded_sql} ON {", ".join(HIGH_CARDINALITY_COLUMNS)} INTO NAME feature VALUE value)
        GROUP BY feature, f_1"""


ENCODER_BACKTEST_SQL = f"""
WITH {SPLITS_SQL}
{_backtest_sql("previous_day", TARGET_MEAN_SQL, YESTERDAY_SQL)} UNION ALL
{_backtest_sql("all_earlier", TARGET_MEAN_SQL, ALL_EARLIER_DAYS_SQL)} UNION ALL
{_backtest_sql("prior_mean", PRIOR_MEAN_SQL, ALL_EARLIER_DAYS_SQL)}
"""


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation log loss of each individual target encoding for four smoothing values."""
    labelled_df = load_labelled_rows(spark, data_dir)
    sweep_df = diagnostics.sweep_smoothing(
        labelled_df, HIGH_CARDINALITY_COLUMNS, LABELS, SMOOTHINGS, col(DAY) == VALID_DAY
    )
    return sweep_df.withColumn("smoothing", col("smoothing").cast("decimal(4,1)"))


SMOOTHING_SWEEP_SQL = f"""
WITH cells AS (
    SELECT f_1, feature, value, unnest({list(LABELS)}) AS label, unnest([is_clicked, is_installed]) AS y
    FROM {unpivot_sql("impressions_train", HIGH_CARDINALITY_COLUMNS, "f_1, is_clicked, is_installed")}
),
fitted AS (SELECT label, feature, value, count(*) AS n, sum(y) AS s FROM cells WHERE f_1 <> 66 GROUP BY ALL),
trials AS (
    SELECT label, feature, avg(y) FILTER (f_1 <> 66) AS p, unnest({list(SMOOTHINGS)})::DECIMAL(4, 1) AS smoothing
    FROM cells GROUP BY label, feature
),
scored AS (
    SELECT t.label, t.feature, smoothing, y, 1 / (1 + exp(-(n - 20) / smoothing::DOUBLE)) AS w,
           CASE WHEN n > 0 THEN w * s / n + (1 - w) * p ELSE p END AS q
    FROM trials t
    LEFT JOIN cells c ON c.label = t.label AND c.feature = t.feature AND c.f_1 = 66
    LEFT JOIN fitted f ON f.label = t.label AND f.feature = t.feature AND f.value IS NOT DISTINCT FROM c.value
)
SELECT label, feature, smoothing, avg({log_loss_sql("y", "q", "1e-7")}) FILTER (q IS NOT NULL) AS log_loss
FROM scored
GROUP BY label, feature, smoothing
"""
