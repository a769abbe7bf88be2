"""Feature transforms for the numeric columns and the day index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.numeric import bin_bounds, bin_index, log_scale, smoothed_ratio
from daymark.layout import (
    CATEGORICAL_COLUMNS,
    COUNTS,
    DAY,
    ID,
    NUMERIC_COLUMNS,
    SPLIT,
    WEEKDAY_CYCLE,
)
from daymark.operators import units
from daymark.operators.columns import fill_missing, flag_missing
from daymark.operators.folds import is_train
from daymark.operators.quantiles import fit_edges, compute_quantile_edges
from daymark.operators.sketches import approx_quantile_edges
from daymark.plans.features import DECILES, add_calendar_features
from daymark.plans.recipes import (
    BIN_OUTPUT,
    BINNED_COLUMN,
    CALENDAR,
    COUNT_RATIO_DIVISORS,
    NULL_FLAG_COLUMNS,
    MAIN_COUNT,
    RATIOS,
    SWITCHES,
)
from daymark.queries.inputs import load_all_rows, packed_columns, train_rows
from daymark.queries.sql_parts import (
    SPLITS_SQL,
    format_per_column,
    packed_columns_sql,
    per_row_sql,
)


def missing_flags_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing-value indicators for two numeric columns, then fill null features with -1."""
    filled_df = fill_missing(
        flag_missing(load_all_rows(spark, data_dir), NULL_FLAG_COLUMNS),
        [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS],
    )
    return filled_df.select(ID, DAY, *packed_columns(), *SWITCHES["missing_flags"])


MISSING_FLAGS_AND_FILL_SQL = f"""
WITH {SPLITS_SQL}
SELECT f_0, f_1, {packed_columns_sql()}, f_43_is_null, f_64_is_null
FROM (
    SELECT f_0, f_1, {format_per_column("(r.{0} IS NULL)::INT AS {0}_is_null", NULL_FLAG_COLUMNS)},
           {format_per_column("coalesce(r.{0}, -1) AS {0}", CATEGORICAL_COLUMNS + NUMERIC_COLUMNS)}
    FROM all_rows r
)
"""


def column_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each scaled count column's unit (scale factor) as its second-smallest distinct training value."""
    return units.infer_column_units(train_rows(spark, data_dir), COUNTS)


_UNIT_SQL = "(SELECT DISTINCT t.{0} FROM train t WHERE t.{0} IS NOT NULL ORDER BY 1 LIMIT 1 OFFSET 1)"
_UNIT_LINE_SQL = f"SELECT '{{0}}' AS feature, (SELECT min({{0}}) FROM train) AS lowest, {_UNIT_SQL} AS unit"

COLUMN_UNITS_SQL = (
    f"WITH {SPLITS_SQL} {format_per_column(_UNIT_LINE_SQL, COUNTS, ' UNION ALL ')}"
)


def recover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 35 scaled count columns back to whole-number counts."""
    df = load_all_rows(spark, data_dir).select(ID, DAY, SPLIT, *COUNTS)
    return units.recover_counts(
        df, units.fit_units(df.filter(is_train()), COUNTS)
    ).drop(SPLIT)


_COUNT_SQL = f"round_even(r.{{0}} / nullif({_UNIT_SQL}, 0), 0)"

RECOVER_COUNTS_SQL = per_row_sql(format_per_column(f"{_COUNT_SQL} AS {{0}}", COUNTS))


def count_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed ratios of the recovered ``f_42`` count to the recovered counts of eight other columns."""
    input_columns = [MAIN_COUNT, *COUNT_RATIO_DIVISORS]
    df = load_all_rows(spark, data_dir).select(ID, DAY, SPLIT, *input_columns)
    fitted_units = units.fit_units(df.filter(is_train()), input_columns)
    return units.add_count_ratios(
        df, MAIN_COUNT, COUNT_RATIO_DIVISORS, "feat_{}", fitted_units
    ).drop(SPLIT, *input_columns)


COUNT_RATIOS_SQL = per_row_sql(
    format_per_column(
        f"{_COUNT_SQL.format('f_42')} / nullif(1 + {_COUNT_SQL}, 0) AS feat_{{0}}",
        COUNT_RATIO_DIVISORS,
    )
)


def log_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the 35 count columns to compress their long tails."""
    return load_all_rows(spark, data_dir).select(
        ID, DAY, *(log_scale(name).alias(name) for name in COUNTS)
    )


LOG_SCALE_COUNTS_SQL = per_row_sql(
    format_per_column("CASE WHEN r.{0} > -1 THEN ln(1 + r.{0}) END AS {0}", COUNTS)
)


def smoothed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five ratios between related numeric columns, adding 1 to each denominator."""
    ratios = (
        smoothed_ratio(col(numerator), col(denominator)).alias(name)
        for name, numerator, denominator in RATIOS.values()
    )
    return load_all_rows(spark, data_dir).select(ID, DAY, *ratios)


SMOOTHED_RATIOS_SQL = per_row_sql(
    "f_43 / nullif(f_51 + 1, 0) AS feat_f_51",
    "f_51 / nullif(f_56 + 1, 0) AS feat_f_56",
    "f_55 / nullif(f_57 + 1, 0) AS feat_f_55",
    "f_61 / nullif(f_63 + 1, 0) AS feat_f_61",
    "f_66 / nullif(f_70 + 1, 0) AS feat_f_66",
)


def decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile edges of ``f_43`` over the training rows."""
    return compute_quantile_edges(train_rows(spark, data_dir), BINNED_COLUMN, DECILES)


DECILE_EDGES_SQL = """
SELECT k::INT AS k, low + (coalesce(high, low) - low) * (k * (n - 1) % 10 / 10) AS edge, n
FROM (
    SELECT k, n, sorted[k * (n - 1) // 10 + 1] AS low, sorted[k * (n - 1) // 10 + 2] AS high
    FROM (
        SELECT unnest(range(11)) AS k, list(f_43 ORDER BY f_43) AS sorted, count(*) AS n
        FROM impressions_train WHERE f_1 <> 66 AND f_43 IS NOT NULL
    )
)
"""


def decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ``f_43`` decile and bin bounds, or nulls if the value is outside the training range."""
    df = load_all_rows(spark, data_dir).select(ID, DAY, SPLIT, BINNED_COLUMN)
    edges = fit_edges(df.filter(is_train()), BINNED_COLUMN, DECILES)
    bounds = dict(zip(("bin_low", "bin_high"), bin_bounds(col(BIN_OUTPUT), edges)))
    return (
        df.drop(SPLIT)
        .withColumn(BIN_OUTPUT, bin_index(col(BINNED_COLUMN), edges))
        .withColumns(bounds)
    )


DECILE_BINS_SQL = f"""
WITH {SPLITS_SQL}
SELECT f_0, f_1, f_43,
       CASE WHEN f_43 BETWEEN edges[1] AND edges[11]
            THEN len([e FOR e IN edges[2:10] IF e < f_43])::INT END AS feat_f_43,
       edges[feat_f_43 + 1] AS bin_low, edges[feat_f_43 + 2] AS bin_high
FROM (SELECT *, (SELECT list(edge ORDER BY k) FROM ({DECILE_EDGES_SQL})) AS edges FROM all_rows)
"""


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training-set decile edges for all 38 numeric columns within 0.1% rank error, without sorting."""
    return approx_quantile_edges(train_rows(spark, data_dir), NUMERIC_COLUMNS, DECILES)


def calendar_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Derive the week, the weekday, and ``f_9`` with its weekly cycle removed.

    With ``strict``, the job fails if an ``f_9`` code is invalid for its weekday.
    """
    output_columns = list(CALENDAR.values())
    return add_calendar_features(
        load_all_rows(spark, data_dir), output_columns, strict
    ).select(ID, DAY, *output_columns)


WEEKDAY_PHASE_SQL = f"CASE f_9 WHEN {list(WEEKDAY_CYCLE)}[f_1 % 7 + 1] THEN 1 WHEN {list(WEEKDAY_CYCLE)}[(f_1 + 1) % 7 + 1] THEN 0 END"
CALENDAR_FEATURES_SQL = per_row_sql(
    "(floor((f_1 - 61) / 7) + 3)::INT AS week",
    "f_1 % 7 AS week_of_days",
    f"{WEEKDAY_PHASE_SQL} AS new_f_9",
)
