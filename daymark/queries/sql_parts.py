"""Shared fragments for the jobs' reference SQL queries, which use straightforward joins and run only in tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS,
    COUNTS,
    HIGH_CARDINALITY_COLUMNS,
)

SPLITS_SQL = """
train AS (SELECT * FROM impressions_train WHERE f_1 <> 66),
all_rows AS (
    SELECT *, CASE WHEN f_1 = 66 THEN 'valid' ELSE 'train' END AS split FROM impressions_train
    UNION ALL BY NAME
    SELECT *, 'test' AS split FROM impressions_test
)"""

# Lookback windows: join conditions that select the history rows h available to row r.
YESTERDAY_SQL = "h.f_1 = r.f_1 - 1"
LAST_WEEK_SQL = "h.f_1 BETWEEN r.f_1 - 7 AND r.f_1 - 1"
ALL_EARLIER_DAYS_SQL = "h.f_1 < r.f_1"
HYBRID_SQL = "h.f_1 < r.f_1 AND (r.f_1 >= 66 OR h.f_1 = r.f_1 - 1)"

# Encoding formulas: n and s are a value's row count and label sum; total and p are the window's row count and label mean.
SHARE_SQL = "nullif(n, 0) / total"
_SMOOTHING_WEIGHT_SQL = "(1 / (1 + exp(-(n - 20) / 0.1)))"
TARGET_MEAN_SQL = f"CASE WHEN n > 0 THEN {_SMOOTHING_WEIGHT_SQL} * s / n + (1 - {_SMOOTHING_WEIGHT_SQL}) * p ELSE p END"
PRIOR_MEAN_SQL = "CASE WHEN n > 1 THEN (s + p) / (n + 1) ELSE p END"


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format ``template`` with each column as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def per_row_sql(*expressions: str) -> str:
    """Build a query that selects ``expressions`` for every labelled and test row, aliased as ``r``."""
    return (
        f"WITH {SPLITS_SQL} SELECT f_0, f_1, {', '.join(expressions)} FROM all_rows r"
    )


def packed_columns_sql(categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS) -> str:
    return f"[{', '.join(categorical_columns)}] AS codes, [{', '.join(COUNTS)}] AS measures, {', '.join(CONTINUOUS)}"


def unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "f_1") -> str:
    """Build a subquery that unpivots ``columns`` into ``feature`` and ``value``, retaining ``id_columns``."""
    select_template = (
        f"SELECT {id_columns}, '{{0}}' AS feature, {{0}} AS value FROM {table}"
    )
    return f"({format_per_column(select_template, columns, ' UNION ALL ')})"


def history_encoding_sql(
    alias_template: str,
    formula: str,
    window_condition: str,
    label: str = "0",
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    history: str = "impressions_train",
    rows: str = "all_rows",
) -> str:
    """Build select expressions that encode each column with ``formula`` over the history rows in the lookback window."""
    expression_template = f"""(
        SELECT {formula}
        FROM (
            SELECT r.f_1, r.value, count(h.f_1) AS n, sum({label}) AS s
            FROM (SELECT DISTINCT f_1, {{0}} AS value FROM {rows}) r
            LEFT JOIN {history} h ON {window_condition} AND h.{{0}} IS NOT DISTINCT FROM r.value
            GROUP BY r.f_1, r.value
        ) own
        JOIN (
            SELECT r.f_1, count(*) AS total, avg({label}) AS p
            FROM (SELECT DISTINCT f_1 FROM {rows}) r JOIN {history} h ON {window_condition}
            GROUP BY r.f_1
        ) USING (f_1)
        WHERE own.f_1 = r.f_1 AND own.value IS NOT DISTINCT FROM r.{{0}}
    ) AS {alias_template}"""
    return format_per_column(expression_template, columns)


def log_loss_sql(label: str, score: str, epsilon: str) -> str:
    """Build the per-row log loss expression, clipping the score to ``[epsilon, 1 - epsilon]``."""
    clipped = f"least(greatest({score}, {epsilon}), 1 - {epsilon})"
    return f"-({label} * ln({clipped}) + (1 - {label}) * ln(1 - {clipped}))"
