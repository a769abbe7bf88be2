"""Count encodings, target encodings and feature cross vocabularies fitted on a fixed set of labelled rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.functions.keys import cross_key
from daymark.functions.statistics import PriorMean, TargetMean
from daymark.layout import (
    COUNT_ENCODED_COLUMNS,
    CROSSES,
    DAY,
    ID,
    LABEL_PREFIXES,
    LABELS,
    HIGH_CARDINALITY_COLUMNS,
    MAIN_CROSSES,
    SPLIT,
    TEST_DAY,
)
from daymark.operators import crosses
from daymark.operators.columns import FEATURE, PAIR
from daymark.operators.encoders import fit_counts, fit_statistics
from daymark.operators.folds import is_labelled, is_train
from daymark.operators.lookup import attach, join_side_tables
from daymark.operators.sketches import CountMinSketch
from daymark.operators.tallies import value_counts
from daymark.plans.features import encode_target_out_of_fold
from daymark.plans.recipes import FREQUENCY
from daymark.plans.serving import publish_encoding_tables
from daymark.queries.inputs import load_all_rows, load_labelled_rows, train_rows
from daymark.queries.sql_parts import (
    PRIOR_MEAN_SQL,
    SPLITS_SQL,
    TARGET_MEAN_SQL,
    format_per_column,
    history_encoding_sql,
    per_row_sql,
    unpivot_sql,
)
from daymark.runtime import run_in_parallel, new_scratch_path


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts over the labelled rows for 20 categorical columns, including nulls."""
    return value_counts(load_labelled_rows(spark, data_dir), COUNT_ENCODED_COLUMNS)


CATEGORY_COUNTS_SQL = f"""
SELECT feature, value, count(*) AS n, count(*) / (SELECT count(*) FROM impressions_train) AS share
FROM {unpivot_sql("impressions_train", COUNT_ENCODED_COLUMNS)}
GROUP BY feature, value
"""


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode 20 categorical columns using the labelled rows from all days."""
    df = load_all_rows(spark, data_dir).select(ID, DAY, SPLIT, *COUNT_ENCODED_COLUMNS)
    counts = fit_counts(df.filter(is_labelled()), COUNT_ENCODED_COLUMNS, FREQUENCY)
    return attach(df, counts).drop(SPLIT, *COUNT_ENCODED_COLUMNS)


FREQUENCY_SQL = """(
    SELECT n FROM (SELECT {0}, count(*) AS n FROM impressions_train GROUP BY {0}) h WHERE h.{0} = r.{0}
) AS feat_frequency_{0}"""
COUNT_ENCODE_SQL = per_row_sql(format_per_column(FREQUENCY_SQL, COUNT_ENCODED_COLUMNS))


def approx_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``count_encode`` for high-cardinality columns using fixed-size count-min sketches."""
    df = load_all_rows(spark, data_dir).select(
        ID, DAY, SPLIT, *HIGH_CARDINALITY_COLUMNS
    )
    sketch = CountMinSketch.fit(df.filter(is_labelled()), HIGH_CARDINALITY_COLUMNS)
    return sketch.encode(df, FREQUENCY).drop(SPLIT, *HIGH_CARDINALITY_COLUMNS)


def target_encode_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode validation and test rows with smoothed click and install rates fitted on the training rows."""
    statistics = {
        f"{prefix}_te_{{}}": TargetMean(label)
        for label, prefix in LABEL_PREFIXES.items()
    }
    return _encode_held_out(spark, data_dir, statistics)


def _held_out_sql(encoding_type: str, formula: str) -> str:
    rate_exprs = (
        history_encoding_sql(
            f"{prefix}_{encoding_type}_{{0}}", formula, "true", label, history="train"
        )
        for label, prefix in LABEL_PREFIXES.items()
    )
    return f"{per_row_sql(*rate_exprs)} WHERE split <> 'train'"


TARGET_ENCODE_STATIC_SQL = _held_out_sql("te", TARGET_MEAN_SQL)


def prior_mean_encode_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode validation and test rows with training label rates, shrunk to the global mean by a pseudo-count of 1."""
    statistics = {
        f"{prefix}_ce_{{}}": PriorMean(label)
        for label, prefix in LABEL_PREFIXES.items()
    }
    return _encode_held_out(spark, data_dir, statistics)


PRIOR_MEAN_ENCODE_STATIC_SQL = _held_out_sql("ce", PRIOR_MEAN_SQL)


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold click and install encodings with fold IDs, using five folds to prevent target leakage."""
    df = load_all_rows(spark, data_dir)

    def encode_target(label: str, prefix: str) -> DataFrame:
        input_df = df.select(ID, SPLIT, label, *HIGH_CARDINALITY_COLUMNS)
        encoded_df = encode_target_out_of_fold(
            input_df, TargetMean(label), f"{prefix}_te_{{}}", f"{prefix}_fold"
        )
        return encoded_df.drop(label, *HIGH_CARDINALITY_COLUMNS)

    click_df, install_df = run_in_parallel(
        spark, (partial(encode_target, *args) for args in LABEL_PREFIXES.items())
    )
    rate_columns = (
        f"{prefix}_te_{name}"
        for prefix in LABEL_PREFIXES.values()
        for name in HIGH_CARDINALITY_COLUMNS
    )
    return join_side_tables(click_df, [install_df.drop(SPLIT)], [ID]).select(
        ID, SPLIT, "click_fold", "install_fold", *rate_columns
    )


def cross_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies for nine feature crosses from the training rows, indexed in order of first appearance."""
    vocabulary_df = crosses.build_cross_vocabulary(
        train_rows(spark, data_dir), CROSSES, DAY, ID
    )
    key = cross_key(*map(col, PAIR)).alias("cross_key")
    return vocabulary_df.select(
        col(FEATURE).alias("cross_name"), key, "code", "first_day", "n"
    )


def vocabulary_sql(table: str, column_pair: Sequence[str]) -> str:
    """Build a subquery that indexes the distinct value pairs (a, b) in ``table`` in order of first appearance."""
    a, b = column_pair
    return f"""(
        SELECT a, b, f_1 AS first_day, n, row_number() OVER (ORDER BY f_1, f_0) - 1 AS code
        FROM (
            SELECT {a} AS a, {b} AS b, f_1, f_0, count(*) OVER (PARTITION BY {a}, {b}) AS n FROM {table}
            QUALIFY row_number() OVER (PARTITION BY {a}, {b} ORDER BY f_1, f_0) = 1
        )
    )"""


def vocabulary_joins_sql(table: str, column_pairs: Mapping[str, Sequence[str]]) -> str:
    """Build null-safe left joins from table alias ``r`` to each cross's vocabulary, aliased as ``v_<cross>``."""
    return " ".join(
        f"LEFT JOIN {vocabulary_sql(table, (a, b))} v_{name} "
        f"ON v_{name}.a IS NOT DISTINCT FROM r.{a} AND v_{name}.b IS NOT DISTINCT FROM r.{b}"
        for name, (a, b) in column_pairs.items()
    )


CROSS_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS cross_name, coalesce(a::VARCHAR, 'nan') || '-' || coalesce(b::VARCHAR, 'nan') AS cross_key,
               code, first_day, n
        FROM {vocabulary_sql("impressions_train WHERE f_1 <> 66", pair)}"""
    for name, pair in CROSSES.items()
)


def cross_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode nine feature crosses using vocabularies fitted on the training rows; unseen pairs map to -1."""
    df = _load_cross_inputs(spark, data_dir, CROSSES)
    encoded_df = crosses.encode_crosses(
        df, df.filter(is_train()), CROSSES, DAY, ID, {"{}": "whole"}
    )
    return encoded_df.select(ID, DAY, *CROSSES)


CROSS_CODES_SQL = f"""
{per_row_sql(format_per_column("coalesce(v_{0}.code, -1) AS {0}", CROSSES))}
{vocabulary_joins_sql("train", CROSSES)}
"""


def cross_codes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four feature crosses with both a vocabulary updated daily and one frozen after the first day."""
    df = _load_cross_inputs(spark, data_dir, MAIN_CROSSES)
    output_modes = {"{}_growing": "growing", "{}_le": "frozen"}
    encoded_df = crosses.encode_crosses(
        df, df.filter(is_labelled()), MAIN_CROSSES, DAY, ID, output_modes
    )
    return encoded_df.select(
        ID,
        DAY,
        *(template.format(name) for name in MAIN_CROSSES for template in output_modes),
    )


_AS_OF_CODES_SQL = """
CASE WHEN f_1 = day_one THEN NULL WHEN v_{0}.first_day < f_1 THEN v_{0}.code ELSE -1 END AS {0}_growing,
CASE WHEN f_1 = day_one THEN NULL WHEN v_{0}.first_day = day_one THEN v_{0}.code ELSE -1 END AS {0}_le"""

CROSS_CODES_AS_OF_SQL = f"""
WITH {SPLITS_SQL}
SELECT f_0, f_1, {format_per_column(_AS_OF_CODES_SQL, MAIN_CROSSES)}
FROM (SELECT *, (SELECT min(f_1) FROM impressions_train) AS day_one FROM all_rows) r
{vocabulary_joins_sql("impressions_train", MAIN_CROSSES)}
"""


def next_day_encoding_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish lookup tables for encoding the test day without rescanning the history."""
    path = output or new_scratch_path(spark, "encodings")
    return publish_encoding_tables(load_labelled_rows(spark, data_dir), TEST_DAY, path)


NEXT_DAY_ENCODING_TABLES_SQL = f"""
WITH with_priors AS (
    SELECT *, avg(is_clicked) OVER () AS click_prior, avg(is_installed) OVER () AS install_prior FROM impressions_train
)
SELECT feature, value, count(*) AS n,
       nullif(count(*) FILTER (f_1 BETWEEN 60 AND 66), 0)
           / (SELECT count(*) FROM impressions_train WHERE f_1 BETWEEN 60 AND 66) AS share_7days,
       CASE WHEN n > 1 THEN (sum(is_clicked) + click_prior) / (n + 1) ELSE click_prior END AS click_ce,
       CASE WHEN n > 1 THEN (sum(is_installed) + install_prior) / (n + 1) ELSE install_prior END AS install_ce,
       click_prior, install_prior
FROM {unpivot_sql("with_priors", HIGH_CARDINALITY_COLUMNS, "f_1, is_clicked, is_installed, click_prior, install_prior")}
GROUP BY feature, value, click_prior, install_prior
"""


def _encode_held_out(
    spark: SparkSession, data_dir: str, statistics: Mapping[str, TargetMean | PriorMean]
) -> DataFrame:
    df = load_all_rows(spark, data_dir).select(
        ID, DAY, SPLIT, *LABELS, *HIGH_CARDINALITY_COLUMNS
    )
    encoded_df = attach(
        df.filter(~is_train()),
        fit_statistics(df.filter(is_train()), HIGH_CARDINALITY_COLUMNS, statistics),
    )
    return encoded_df.select(
        ID,
        DAY,
        *(
            template.format(name)
            for template in statistics
            for name in HIGH_CARDINALITY_COLUMNS
        ),
    )


def _load_cross_inputs(
    spark: SparkSession, data_dir: str, column_pairs: Mapping[str, Sequence[str]]
) -> DataFrame:
    return load_all_rows(spark, data_dir).select(
        ID,
        DAY,
        SPLIT,
        *dict.fromkeys(name for pair in column_pairs.values() for name in pair),
    )
