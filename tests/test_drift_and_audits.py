import pytest
from pyspark.sql.functions import col, isnull

from daymark.layout import CATEGORICAL_COLUMNS, INGESTED_SCHEMA, LABELS
from daymark.operators.audits import find_redundant_columns
from daymark.plans.quality import write_downcast_tables, validate_tables
from daymark.queries import audits
from daymark.queries.inputs import load_labelled_rows
from daymark.sources.impressions import SchemaError, read_labelled
from daymark.sources.tables import Table
from tests import made_up
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def drifting(spark):
    """Return drifted data with an optimal AUC of 0.875 for ``shifted``, 0.9 for ``narrowed``, 0.75 for ``gappy``."""
    return (
        spark.range(20_000)
        .selectExpr("id", "id % 10 = 0 AS new", "rand(1) AS u")
        .selectExpr(
            "id",
            "new",
            "u AS steady",
            "1 AS constant",
            "int(NULL) AS empty",
            "u + IF(new, 0.5, 0) AS shifted",
            "IF(new, 0.4 + u / 5, u) AS narrowed",
            "IF(new AND u < 0.5, NULL, id % 7) AS gappy",
        )
    )


def test_drift_screen_ranks_day_first_and_injected_drift_second(spark, tmp_path):
    made_up.write_parquet(
        tmp_path / "impressions_train.parquet", made_up.make_impressions(4000)
    )
    rows = sorted(
        audits.drift_screen(spark, str(tmp_path)).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(range(1, 80))
    assert [row.feature for row in rows[:2]] == ["f_1", "f_59"]
    assert {row.feature: row.adv_score for row in rows}["f_7"] == 0.5


def test_column_with_one_mismatched_row_is_not_a_duplicate(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "id % 3 AS a",
        "nullif(2 - id % 3, 0) AS recoded",
        "IF(id = 4, 0, id % 3) AS nearly",
        "int(NULL) AS empty",
    )
    expected = [
        ("a", 3, "keep", None),
        ("recoded", 3, "duplicate", "a"),
        ("nearly", 3, "keep", None),
        ("empty", 1, "constant", None),
    ]
    assert_same_rows(
        find_redundant_columns(df, df.columns[1:], "id").collect(), expected
    )


def test_downcast_tables_round_trip(spark, odd_dir, tmp_path):
    df = load_labelled_rows(spark, odd_dir)
    write_downcast_tables({"train": df}, str(tmp_path))
    dtypes = dict(Table(spark, f"{tmp_path}/train").read().dtypes)
    actual = [dtypes[name] for name in ("f_0", "f_11", "f_12", "f_42", "f_58")]
    assert actual == ["bigint", "tinyint", "smallint", "float", "double"]
    exact_cols = [
        "f_0",
        "f_1",
        *CATEGORICAL_COLUMNS,
        *LABELS,
        "file_name",
        isnull("f_43"),
    ]
    assert_same_rows(
        read_labelled(spark, f"{tmp_path}/train").select(exact_cols).collect(),
        df.select(exact_cols).collect(),
    )


def test_validation_rejects_schema_mismatch(spark, odd_dir):
    df = (
        load_labelled_rows(spark, odd_dir)
        .drop("f_5")
        .withColumn("f_2", col("f_2").cast("int"))
    )
    with pytest.raises(
        SchemaError, match="f_2 is int, expected bigint; f_5 is missing"
    ):
        validate_tables({"train": (df, INGESTED_SCHEMA)})
