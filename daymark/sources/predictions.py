"""Prediction file I/O: TSV with a header row and the columns ``row_id``, ``is_clicked`` and ``is_installed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.layout import CLICK, INSTALL

ROW_ID = "row_id"


def write_predictions(
    scores_df: DataFrame,
    folder: str,
    id_column: str,
    click_column: str,
    install_column: str,
) -> None:
    """Write predictions at full precision to a new directory, as one TSV file with a header per partition."""
    predictions_df = scores_df.select(
        col(id_column).alias(ROW_ID),
        col(click_column).alias(CLICK),
        col(install_column).alias(INSTALL),
    )
    predictions_df.write.csv(folder, sep="\t", header=True)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{ROW_ID} bigint, {CLICK} double, {INSTALL} double"
    return spark.read.csv(
        folder, schema, sep="\t", header=True, enforceSchema=False, mode="FAILFAST"
    )
