"""Assemble named feature columns into vectors for model training."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, desc, expr, lit

from daymark.functions.keys import quoted
from daymark.models.histograms import BLOCK_ROWS, BatchUnpacker, unpack_arrays
from daymark.models.input_files import (
    INPUT_FILE,
    INPUT_ROW,
    group_by_input_file,
    input_name,
    write_inputs,
)
from daymark.runtime import configure_codegen_limit

FEATURES = "features"
FEATURE_ARRAY = "_feature_array"
WEIGHT = "weight"
# Matrix columns that hold the features or their storage location.
INPUT_COLUMNS = (FEATURES, FEATURE_ARRAY, INPUT_FILE, INPUT_ROW)

MAX_CATEGORIES = 4096
MIN_TASK_ROWS = 16_000

_MAX_FINITE_VALUE = "1e300D"
_TASKS_PER_CORE = 3


def build_input_array(
    names: Sequence[str], categorical: Sequence[str] = (), fill_value: float = -1.0
) -> Column:
    """Build a model-agnostic ``features`` array whose metadata lists the feature names and which are categorical."""
    metadata = {
        "inputs": list(names),
        "categorical": [name for name in names if name in categorical],
    }
    values = (
        expr(f"coalesce(double({quoted(name)}), {fill_value!r}D)") for name in names
    )
    return F.array(*values).alias(FEATURES, metadata=metadata)


@dataclass(frozen=True)
class InputLayout:
    """A model's feature order and the known values of each categorical feature."""

    names: Sequence[str]
    categories: Mapping[str, Sequence[object]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        categorical: Sequence[str],
        min_train_rows: int,
    ) -> InputLayout:
        """Index each categorical feature with one category per distinct value, one for null and one for unseen values.

        ``min_train_rows`` is the row count of the smallest fit. Raises ``ValueError`` if a feature needs more
        categories than that or than ``MAX_CATEGORIES``; values are never merged into a shared category.
        """
        categories = {}
        max_values = max(min(MAX_CATEGORIES, min_train_rows) - 2, 0)
        for name in (name for name in names if name in categorical):
            counts_df = df.dropna(subset=[name]).groupBy(name).count()
            values = [
                value
                for value, _ in counts_df.orderBy(desc("count"), name).take(
                    max_values + 1
                )
            ]
            if len(values) > max_values:
                raise ValueError(
                    f"{name} has over {max_values} values, too many for a categorical input; encode it instead"
                )
            if values:
                categories[name] = values
        return cls(list(names), categories)

    def restricted_to(self, names: Sequence[str]) -> InputLayout:
        """Return the layout for a subset of the features."""
        return InputLayout(
            list(names),
            {name: values for name, values in self.categories.items() if name in names},
        )

    def array(self) -> Column:
        """Return the values of the ``features`` vector as an array column."""
        values = (
            (
                _category_index(name, categories)
                if (categories := self.categories.get(name))
                else _to_finite(name)
            )
            for name in self.names
        )
        return F.array(*values)

    def vector(self, feature_array: Column | None = None) -> Column:
        """Build the ``features`` vector with the MLlib metadata that identifies categorical features.

        Uses ``feature_array`` if given, otherwise the named feature columns.
        """
        attributes = {"numeric": [], "nominal": []}
        for idx, name in enumerate(self.names):
            if categories := self.categories.get(name):
                attributes["nominal"].append(
                    {"idx": idx, "name": name, "num_vals": len(categories) + 2}
                )
            else:
                attributes["numeric"].append({"idx": idx, "name": name})
        ml_attr = {
            "attrs": {
                attr_type: attrs for attr_type, attrs in attributes.items() if attrs
            },
            "num_attrs": len(self.names),
        }
        values = self.array() if feature_array is None else feature_array
        return array_to_vector(values).alias(FEATURES, metadata={"ml_attr": ml_attr})


@dataclass(frozen=True)
class TrainingMatrix:
    """Materialised rows with a ``features`` vector, reusable across fits.

    The other ``INPUT_COLUMNS`` give much cheaper access to the same values, through ``prepare_arrow_inputs``.
    """

    rows: DataFrame
    layout: InputLayout

    @classmethod
    def build(
        cls,
        df: DataFrame,
        layout: InputLayout,
        key_cols: Sequence[str],
        extra_cols: Sequence[str],
        num_rows: int,
    ) -> TrainingMatrix:
        """Write about ``num_rows`` rows, uniquely keyed by ``key_cols``, to files small enough to balance across tasks.

        Features are stored as columns, which compress far better than vectors, and are assembled on read.
        """
        configure_codegen_limit(df.sparkSession)
        passthrough_cols = list(dict.fromkeys([*key_cols, *extra_cols]))
        num_features = len(layout.names)
        rows_per_core = math.ceil(
            num_rows / df.sparkSession.sparkContext.defaultParallelism
        )
        array_df = df.select(
            layout.array().alias(FEATURE_ARRAY), *map(quoted, passthrough_cols)
        )
        stored_df = write_inputs(
            array_df, num_features, min(max(rows_per_core, MIN_TASK_ROWS), BLOCK_ROWS)
        )
        feature_array = F.array(*map(input_name, range(num_features)))
        input_cols = (
            layout.vector(feature_array),
            feature_array.alias(FEATURE_ARRAY),
            INPUT_FILE,
            INPUT_ROW,
        )
        return cls(stored_df.select(*passthrough_cols, *input_cols), layout)

    @classmethod
    def of_stored(
        cls, stored_df: DataFrame, layout: InputLayout, passthrough_cols: Sequence[str]
    ) -> TrainingMatrix:
        """Create a matrix from a table that already stores the features as columns, without copying it."""
        configure_codegen_limit(stored_df.sparkSession)
        return cls(
            stored_df.select(
                *passthrough_cols, layout.vector(), layout.array().alias(FEATURE_ARRAY)
            ),
            layout,
        )


def get_feature_array(df: DataFrame) -> Column:
    """Return the ``FEATURE_ARRAY`` column if present, otherwise convert the ``features`` vector to an array."""
    return (
        col(FEATURE_ARRAY)
        if FEATURE_ARRAY in df.columns
        else vector_to_array(col(FEATURES))
    )


def prepare_arrow_inputs(
    df: DataFrame, passthrough_cols: Sequence[Column | str], num_rows: int | None = None
) -> tuple[DataFrame, BatchUnpacker]:
    """Return a matrix's ``mapInArrow`` input and an unpacker that splits it into features and ``passthrough_cols``.

    If given, ``num_rows`` caps the partition count so small datasets use fewer tasks.
    """
    max_partitions = math.ceil(num_rows / MIN_TASK_ROWS) if num_rows else None
    if {INPUT_FILE, INPUT_ROW} <= set(df.columns):
        num_partitions = (
            _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        return group_by_input_file(
            df, passthrough_cols, min(num_partitions, max_partitions or num_partitions)
        )
    array_df = df.select(get_feature_array(df).alias(FEATURES), *passthrough_cols)
    return (
        array_df.coalesce(max_partitions) if max_partitions else array_df
    ), unpack_arrays


def _category_index(name: str, categories: Sequence[object]) -> Column:
    return coalesce(
        array_position(lit(list(categories)), col(name)), lit(len(categories) + 1)
    ).cast("double")


def _to_finite(name: str) -> Column:
    """Clamp a column to a finite range, since MLlib rejects missing and infinite values.

    Nulls map to the lower bound, so trees can split them from real values.
    """
    return expr(
        f"least(greatest(double({quoted(name)}), -{_MAX_FINITE_VALUE}), {_MAX_FINITE_VALUE})"
    )
