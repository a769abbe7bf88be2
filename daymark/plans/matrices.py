"""Build the training matrix for a holdout or cross-validation run from a recipe's features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    DAY,
    ID,
    INSTALL,
    LABELS,
    SPLIT,
    TRAIN,
    VALID,
)
from daymark.models.boosting import BoostedModel, BoostingSettings, FitSpec, fit_models
from daymark.models.matrix import WEIGHT, InputLayout, TrainingMatrix
from daymark.operators.folds import (
    FOLD,
    assign_day_folds,
    is_labelled,
    is_train,
    assign_stratified_folds,
    assign_time_folds,
)
from daymark.operators.lookup import join_side_tables
from daymark.plans.features import FOLD_SEED, FeatureBuilder
from daymark.plans.recipes import Recipe
from daymark.runtime import materialize

TIME_FOLDS = "time_folds"
FOLD_MODES: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "day_folds": lambda df, n_folds: assign_day_folds(df, DAY, {FOLD: n_folds}),
    "stratified_folds": lambda df, n_folds: assign_stratified_folds(
        df, INSTALL, ID, n_folds, FOLD_SEED
    ),
    TIME_FOLDS: lambda df, n_folds: assign_time_folds(df, DAY, ID, n_folds),
}


@dataclass(frozen=True)
class TrainingRows:
    """A recipe's ``features``, paired with a ``raw`` table of the same rows that is cheap to scan.

    Row counts, folds and category values come from the raw table, so the features are computed only once, when the
    matrix is built. ``key`` uniquely identifies a row. If ``stored``, the features are used directly as the holdout
    matrix.
    """

    features: DataFrame
    raw: DataFrame
    recipe: Recipe
    key: Sequence[str] = (ID,)
    stored: bool = False

    @classmethod
    def built_by(cls, builder: FeatureBuilder) -> TrainingRows:
        return cls(builder.build(), builder.rows, builder.recipe, builder.row_key)

    @classmethod
    def stored_in(
        cls, features_df: DataFrame, recipe: Recipe, key: Sequence[str] = (ID,)
    ) -> TrainingRows:
        return cls(features_df, features_df, recipe, key, stored=True)

    def holdout_matrix(self) -> TrainingMatrix:
        """Build the matrix for training on the train split with early stopping on the validation split."""
        split_sizes = dict(self.raw.groupBy(SPLIT).count().collect())
        if TRAIN not in split_sizes:
            raise ValueError(
                f"A holdout fit needs labelled rows off day {self.recipe.valid_day}; found {split_sizes}"
            )
        layout = self._layout(is_train(), split_sizes[TRAIN])
        return self._matrix(self.features, layout, sum(split_sizes.values()))

    def fold_matrix(self, mode: str, n_folds: int) -> tuple[TrainingMatrix, list[int]]:
        """Return the matrix with each labelled row's ``fold``, and the ids of the non-empty validation folds."""
        labelled_df = self.raw.filter(is_labelled()).select(
            *dict.fromkeys([*self.key, DAY, INSTALL])
        )
        folds_df = materialize(
            FOLD_MODES[mode](labelled_df, n_folds).select(*self.key, FOLD)
        )
        fold_sizes = dict(folds_df.groupBy(FOLD).count().collect())
        if len(fold_sizes) < 2:
            raise ValueError(f"Too few labelled rows or days for {mode}")
        min_train_rows = (
            fold_sizes[min(fold_sizes)]
            if mode == TIME_FOLDS
            else sum(fold_sizes.values()) - max(fold_sizes.values())
        )
        layout = self._layout(is_labelled(), min_train_rows)
        matrix = self._matrix(
            join_side_tables(self.features, [folds_df], self.key),
            layout,
            sum(fold_sizes.values()),
        )
        return matrix, sorted(fold for fold in fold_sizes if fold >= 0)

    def _layout(self, fit_filter: Column, min_train_rows: int) -> InputLayout:
        source_df = (
            self.raw
            if set(self.recipe.categorical) <= set(CATEGORICAL_COLUMNS)
            else self.features
        )
        return InputLayout.fit(
            source_df.filter(fit_filter),
            self.recipe.inputs,
            self.recipe.categorical,
            min_train_rows,
        )

    def _matrix(
        self, df: DataFrame, layout: InputLayout, n_rows: int
    ) -> TrainingMatrix:
        passthrough_columns = [
            name for name in (DAY, SPLIT, *LABELS, FOLD, WEIGHT) if name in df.columns
        ]
        if self.stored and df is self.features:
            return TrainingMatrix.of_stored(
                df, layout, list(dict.fromkeys([*self.key, *passthrough_columns]))
            )
        return TrainingMatrix.build(df, layout, self.key, passthrough_columns, n_rows)


def holdout_fold() -> Column:
    """Map splits to folds: 0 for train, 1 for validation (held out by default in ``FitSpec``), otherwise null."""
    return when(is_train(), 0).when(col(SPLIT) == VALID, 1)


def fit_holdouts(
    matrix: TrainingMatrix, fit_specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Fit models on the train split with early stopping on the validation split, sharing passes over the data."""
    return fit_models(matrix.rows, matrix.layout, holdout_fold(), fit_specs)


def fit_holdout(
    matrix: TrainingMatrix, settings: BoostingSettings, label: str = INSTALL
) -> BoostedModel:
    return fit_holdouts(matrix, [FitSpec(label, settings)])[0]
