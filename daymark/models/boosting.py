"""Gradient-boosted trees for binary (0/1) labels, with early stopping on a validation set."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from daymark.functions.losses import clip_probability
from daymark.models.binned import BinnedRows, Binning, fit_bin_edges
from daymark.models.export import as_mllib_model
from daymark.models.growing import BoostingResult, TrainingPlan
from daymark.models.growing import patience_runs_out as patience_runs_out
from daymark.models.histograms import (
    BLOCK_FOLD,
    BLOCK_WEIGHT,
    Forest,
    Target,
    resolve_mmap_filesystem,
    predict_probabilities,
)
from daymark.models.matrix import (
    FEATURES,
    INPUT_COLUMNS,
    WEIGHT,
    InputLayout,
    prepare_arrow_inputs,
)
from daymark.operators.columns import FEATURE, create_small_df, union_all
from daymark.operators.ordering import rank_report
from daymark.runtime import run_in_parallel, new_scratch_path
from daymark.sources import files

logger = logging.getLogger(__name__)

SCORE = "score"


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are the production settings: many rounds at a low learning rate.

    ``input_share`` is the fraction of features sampled for each tree. Boosting stops after ``patience``
    rounds without an improvement in validation loss, and the best round is kept.
    """

    max_leaves: int = 491
    min_leaf_rows: int = 106
    input_share: float = 0.3797
    learning_rate: float = 0.006883
    max_rounds: int = 10_000
    patience: int = 100
    max_bins: int = 255
    seed: int = 47

    def __post_init__(self) -> None:
        if (
            self.max_leaves < 2
            or min(self.max_rounds, self.patience, self.min_leaf_rows) < 1
        ):
            raise ValueError(
                f"Trees need two leaves, and rounds, patience and leaf size must be positive: {self}"
            )
        if not (0 < self.input_share <= 1 and 0 < self.learning_rate <= 1):
            raise ValueError(
                f"input_share and learning_rate must lie in (0, 1]: {self}"
            )
        if self.max_bins < 2:
            raise ValueError(f"An input needs two bins to be split: {self}")

    @property
    def max_depth(self) -> int:
        """The maximum depth that stays within ``max_leaves``, given that trees grow level-wise."""
        return self.max_leaves.bit_length() - 1


# Small trees and a high learning rate, for trying out features and checking a pipeline end to end.
QUICK = BoostingSettings(max_leaves=8, learning_rate=0.7, max_bins=64)
NAMED_SETTINGS = {"production": BoostingSettings(), "quick": QUICK}


@dataclass(frozen=True)
class BoostedModel:
    """The trees up to the best round, their feature layout, and the training and validation loss of every round.

    A newly fitted model also holds the same trees as a ``forest``, which ``score_matrix`` requires.
    """

    trees: GBTClassificationModel
    layout: InputLayout
    train_losses: Sequence[float]
    valid_losses: Sequence[float]
    forest: Forest | None = field(default=None, repr=False, compare=False)

    @property
    def best_round(self) -> int:
        return self.trees.getNumTrees

    @property
    def train_loss(self) -> float:
        return self.train_losses[self.best_round - 1]

    @property
    def valid_loss(self) -> float | None:
        return min(self.valid_losses, default=None)

    def score(self, rows: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, to rows with feature columns or a feature vector."""
        return self.chance(rows, output_col).withColumn(
            output_col, clip_probability(col(output_col))
        )

    def chance(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability like ``score``, but without clipping."""
        features_df = (
            rows if FEATURES in rows.columns else rows.select("*", self.layout.vector())
        )
        probability = vector_to_array(col("probability"))[1]
        return self.trees.transform(features_df).select(
            *rows.columns, probability.alias(output_col)
        )

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve: ``round_no``, unweighted ``train_loss`` and ``valid_loss``, and ``is_best``."""
        loss_pairs = zip_longest(self.train_losses, self.valid_losses)
        rows = [
            (round_no, *pair, round_no == self.best_round)
            for round_no, pair in enumerate(loss_pairs, 1)
        ]
        return create_small_df(
            spark,
            rows,
            "round_no int, train_loss double, valid_loss double, is_best boolean",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.write().session(spark).save(f"{folder}/trees")
        losses = {"train_losses": self.train_losses, "valid_losses": self.valid_losses}
        files.create_json(
            spark, f"{folder}/model.json", {"layout": asdict(self.layout)} | losses
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        metadata = files.read_json(spark, f"{folder}/model.json")
        trees = GBTClassificationModel.read().session(spark).load(f"{folder}/trees")
        return cls(
            trees,
            InputLayout(**metadata["layout"]),
            metadata["train_losses"],
            metadata["valid_losses"],
        )


@dataclass(frozen=True)
class FitSpec:
    """A model to train on all folds except ``held_out``, or only on earlier folds if ``past_only`` is set.

    Held-out rows are used only for early stopping; if there are none, all rounds are kept. ``inputs`` defaults
    to all features.
    """

    label: str
    settings: BoostingSettings
    inputs: Sequence[str] | None = None
    held_out: int = 1
    past_only: bool = True


class Booster:
    """Fits models on one shared binned dataset. Models are independent of each other, row order and partitioning.

    Each fit in ``specs`` computes bin edges from its own training rows. The dataset is binned on the union of
    those edges, and each fit merges the stored bins to recover its own.
    """

    def __init__(
        self,
        rows: DataFrame,
        layout: InputLayout,
        fold: Column,
        specs: Sequence[FitSpec],
        folder: str,
    ) -> None:
        weight = (
            coalesce(col(WEIGHT).cast("double"), lit(1.0))
            if WEIGHT in rows.columns
            else lit(1.0)
        )
        folds_df = rows.withColumns(
            {BLOCK_FOLD: fold.cast("int"), BLOCK_WEIGHT: weight}
        ).filter(isnotnull(BLOCK_FOLD))
        labels = list(dict.fromkeys(spec.label for spec in specs))
        self._layout = layout
        self._folds = _fold_totals(folds_df, labels)
        self._own_edges = fit_bin_edges(
            folds_df, layout, {self._binning(spec) for spec in specs}
        )
        self._edges = [
            np.unique(np.concatenate(edges)) for edges in zip(*self._own_edges.values())
        ]
        num_rows = sum(totals["rows"] for totals in self._folds.values())
        self._rows = BinnedRows.store(folds_df, num_rows, self._edges, labels, folder)

    @classmethod
    @contextmanager
    def over(
        cls,
        rows: DataFrame,
        layout: InputLayout,
        fold: Column,
        specs: Sequence[FitSpec],
    ) -> Iterator[Booster]:
        """Yield a booster for the matrix rows with a non-null ``fold``. Scratch files are deleted on normal exit."""
        folder = new_scratch_path(rows.sparkSession, "boosting")
        fs, path = resolve_mmap_filesystem(folder)
        fs.create_dir(path)
        yield cls(rows, layout, fold, specs, folder)
        fs.delete_dir(path)

    @property
    def rows_per_core(self) -> float:
        return (
            sum(self._rows.blocks.values())
            / self._rows.spark.sparkContext.defaultParallelism
        )

    def valid_losses(self, specs: Sequence[FitSpec]) -> list[float | None]:
        """Return the ``valid_loss`` of each model that ``fit`` would produce, without building the MLlib models."""
        results = self._rows.grow([self._plan(spec) for spec in specs], _log_progress)
        return [min(result.valid_losses, default=None) for result in results]

    def fit(self, specs: Sequence[FitSpec]) -> list[BoostedModel]:
        """Fit models declared at construction together, each on any subset of the features."""

        def build_model(
            spec: FitSpec, plan: TrainingPlan, result: BoostingResult
        ) -> BoostedModel:
            logger.info(
                "%s: best round %s of %s",
                spec.label,
                len(result.trees),
                len(result.train_losses),
            )
            edges = {
                feature_index: self._edges[feature_index] for feature_index in plan.bins
            }
            trees = as_mllib_model(
                self._rows.spark, result.trees, edges, spec.label, self._rows.folder
            )
            forest = Forest(
                [(tree.splits, tree.values) for tree in result.trees], edges
            )
            return BoostedModel(
                trees,
                self._layout_of(spec),
                result.train_losses,
                result.valid_losses,
                forest,
            )

        plans = [self._plan(spec) for spec in specs]
        model_args = zip(specs, plans, self._rows.grow(plans, _log_progress))
        return run_in_parallel(
            self._rows.spark, (partial(build_model, *args) for args in model_args)
        )

    def _layout_of(self, spec: FitSpec) -> InputLayout:
        return (
            self._layout
            if spec.inputs is None
            else self._layout.restricted_to(spec.inputs)
        )

    def _binning(self, spec: FitSpec) -> Binning:
        folds = [
            fold
            for fold in self._folds
            if (fold < spec.held_out if spec.past_only else fold != spec.held_out)
        ]
        if not any(self._folds[fold]["weight"] for fold in folds):
            raise ValueError(f"No rows to learn {spec.label} from")
        return Binning(
            tuple(folds),
            sum(self._folds[fold]["rows"] for fold in folds),
            spec.settings.max_bins,
        )

    def _plan(self, spec: FitSpec) -> TrainingPlan:
        binning = self._binning(spec)
        layout = self._layout_of(spec)
        index_of = self._layout.names.index
        train_totals = [self._folds[fold] for fold in binning.folds]
        total_weight, positive_weight = (
            sum(totals[name] for totals in train_totals)
            for name in ("weight", f"weight_of_{spec.label}")
        )
        max_weight = max(totals["top_weight"] for totals in train_totals)
        # Round so that the result does not depend on floating-point summation order.
        base_margin = round(
            math.log(
                (positive_weight + max_weight / 2)
                / (total_weight - positive_weight + max_weight / 2)
            ),
            6,
        )
        num_held_out = (
            self._folds[spec.held_out]["rows"] if spec.held_out in self._folds else 0
        )
        if not num_held_out:
            max_rounds = spec.settings.max_rounds
            logger.warning(
                "No held-out rows for %s: boosting runs to its limit of %s",
                spec.label,
                max_rounds,
            )
        bins = {}
        for feature_index in map(index_of, layout.names):
            stored_edges = self._edges[feature_index]
            bins[feature_index] = np.r_[
                0,
                stored_edges.searchsorted(self._own_edges[binning][feature_index]) + 1,
                len(stored_edges) + 1,
            ]
        target = Target(
            spec.label, spec.held_out, spec.past_only, max_weight, base_margin
        )
        settings = {
            name: getattr(spec.settings, name)
            for name in TrainingPlan._fields
            if hasattr(spec.settings, name)
        }
        return TrainingPlan(
            target,
            binning.size,
            num_held_out,
            bins,
            set(map(index_of, layout.categories)),
            **settings,
        )


def fit_models(
    rows: DataFrame, layout: InputLayout, fold: Column, specs: Sequence[FitSpec]
) -> list[BoostedModel]:
    """Fit one model per spec, sharing the passes over the data."""
    with Booster.over(rows, layout, fold, specs) as booster:
        return booster.fit(specs)


def fit_boosted(
    train_df: DataFrame,
    valid_df: DataFrame,
    layout: InputLayout,
    label: str,
    settings: BoostingSettings,
) -> BoostedModel:
    """Fit a model on ``train_df``, weighted by its ``weight`` column if present.

    Both DataFrames must be feature matrix rows, including the key. ``valid_df`` is used only for early
    stopping; if it is empty, all rounds are kept.
    """
    fold_dfs = (
        df.withColumn(BLOCK_FOLD, lit(fold))
        for fold, df in enumerate((train_df, valid_df.drop(WEIGHT)))
    )
    return fit_models(
        union_all(fold_dfs), layout, col(BLOCK_FOLD), [FitSpec(label, settings)]
    )[0]


def score_matrix(rows: DataFrame, models: Mapping[str, BoostedModel]) -> DataFrame:
    """Replace a matrix's feature columns with one ``score`` column per model, named by its key in ``models``.

    The models must be newly fitted on this matrix. Scoring is vectorized: each split is applied to whole
    columns instead of traversing every tree for every row.
    """
    forests = {name: model.forest for name, model in models.items()}
    passthrough_df = rows.drop(*INPUT_COLUMNS)
    if not all(forests.values()):
        raise ValueError(
            "A loaded model belongs to no matrix; use its own score method"
        )
    input_df, unpack = prepare_arrow_inputs(rows, passthrough_df.columns)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for get_feature, passthrough in unpack(batches):
            probabilities = (
                predict_probabilities(forest, get_feature, len(passthrough))
                for forest in forests.values()
            )
            yield pa.record_batch(
                [*passthrough.columns, *probabilities],
                [*passthrough.column_names, *forests],
            )

    schema = StructType(
        [*passthrough_df.schema, *(StructField(name, DoubleType()) for name in models)]
    )
    return input_df.mapInArrow(score_batches, schema).withColumns(
        {name: clip_probability(col(name)) for name in models}
    )


def split_counts(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Return a saved model's ``top`` features by split count, with columns ``feature``, ``n_splits`` and ``rank``."""
    feature_names = lit(
        files.read_json(spark, f"{folder}/model.json")["layout"]["names"]
    )
    feature_index = col("nodeData.split.featureIndex")
    splits = spark.read.parquet(f"{folder}/trees/data").filter(feature_index >= 0)
    counts = splits.groupBy(feature_names[feature_index].alias(FEATURE)).agg(
        count("*").alias("n_splits")
    )
    return rank_report(counts, [desc("n_splits"), asc(FEATURE)], top)


def estimate_stopping_round(losses: Sequence[float], patience: int) -> int:
    """Estimate the round at which an ongoing fit will stop early, erring on the high side.

    Validation loss is approximately quadratic in the logarithm of the round number. The vertex of the fitted
    parabola estimates the best round, provided it lies within the extrapolation limit.
    """
    num_rounds = len(losses)
    max_log_ratio = math.log(8)
    tail_indices = np.arange(num_rounds // 4, num_rounds)
    curvature, slope, _ = (
        np.polyfit(
            np.log((tail_indices + 1) / num_rounds), np.take(losses, tail_indices), 2
        )
        if num_rounds > 3
        else (0, -1, 0)
    )
    log_ratio = (
        0
        if slope >= 0
        else (
            min(-slope / (2 * curvature), max_log_ratio)
            if curvature > 0
            else max_log_ratio
        )
    )
    return math.ceil(1.5 * num_rounds * math.exp(log_ratio)) + patience


def _log_progress(plan: TrainingPlan, losses: Sequence[float]) -> None:
    if len(losses) % 100 == 0:
        estimated_rounds = min(
            estimate_stopping_round(losses, plan.patience), plan.max_rounds
        )
        logger.info(
            "%s: held-out loss %.6f in round %s of perhaps %s",
            plan.target.label,
            losses[-1],
            len(losses),
            estimated_rounds,
        )


def _fold_totals(rows: DataFrame, labels: Sequence[str]) -> dict[int, dict[str, float]]:
    """Return each fold's row count, total and maximum weight, and positive-class weight per label."""
    weight = col(BLOCK_WEIGHT)
    is_valid = (weight >= 0) & (weight < math.inf)
    for label in labels:
        is_valid &= col(label).isin(0, 1)
    totals_df = rows.groupBy(BLOCK_FOLD).agg(
        count("*").alias("rows"),
        count_if(is_valid).alias("sound"),
        F.sum(weight).alias("weight"),
        F.max(weight).alias("top_weight"),
        *(F.sum(weight * col(label)).alias(f"weight_of_{label}") for label in labels),
    )
    totals = {row[BLOCK_FOLD]: row.asDict() for row in sorted(totals_df.collect())}
    if any(row["sound"] < row["rows"] for row in totals.values()):
        raise ValueError(
            f"{', '.join(labels)} must be 0 or 1, and weights finite and not negative"
        )
    return totals
