"""Split finding and leaf value computation from aggregated histograms, without access to row-level data.

Each fit is a generator that yields histogram requests and receives the aggregated results, so multiple fits can share
each pass over the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Collection, Generator, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from daymark.models.histograms import (
    CURVATURE_UNITS,
    LOSS_UNITS,
    SLOPE_UNITS,
    HistogramResult,
    HistogramRequest,
    Split,
    Target,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cap the Newton step, which overshoots when a leaf's predictions are wrong and close to 0 or 1.
_MAX_DELTA_STEP = 5.0
# Minimum depth and remaining levels for task-local subtree training. Shallower levels have too few leaves to
# distribute across tasks, and fewer remaining levels do not justify the cost of loading the rows.
_HANDOVER_DEPTH, _HANDOVER_LEVELS = 4, 2


class TrainingPlan(NamedTuple):
    """Configuration for a single fit.

    ``bins`` maps each feature index to the stored bin indices at which the fit's bins start, followed by the number of
    stored bins. Once no splittable leaf of a deep tree has more than ``handover_rows`` rows, each remaining subtree is
    trained within a single task.
    """

    target: Target
    train_rows: int
    held_out_rows: int
    bins: Mapping[int, np.ndarray]
    categorical: Collection[int]
    max_depth: int
    min_leaf_rows: int
    input_share: float
    learning_rate: float
    max_rounds: int
    patience: int
    seed: int
    handover_rows: int = 0


class Tree(NamedTuple):
    """A tree's splits and gains in creation order, with each leaf's value (in log odds) and row count."""

    splits: Sequence[Split]
    gains: Sequence[float]
    values: np.ndarray
    rows: np.ndarray


class SubtreeRequest(NamedTuple):
    """A request to grow a subtree under each requested leaf using ``plan``. ``rows`` holds the per-leaf row counts."""

    plan: TrainingPlan
    request: HistogramRequest
    rows: Sequence[int]


class BoostingResult(NamedTuple):
    """The trees up to the best round, and the loss history of all completed rounds."""

    trees: Sequence[Tree]
    train_losses: Sequence[float]
    valid_losses: Sequence[float]


WorkRequest = HistogramRequest | SubtreeRequest
# The result of a SubtreeRequest maps each leaf to its subtree.
WorkResult = HistogramResult | Mapping[int, Tree]


def patience_runs_out(losses: Sequence[float], patience: int) -> int | None:
    """Return the early stopping round: the first that is ``patience`` rounds past the best so far, or None."""
    best_idx = 0
    for round_idx, loss in enumerate(losses):
        if loss < losses[best_idx]:
            best_idx = round_idx
        if round_idx - best_idx == patience:
            return round_idx + 1
    return None


def grow_together(
    plans: Mapping[str, TrainingPlan],
    count: Callable[[Mapping[str, WorkRequest]], Iterable[tuple[str, WorkResult]]],
    watch: Callable[[TrainingPlan, Sequence[float]], None] | None = None,
) -> list[BoostingResult]:
    """Run all fits to completion. Each call to ``count`` processes the next tree level of every active fit.

    The ``watch`` callback receives a fit's validation losses between boosting rounds.
    """
    fits = {name: _boost(plan, watch) for name, plan in plans.items()}
    results = {}
    requests = {name: next(fit) for name, fit in fits.items()}
    while requests:
        for name, response in count(dict(requests)):
            try:
                requests[name] = fits[name].send(response)
            except StopIteration as stop:
                results[name] = stop.value
                del requests[name]
    return [results[name] for name in plans]


def grow_subtree(
    plan: TrainingPlan,
    request: HistogramRequest,
    count: Callable[[HistogramRequest], np.ndarray],
) -> Tree:
    """Grow a single tree on the requested features, using ``count`` to compute its histograms."""
    root_request = request._replace(splits=(), leaves=(0,))
    grower = _grow_tree(
        plan._replace(handover_rows=0), root_request, count(root_request)
    )
    response = None
    try:
        while True:
            response = count(grower.send(response)), 0, 0
    except StopIteration as stop:
        return stop.value


def _boost(
    plan: TrainingPlan, watch: Callable[[TrainingPlan, Sequence[float]], None] | None
) -> Generator[WorkRequest, WorkResult, BoostingResult]:
    rng = np.random.default_rng(plan.seed % 2**64)
    num_sampled = math.ceil(plan.input_share * len(plan.bins))
    trees, train_losses, valid_losses = [], [], []
    while True:
        features = sorted(
            rng.choice(list(plan.bins), num_sampled, replace=False).tolist()
        )
        bin_counts = [int(plan.bins[feature][-1]) for feature in features]
        bin_starts = [
            plan.bins[feature][:-1] + offset
            for feature, offset in zip(features, np.cumsum([0, *bin_counts]))
        ]
        request = HistogramRequest(
            plan.target,
            len(trees),
            features,
            bin_counts,
            np.concatenate(bin_starts).astype(np.int32),
        )
        last_tree = (trees[-1].splits, trees[-1].values) if trees else None
        root_hist, train_loss, valid_loss = yield request._replace(last_tree=last_tree)
        if trees:
            train_losses.append(train_loss / LOSS_UNITS / plan.train_rows)
        if trees and plan.held_out_rows:
            valid_losses.append(valid_loss / LOSS_UNITS / plan.held_out_rows)
        if len(trees) == plan.max_rounds or patience_runs_out(
            valid_losses, plan.patience
        ):
            best_round = (
                valid_losses.index(min(valid_losses)) + 1
                if valid_losses
                else len(trees)
            )
            first_tree = trees[0]._replace(
                values=trees[0].values + plan.target.first_margin
            )
            return BoostingResult(
                [first_tree, *trees[1:best_round]], train_losses, valid_losses
            )
        if watch and valid_losses:
            watch(plan, valid_losses)
        trees.append((yield from _grow_tree(plan, request, root_hist)))


def _grow_tree(
    plan: TrainingPlan, request: HistogramRequest, level_hists: np.ndarray
) -> Generator[WorkRequest, WorkResult, Tree]:
    """Grow a tree level-wise, building the smaller child's histogram and deriving its sibling's by subtraction."""
    bin_counts = [len(plan.bins[feature]) - 1 for feature in request.places]
    splits = []
    gains = []
    leaves = [0]
    totals = [level_hists[:, 0, : bin_counts[0]].sum(axis=1)]
    subtrees = {}
    for depth in range(1, plan.max_depth + 1):
        parents, smaller_leaves, larger_leaves = [], [], []
        for leaf_pos, feature, cut, gain, left_sums in _best_splits(
            plan, request.places, bin_counts, level_hists
        ):
            leaf = leaves[leaf_pos]
            splits.append(Split(leaf, feature, cut))
            gains.append(gain)
            totals.append(totals[leaf] - left_sums)
            totals[leaf] = left_sums
            smaller_leaf, larger_leaf = sorted(
                (leaf, len(splits)), key=lambda child: totals[child][2]
            )
            if totals[larger_leaf][2] >= 2 * plan.min_leaf_rows:
                parents.append(leaf_pos)
                smaller_leaves.append(smaller_leaf)
                larger_leaves.append(larger_leaf)
        if not parents or depth == plan.max_depth:
            break
        row_counts = [int(totals[leaf][2]) for leaf in smaller_leaves + larger_leaves]
        remaining_depth = plan.max_depth - depth
        if (
            depth >= _HANDOVER_DEPTH
            and remaining_depth >= _HANDOVER_LEVELS
            and max(row_counts) <= plan.handover_rows
        ):
            leaf_request = request._replace(
                splits=list(splits), leaves=smaller_leaves + larger_leaves
            )
            subtrees = yield SubtreeRequest(
                plan._replace(max_depth=remaining_depth), leaf_request, row_counts
            )
            break
        smaller_hists, _, _ = yield request._replace(
            splits=list(splits), leaves=smaller_leaves
        )
        level_hists = np.concatenate(
            [smaller_hists, level_hists[:, parents] - smaller_hists], axis=1
        )
        leaves = smaller_leaves + larger_leaves
    sums = np.transpose(totals)
    values = plan.learning_rate * np.clip(
        _newton_step(sums), -_MAX_DELTA_STEP, _MAX_DELTA_STEP
    )
    return _attach_subtrees(Tree(splits, gains, values, sums[2]), subtrees)


def _attach_subtrees(tree: Tree, subtrees: Mapping[int, Tree]) -> Tree:
    """Return the tree with the given leaves replaced by their subtrees."""
    splits, gains, values, row_counts = map(list, tree)
    for leaf, subtree in sorted(subtrees.items()):
        leaf_ids = [leaf, *range(len(values), len(values) + len(subtree.splits))]
        splits += [
            split._replace(leaf=leaf_ids[split.leaf]) for split in subtree.splits
        ]
        gains += subtree.gains
        for tree_stats, subtree_stats in (
            (values, subtree.values),
            (row_counts, subtree.rows),
        ):
            tree_stats[leaf] = subtree_stats[0]
            tree_stats.extend(subtree_stats[1:])
    return Tree(splits, gains, np.array(values), np.array(row_counts))


def _best_splits(
    plan: TrainingPlan,
    features: Sequence[int],
    bin_counts: Sequence[int],
    level_hists: np.ndarray,
) -> Iterable[tuple[int, int, int | np.ndarray, float, np.ndarray]]:
    """Yield (leaf position, feature index, cut, gain, left child sums) for each leaf with a positive-gain split."""
    bin_to_feature = np.repeat(np.arange(len(features)), bin_counts)
    offsets = np.cumsum([0, *bin_counts])
    categorical_slices = [
        slice(*offsets[i : i + 2])
        for i, feature in enumerate(features)
        if feature in plan.categorical
    ]
    for leaf_pos in range(level_hists.shape[1]):
        hist = level_hists[:, leaf_pos]
        order = np.arange(len(bin_to_feature))
        total = hist[:, : bin_counts[0]].sum(axis=1, keepdims=True)
        if total[2, 0] < 2 * plan.min_leaf_rows:
            continue
        # The best categorical split is a threshold on the categories sorted by their Newton step.
        for bin_slice in categorical_slices:
            order[bin_slice] = bin_slice.start + np.argsort(
                _newton_step(hist[:, bin_slice]), kind="stable"
            )
        nonempty_bins = np.flatnonzero(hist[2].take(order) > 0)
        # Each feature's bins sum to the leaf total, so subtract it once per preceding feature.
        left = (
            hist.take(order[nonempty_bins], axis=1).cumsum(axis=1)
            - total * bin_to_feature[nonempty_bins]
        )
        right = total - left
        gains = (_leaf_gain(left) + _leaf_gain(right) - _leaf_gain(total)) * (
            np.minimum(left[2], right[2]) >= plan.min_leaf_rows
        )
        if gains[best_idx := gains.argmax()] <= 0:
            continue
        split_bin = nonempty_bins[best_idx]
        feature, (start, end) = (
            features[bin_to_feature[split_bin]],
            offsets[bin_to_feature[split_bin] : bin_to_feature[split_bin] + 2],
        )
        if feature in plan.categorical:
            cut = np.isin(np.arange(start, end), order[split_bin + 1 : end])
        else:
            cut = int(plan.bins[feature][split_bin - start + 1]) - 1
        yield leaf_pos, feature, cut, float(gains[best_idx]), left[:, best_idx].copy()


def _newton_step(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for log loss with an L2 penalty of 1."""
    return sums[0] / (sums[1] + CURVATURE_UNITS) * (CURVATURE_UNITS / SLOPE_UNITS)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the estimated loss reduction from the Newton step."""
    return sums[0] * _newton_step(sums) * (0.5 / SLOPE_UNITS)
