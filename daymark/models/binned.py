"""Training data binned once and shared across fits, and the Spark jobs that aggregate its histograms."""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned

from daymark.functions.keys import hash_columns
from daymark.models.growing import (
    WorkResult,
    BoostingResult,
    SubtreeRequest,
    TrainingPlan,
    WorkRequest,
    Tree,
    grow_subtree,
    grow_together,
)
from daymark.models.histograms import (
    BLOCK_FOLD,
    BLOCK_WEIGHT,
    HistogramResult,
    BlockSlice,
    HistogramRequest,
    add_counts,
    count_blocks,
    iter_leaf_histogram_builders,
    configure_worker,
    summed_by_fit,
    write_blocks,
)
from daymark.models.matrix import (
    FEATURES,
    INPUT_COLUMNS,
    MIN_TASK_ROWS,
    InputLayout,
    prepare_arrow_inputs,
)
from daymark.runtime import run_in_parallel

# Task histograms up to this total size are summed on the driver; larger ones are reduced with a shuffle.
_COLLECTED_BYTES = 64 << 20
# A task that sends fewer bytes stalls for 40 ms on TCP delayed ACK.
_FLUSH_BYTES = 1 << 16
# Maximum number of rows a task may load for one leaf, at about 150 bytes per row.
_HANDOVER_ROWS = 1 << 20
# With fewer fits, a second job per tree level is not worth the overhead.
_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class Binning:
    """Quantile binning with at most ``max_bins`` bins per feature, fitted on the ``size`` rows in ``folds``."""

    folds: tuple[int, ...]
    size: int
    max_bins: int

    @property
    def share(self) -> float:
        """The fraction of rows sampled to compute bin edges, matching MLlib's sample size for split thresholds."""
        return max(self.max_bins**2, 10_000) / self.size


def fit_bin_edges(
    rows: DataFrame, layout: InputLayout, binnings: Collection[Binning]
) -> dict[Binning, list]:
    """Compute per-feature bin edges for each binning. Rows are sampled by key hash, so binnings are independent."""
    fractions = {
        fold: binning.share
        for binning in sorted(binnings, key=lambda b: b.share)
        for fold in binning.folds
    }
    fraction = create_map(*(lit(item) for pair in fractions.items() for item in pair))[
        col(BLOCK_FOLD)
    ]
    uniform_hash = (
        shiftrightunsigned(
            hash_columns(rows.drop(*INPUT_COLUMNS, BLOCK_FOLD).columns), 11
        )
        / 2**53
    )
    num_features = len(layout.names)
    num_rows = max(binning.size for binning in binnings)
    input_df, unpack = prepare_arrow_inputs(
        rows.filter(uniform_hash < fraction),
        [BLOCK_FOLD, uniform_hash.alias("draw")],
        num_rows,
    )

    def append_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for get_feature, passthrough in unpack(batches):
            values = np.stack(
                [get_feature(feature_index) for feature_index in range(num_features)],
                axis=1,
            ).ravel()
            yield passthrough.append_column(
                FEATURES,
                pa.ListArray.from_arrays(
                    range(0, len(values) + 1, num_features), values
                ),
            )

    sample = input_df.mapInArrow(
        append_features, f"{BLOCK_FOLD} int, draw double, {FEATURES} array<double>"
    ).toArrow()
    folds = sample[0].to_numpy()
    hashes = sample[1].to_numpy()
    features = (
        sample[2].combine_chunks().flatten().to_numpy().reshape(-1, num_features).T
    )

    def compute_edges(binning: Binning) -> list[np.ndarray]:
        row_indices = np.flatnonzero(
            np.isin(folds, binning.folds) & (hashes < binning.share)
        )
        return [
            (
                np.arange(len(categories) + 1) + 0.5
                if (categories := layout.categories.get(name))
                else _quantile_edges(values[row_indices], binning.max_bins)
            )
            for name, values in zip(layout.names, features)
        ]

    return {binning: compute_edges(binning) for binning in binnings}


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of binned rows in a ``folder`` shared by all executors, with the row count of each block."""

    spark: SparkSession
    folder: str
    blocks: Mapping[str, int]

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        size: int,
        edges: Sequence[np.ndarray],
        labels: Sequence[str],
        folder: str,
    ) -> BinnedRows:
        """Bin all ``size`` rows and write them to ``folder`` without shuffling their features."""
        passthrough_cols = [
            BLOCK_FOLD,
            BLOCK_WEIGHT,
            *(col(label).cast("tinyint") for label in labels),
        ]
        input_df, unpack = prepare_arrow_inputs(rows, passthrough_cols, size)
        blocks = input_df.mapInArrow(
            partial(write_blocks, folder, edges, unpack=unpack),
            "block string, rows long",
        )
        return cls(rows.sparkSession, folder, dict(blocks.collect()))

    def grow(
        self,
        plans: Sequence[TrainingPlan],
        on_progress: Callable[[TrainingPlan, Sequence[float]], None],
    ) -> list[BoostingResult]:
        """Run the fits together, sharing one Spark job per tree level.

        The lower levels of a deep tree are grown in a single job, since their histograms would be larger than
        their rows. Large sets of fits run in two halves, so executors build histograms for one half while
        splits are selected for the other.
        """
        sc = self.spark.sparkContext
        folder = self.folder
        num_rows = sum(self.blocks.values())
        plans_by_id = {uuid.uuid4().hex[:12]: plan for plan in plans}
        partitions = partition_blocks(
            self.blocks, min(sc.defaultParallelism, math.ceil(num_rows / MIN_TASK_ROWS))
        )
        rdd = sc.parallelize(partitions, len(partitions))

        if num_rows <= MIN_TASK_ROWS:
            # The data fits in one task, so there are no partial histograms to merge between levels.
            return rdd.flatMap(
                lambda slices: grow_together(
                    plans_by_id, partial(count_blocks, folder, pieces=slices)
                )
            ).collect()

        @_make_task_function
        def build_histograms(
            job_args: tuple[Mapping[str, tuple], bool], partition_id: int
        ) -> Iterator[tuple[str, HistogramResult] | bytes]:
            request_tuples, needs_padding = job_args
            if needs_padding:
                yield bytes(_FLUSH_BYTES)
            requests = {
                fit_id: HistogramRequest.from_plain(fields)
                for fit_id, fields in request_tuples.items()
            }
            yield from count_blocks(folder, requests, partitions[partition_id])

        @_make_task_function
        def build_subtrees(
            job_args: tuple[Mapping[str, SubtreeRequest], list], partition_id: int
        ) -> Iterator[tuple[str, int, Tree]]:
            (requests, assignments), slices = job_args, [
                block_slice for partition in partitions for block_slice in partition
            ]
            for fit_id, leaves in assignments[partition_id].items():
                plan, request, _ = requests[fit_id]
                builders = iter_leaf_histogram_builders(
                    folder, fit_id, request._replace(leaves=leaves), slices
                )
                yield from (
                    (fit_id, leaf, grow_subtree(plan, request, builder))
                    for leaf, builder in zip(leaves, builders)
                )

        def run_histogram_job(
            requests: Mapping[str, HistogramRequest],
        ) -> list[tuple[str, HistogramResult]]:
            request_tuples = {
                fit_id: request.plain() for fit_id, request in requests.items()
            }
            task_bytes = sum(
                24 * len(request.leaves) * len(request.starts)
                for request in requests.values()
            )
            needs_shuffle = task_bytes * len(partitions) > _COLLECTED_BYTES
            needs_padding = task_bytes < _FLUSH_BYTES and not needs_shuffle
            histograms = rdd.mapPartitionsWithIndex(
                partial(build_histograms, (request_tuples, needs_padding))
            )
            if needs_shuffle:
                histograms = histograms.reduceByKey(add_counts, len(requests))
            return summed_by_fit(
                item for item in histograms.collect() if not isinstance(item, bytes)
            )

        def run_subtree_job(
            requests: Mapping[str, SubtreeRequest],
        ) -> list[tuple[str, dict[int, Tree]]]:
            assignments = _assign_leaves_to_tasks(requests, len(partitions))
            subtrees = {fit_id: {} for fit_id in requests}
            for fit_id, leaf, tree in rdd.mapPartitionsWithIndex(
                partial(build_subtrees, (requests, assignments))
            ).collect():
                subtrees[fit_id][leaf] = tree
            return list(subtrees.items())

        def dispatch(
            requests: Mapping[str, WorkRequest],
        ) -> Iterator[tuple[str, WorkResult]]:
            for request_type, run_job in (
                (HistogramRequest, run_histogram_job),
                (SubtreeRequest, run_subtree_job),
            ):
                if batch := {
                    fit_id: request
                    for fit_id, request in requests.items()
                    if isinstance(request, request_type)
                }:
                    yield from run_job(batch)

        distributed_plans = {
            fit_id: plan._replace(handover_rows=_HANDOVER_ROWS)
            for fit_id, plan in plans_by_id.items()
        }
        if len(distributed_plans) < _CONCURRENT_FITS:
            return grow_together(distributed_plans, dispatch, on_progress)
        halves = [dict(list(distributed_plans.items())[start::2]) for start in range(2)]
        results = run_in_parallel(
            self.spark,
            (partial(grow_together, half, dispatch, on_progress) for half in halves),
        )
        results_by_id = dict(zip(chain(*halves), chain(*results)))
        return [results_by_id[fit_id] for fit_id in plans_by_id]


def partition_blocks(
    blocks: Mapping[str, int], num_tasks: int
) -> list[list[BlockSlice]]:
    """Split the blocks into one partition per task.

    Partition sizes differ by at most one row, since every tree level waits for the largest partition.
    """
    partitions = [[] for _ in range(num_tasks)]
    total_rows = sum(blocks.values())
    assigned_rows = 0
    for block, block_rows in blocks.items():
        start = 0
        while start < block_rows:
            task_index = assigned_rows * num_tasks // total_rows
            slice_rows = min(
                block_rows - start,
                -(-(task_index + 1) * total_rows // num_tasks) - assigned_rows,
            )
            partitions[task_index].append(BlockSlice(block, start, slice_rows))
            start = start + slice_rows
            assigned_rows = assigned_rows + slice_rows
    return partitions


class _PrepickledFunction:
    """A function pickled once for thousands of jobs. Pickling it for each job would leave all executors idle."""

    def __init__(self, func: Callable) -> None:
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _make_task_function(work: Callable[..., Iterable]) -> _PrepickledFunction:
    """Wrap ``work(job_args, partition_id)``. Bind ``job_args`` to use the result with ``mapPartitionsWithIndex``."""

    # The task needs only its partition ID to start, so it does not wait for its input to reach the worker.
    def run_task(job_args: object, partition_id: int, partition: Iterator) -> Iterator:
        configure_worker()
        yield from work(job_args, partition_id)
        # Spark only reuses a worker that has consumed its input.
        list(partition)

    return _PrepickledFunction(run_task)


def _assign_leaves_to_tasks(
    requests: Mapping[str, SubtreeRequest], num_tasks: int
) -> list[dict[str, list[int]]]:
    """Assign leaves, largest first, to the least loaded task. Return each task's leaves grouped by fit."""
    leaf_sizes = (
        (num_rows, fit_id, leaf)
        for fit_id, req in requests.items()
        for num_rows, leaf in zip(req.rows, req.request.leaves)
    )
    assignments = [{} for _ in range(num_tasks)]
    loads = [0] * num_tasks
    for num_rows, fit_id, leaf in sorted(leaf_sizes, reverse=True):
        task_index = loads.index(min(loads))
        assignments[task_index].setdefault(fit_id, []).append(leaf)
        # Split finding has a fixed cost regardless of row count.
        loads[task_index] += num_rows + MIN_TASK_ROWS
    return assignments


def _quantile_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints that split the values into similarly sized bins. Duplicate edges shift to the next values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    edge_indices = np.arange(max_bins - 1)
    quantile_indices = counts.cumsum().searchsorted(
        (edge_indices + 1) * len(values) / max_bins
    )
    return midpoints[
        np.minimum(
            np.maximum.accumulate(quantile_indices - edge_indices),
            len(distinct) - max_bins,
        )
        + edge_indices
    ]
