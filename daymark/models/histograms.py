"""Executor-side histogram building: each task sums its rows' gradients by leaf, feature and bin for one tree level.

Binned rows are stored in the shared directory as Arrow blocks sorted by fold, alongside each fit's current margins.
Any task can therefore process any block, and a retried task reads the same data as the failed attempt. All sums are
integer-valued, so they do not depend on row partitioning or order.
"""

from __future__ import annotations

import gc
import json
import math
import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import cache, lru_cache, partial
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

from daymark.functions.losses import RUN_CLIP

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_FOLD, BLOCK_WEIGHT = "_fold", "_weight"
BLOCK_ROWS = 1 << 17
SLOPE_UNITS = 2.0**24
CURVATURE_UNITS = 2.0**18
LOSS_UNITS = 2.0**30

# Exceeds any block's Hessian sum, so that sum and the row count can be packed into one double.
_ROW_COUNT_UNIT = 2.0**34
_CODE_CACHE_SIZE = 128
_MAX_LINEAR_SCAN_CUTS = 64
# Intermediate arrays for a chunk of this size fit in the per-core CPU cache; those for a full block do not.
_CACHE_CHUNK_ROWS = 1 << 15

ColumnReader = Callable[[int | str], np.ndarray]
# Returns a feature's values for a set of rows, given the feature index.
FeatureReader = Callable[[int], np.ndarray]
# Splits a task's input batches into features and passthrough columns.
BatchUnpacker = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[FeatureReader, pa.RecordBatch]]
]
# Features that share a joint histogram, as ``(bin count, feature index)`` pairs.
FeatureBundle = tuple[tuple[int, int], ...]
BundleCodeReader = Callable[[FeatureBundle], np.ndarray]
# Negative gradient sums, Hessian sums and row counts by leaf and bin, then the total training and validation losses.
HistogramResult = tuple[np.ndarray, int, int]


class BlockSlice(NamedTuple):
    """A row range within a block, with offset ``start`` and length ``rows``."""

    block: str
    start: int
    rows: int

    def margins_of(self, fit: str, path: str) -> str:
        return f"{path}/{self.block}/{fit}-{self.start}"


class Split(NamedTuple):
    """A split of ``leaf`` on the feature at index ``place``.

    Rows move to the next unused leaf ID if their bin exceeds ``cut`` or, when ``cut`` is a mask, is selected by it.
    """

    leaf: int
    place: int
    cut: int | np.ndarray


class Forest(NamedTuple):
    """A model's ``trees`` as (splits, leaf values) pairs, with the bin ``edges`` keyed by feature index."""

    trees: Sequence[tuple[Sequence[Split], np.ndarray]]
    edges: Mapping[int, np.ndarray]


class Target(NamedTuple):
    """A fit's label column, fold selection, weight scale and initial margin."""

    label: str
    held_out: int
    past_only: bool
    top_weight: float
    first_margin: float


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``leaves`` in the tree defined by ``splits``, after ``rounds`` completed rounds.

    Feature ``places[i]`` has ``sizes[i]`` stored bins. ``starts`` holds the offsets of the fit's bins within the
    concatenated stored bins. A round's first request includes the previous tree's splits and leaf values in
    ``last_tree``.
    """

    target: Target
    rounds: int
    places: Sequence[int]
    sizes: Sequence[int]
    starts: np.ndarray
    last_tree: tuple[Sequence[Split], np.ndarray] | None = None
    splits: Sequence[Split] = ()
    leaves: Sequence[int] = (0,)

    def plain(self) -> tuple:
        """Convert the request to plain tuples to avoid pickling this module's class definitions with it."""
        last_tree = self.last_tree and (
            list(map(tuple, self.last_tree[0])),
            self.last_tree[1],
        )
        splits = list(map(tuple, self.splits))
        return tuple(
            self._replace(target=tuple(self.target), last_tree=last_tree, splits=splits)
        )

    @classmethod
    def from_plain(cls, fields: tuple) -> HistogramRequest:
        target, *other_fields, last_tree, splits, leaves = fields
        last_tree = last_tree and (list(map(Split._make, last_tree[0])), last_tree[1])
        return cls(
            Target(*target),
            *other_fields,
            last_tree,
            list(map(Split._make, splits)),
            leaves,
        )


def resolve_mmap_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path, with memory mapping for locally mounted files."""
    fs, path = FileSystem.from_uri(quote(folder, safe="/:@"))
    return (
        LocalFileSystem(use_mmap=True) if isinstance(fs, LocalFileSystem) else fs
    ), path


def unpack_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FeatureReader, pa.RecordBatch]]:
    """Split batches whose first column is a feature array into a feature reader and the remaining columns."""
    for batch in filter(len, batches):
        inputs = batch[0].flatten().to_numpy().reshape(len(batch), -1).T
        yield inputs.__getitem__, batch.remove_column(0)


def group_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Rechunk batches into groups of exactly ``rows`` rows. The last group may be smaller."""
    pending, remaining = [], rows
    for batch in batches:
        while len(batch) >= remaining:
            yield [*pending, batch.slice(0, remaining)]
            batch = batch.slice(remaining)
            pending = []
            remaining = rows
        pending.append(batch)
        remaining -= len(batch)
    if remaining < rows:
        yield pending


def write_blocks(
    folder: str,
    edges: Sequence[np.ndarray],
    batches: Iterable[pa.RecordBatch],
    unpack: BatchUnpacker = unpack_arrays,
) -> Iterator[pa.RecordBatch]:
    """Bin each feature and write the rows as Arrow blocks, yielding ``block`` (name) and ``rows`` (count) for each."""
    fs, path = resolve_mmap_filesystem(folder)

    def bin_batch(inputs: FeatureReader, passthrough: pa.RecordBatch) -> pa.RecordBatch:
        bins = [
            _bin_values(cuts, inputs(feature)) for feature, cuts in enumerate(edges)
        ]
        return pa.record_batch(
            [*bins, *passthrough.columns],
            [*map(str, range(len(bins))), *passthrough.column_names],
        )

    def write_block(batch_group: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        name = uuid.uuid4().hex
        rows = pa.concat_batches(batch_group).sort_by(BLOCK_FOLD)
        block = _pack_columns(rows)
        fs.create_dir(f"{path}/{name}")
        with fs.open_output_stream(f"{path}/{name}/rows") as sink, pa.ipc.new_file(
            sink, block.schema
        ) as writer:
            writer.write_batch(block)
        return pa.record_batch({"block": [name], "rows": [len(rows)]})

    return map(
        write_block, group_batches(starmap(bin_batch, unpack(batches)), BLOCK_ROWS)
    )


def predict_probabilities(
    forest: Forest, inputs: FeatureReader, size: int
) -> np.ndarray:
    """Predict probabilities for ``size`` rows, reading only the features used in splits."""
    column = cache(lambda feature: _bin_values(forest.edges[feature], inputs(feature)))
    margins = np.zeros(size)
    for splits, values in forest.trees:
        margins += values.take(_assign_rows_to_leaves(column, splits, size))
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def count_blocks(
    folder: str, requests: Mapping[str, HistogramRequest], pieces: Sequence[BlockSlice]
) -> list[tuple[str, HistogramResult]]:
    """Compute each fit's histograms over the block slices. Fits that sampled the same features share joint codes."""
    fs, path = resolve_mmap_filesystem(folder)

    def process_slice(block_slice: BlockSlice) -> Iterator[tuple[str, HistogramResult]]:
        column = _open_column_reader(fs, path, block_slice)
        read_codes = lru_cache(_CODE_CACHE_SIZE if len(requests) > 1 else 0)(
            partial(_joint_code, column, slice(None))
        )
        for fit, request in requests.items():
            yield fit, _compute_slice_histograms(
                column, read_codes, request, fs, block_slice.margins_of(fit, path)
            )

    return summed_by_fit(
        result for block_slice in pieces for result in process_slice(block_slice)
    )


def iter_leaf_histogram_builders(
    folder: str, fit: str, request: HistogramRequest, pieces: Sequence[BlockSlice]
) -> Iterator[Callable[[HistogramRequest], np.ndarray]]:
    """Lazily load each requested leaf's training rows and yield a histogram builder that treats the leaf as a root."""
    fs, path = resolve_mmap_filesystem(folder)
    target, slice_data = request.target, []
    for block_slice in pieces:
        column = _open_column_reader(fs, path, block_slice)
        start, stop, size = _fold_bounds(column, target)
        if size:
            margins = _update_margins(
                column, request, size, fs, block_slice.margins_of(fit, path)
            )
            slice_data.append(
                (
                    column,
                    margins,
                    _assign_rows_to_leaves(column, request.splits, size),
                    slice(start, stop),
                )
            )
    column_readers, slice_margins, _, _ = zip(*slice_data)

    def make_builder(leaf: int) -> Callable[[HistogramRequest], np.ndarray]:
        rows = [
            _select_leaf_rows(leaves, request._replace(leaves=[leaf]), held_out)[0]
            for *_, leaves, held_out in slice_data
        ]

        def gather_column(name: int | str) -> np.ndarray:
            return np.concatenate(
                [
                    column(name).take(indices)
                    for column, indices in zip(column_readers, rows)
                ]
            )

        margins = np.concatenate(list(map(np.take, slice_margins, rows)))
        _, amounts = _gradients(
            margins,
            gather_column(target.label),
            gather_column(BLOCK_WEIGHT),
            target.top_weight,
        )
        return partial(
            _compute_in_memory_histograms,
            {feature: gather_column(feature) for feature in request.places},
            amounts,
        )

    return map(make_builder, request.leaves)


def configure_worker() -> None:
    """Reduce a Python worker's GC and allocation overhead, which rivals the work in a fit's thousands of short tasks."""
    # Spark runs garbage collection after every task, which would otherwise traverse all imported modules each time.
    if len(gc.get_objects()) > 30_000:
        gc.collect()
        gc.freeze()
    # Freeing a large allocation raises glibc's mmap threshold, so smaller arrays reuse memory instead of remapping it.
    np.empty(30 << 20, np.uint8)


def add_counts(first: HistogramResult, second: HistogramResult) -> HistogramResult:
    return first[0] + second[0], first[1] + second[1], first[2] + second[2]


def summed_by_fit(
    answers: Iterable[tuple[str, HistogramResult]],
) -> list[tuple[str, HistogramResult]]:
    totals = {}
    for fit, result in answers:
        totals[fit] = add_counts(totals[fit], result) if fit in totals else result
    return list(totals.items())


def _bin_values(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return ``cuts.searchsorted(values)`` in the smallest dtype, using a faster linear scan when there are few cuts."""
    if len(cuts) > _MAX_LINEAR_SCAN_CUTS:
        return cuts.searchsorted(values).astype(np.min_scalar_type(len(cuts)))
    bins = np.full(len(values), len(cuts), np.uint8)
    for chunk in _iter_row_chunks(0, len(values)):
        at_or_below_cut = np.ascontiguousarray(values[chunk]) <= cuts[:, None]
        bins[chunk] -= at_or_below_cut.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return bins


def _pack_columns(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack the columns of each type into one list column, named with a JSON array of their names.

    This keeps the field count low, since every tree level opens every field of every block.
    """
    columns_by_type = defaultdict(dict)
    for name, values in zip(rows.column_names, rows.columns):
        columns_by_type[values.type][name] = values
    packed = {
        json.dumps(list(group)): pa.concat_arrays(group.values())
        for group in columns_by_type.values()
    }
    return pa.record_batch(
        {
            names: pa.LargeListArray.from_arrays([0, len(group)], group)
            for names, group in packed.items()
        }
    )


def _open_column_reader(
    fs: FileSystem, path: str, block_slice: BlockSlice
) -> ColumnReader:
    with fs.open_input_file(f"{path}/{block_slice.block}/rows") as source:
        block = pa.ipc.open_file(source).get_batch(0)
        columns_by_name = {}
    for names, packed in zip(map(json.loads, block.column_names), block.columns):
        columns = packed.values.to_numpy().reshape(len(names), -1)
        columns_by_name.update(
            zip(
                names,
                columns[:, block_slice.start : block_slice.start + block_slice.rows],
            )
        )
    return lambda name: columns_by_name[str(name)]


def _fold_bounds(column: ColumnReader, target: Target) -> tuple[int, int, int]:
    """Return the start and stop of a slice's validation fold, and the number of leading rows the fit uses."""
    start, stop = column(BLOCK_FOLD).searchsorted(
        np.int32([target.held_out, target.held_out + 1])
    )
    return start, stop, stop if target.past_only else len(column(BLOCK_FOLD))


def _compute_slice_histograms(
    column: ColumnReader,
    read_codes: BundleCodeReader,
    request: HistogramRequest,
    fs: FileSystem,
    margins_path: str,
) -> HistogramResult:
    target = request.target
    start, stop, size = _fold_bounds(column, target)
    if not size:
        return np.zeros((3, len(request.leaves), len(request.starts))), 0, 0
    gradient_inputs = (
        _update_margins(column, request, size, fs, margins_path),
        column(target.label)[:size],
        column(BLOCK_WEIGHT)[:size],
    )

    if not request.splits:
        residuals, amounts = _gradients(*gradient_inputs, target.top_weight)
        amounts[start:stop] = 0
        train_loss = _total_log_loss(residuals[:start]) + _total_log_loss(
            residuals[stop:]
        )
        valid_loss = _total_log_loss(residuals[start:stop])
        num_rows = start if stop == size else size
        return (
            _build_histograms(read_codes, request, [num_rows], amounts),
            train_loss,
            valid_loss,
        )

    rows, sizes = _select_leaf_rows(
        _assign_rows_to_leaves(column, request.splits, size),
        request,
        slice(start, stop),
    )
    _, amounts = _gradients(
        *(values.take(rows) for values in gradient_inputs), target.top_weight
    )
    read_leaf_codes = (
        partial(_joint_code, column, rows)
        if 8 * len(rows) < size
        else lambda bundle: read_codes(bundle).take(rows)
    )
    return _build_histograms(read_leaf_codes, request, sizes, amounts), 0, 0


def _compute_in_memory_histograms(
    inputs: Mapping[int, np.ndarray], amounts: np.ndarray, request: HistogramRequest
) -> np.ndarray:
    """Compute histograms of in-memory rows in block-sized chunks to keep the sums exact."""

    def process_chunk(chunk: slice) -> np.ndarray:
        column = {feature: bins[chunk] for feature, bins in inputs.items()}.get
        chunk_amounts = amounts[chunk]
        rows, sizes = slice(None), [len(chunk_amounts)]
        if request.splits:
            rows, sizes = _select_leaf_rows(
                _assign_rows_to_leaves(column, request.splits, len(chunk_amounts)),
                request,
                slice(0),
            )
        return _build_histograms(
            partial(_joint_code, column, rows), request, sizes, chunk_amounts[rows]
        )

    return sum(
        process_chunk(slice(start, start + BLOCK_ROWS))
        for start in range(0, len(amounts), BLOCK_ROWS)
    )


def _select_leaf_rows(
    leaves: np.ndarray, request: HistogramRequest, held_out: slice
) -> tuple[np.ndarray, list[int]]:
    """Return the training row indices of the requested leaves, grouped by leaf, and the row count per leaf."""
    leaf_rows = []
    for leaf in request.leaves:
        mask = leaves == leaf
        mask[held_out] = False
        leaf_rows.append(np.flatnonzero(mask))
    return np.concatenate(leaf_rows), list(map(len, leaf_rows))


def _iter_row_chunks(start: int, stop: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + _CACHE_CHUNK_ROWS, stop))
        for offset in range(start, stop, _CACHE_CHUNK_ROWS)
    )


def _gradients(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, top: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual (unweighted negative gradient) and its packed histogram contribution."""
    # Pack each row's negative gradient, Hessian and count into a complex number so one addition accumulates all three.
    residuals = np.empty(len(margins))
    amounts = np.empty(len(margins), complex)
    for chunk in _iter_row_chunks(0, len(margins)):
        probs = -margins[chunk]
        scaled_weights = weights[chunk] / top
        with np.errstate(over="ignore"):
            np.exp(probs, out=probs)
        probs += 1
        np.divide(1, probs, out=probs)
        neg_gradients = (
            np.subtract(labels[chunk], probs, out=residuals[chunk]) * scaled_weights
        )
        neg_gradients *= SLOPE_UNITS
        amounts.real[chunk] = np.rint(neg_gradients, out=neg_gradients)
        hessians = np.subtract(1, probs, out=neg_gradients)
        for factor in (probs, scaled_weights, CURVATURE_UNITS):
            hessians *= factor
        np.add(
            np.ceil(hessians, out=hessians), _ROW_COUNT_UNIT, out=amounts.imag[chunk]
        )
    return residuals, amounts


def _total_log_loss(residuals: np.ndarray) -> int:
    """Compute the total log loss from unweighted residuals, scaled by ``LOSS_UNITS``."""
    log_probs = (
        np.log(np.maximum(1 - np.abs(residuals[chunk]), RUN_CLIP))
        for chunk in _iter_row_chunks(0, len(residuals))
    )
    return sum(int(np.rint(log_prob * -LOSS_UNITS).sum()) for log_prob in log_probs)


def _update_margins(
    column: ColumnReader,
    request: HistogramRequest,
    size: int,
    fs: FileSystem,
    path: str,
) -> np.ndarray:
    """Return the margins (log odds) after the completed rounds, saving them if the request includes a new tree.

    The previous round's margins are retained in case the task is retried.
    """

    def load_margins(rounds: int) -> np.ndarray:
        if not rounds:
            return np.full(size, request.target.first_margin)
        with fs.open_input_file(f"{path}-{rounds}") as source:
            return np.frombuffer(source.read_buffer())

    if request.last_tree is None:
        return load_margins(request.rounds)
    splits, values = request.last_tree
    margins = load_margins(request.rounds - 1) + values.take(
        _assign_rows_to_leaves(column, splits, size)
    )
    with fs.open_output_stream(temp_path := f"{path}-draft-{uuid.uuid4().hex}") as sink:
        sink.write(margins)
    fs.move(temp_path, f"{path}-{request.rounds}")
    with suppress(OSError):
        fs.delete_file(f"{path}-{request.rounds - 2}")
    return margins


def _assign_rows_to_leaves(
    column: ColumnReader, splits: Sequence[Split], size: int
) -> np.ndarray:
    leaves = np.zeros(size, np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, cut) in enumerate(splits, 1):
        bins = column(feature)[:size]
        goes_right = (leaves == leaf) & (
            bins > cut if isinstance(cut, int) else cut.take(bins)
        )
        leaves += goes_right.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def _joint_code(
    column: ColumnReader, rows: slice | np.ndarray, bundle: FeatureBundle
) -> np.ndarray:
    """Return each selected row's flat index into the bundle's joint histogram."""
    inputs = (column(feature) for _, feature in bundle)
    first, *rest = (
        values[rows] if isinstance(rows, slice) else values.take(rows)
        for values in inputs
    )
    codes = first.astype(
        np.min_scalar_type(math.prod(num_bins for num_bins, _ in bundle)),
        copy=bool(rest),
    )
    for (num_bins, _), values in zip(bundle[1:], rest):
        codes *= num_bins
        codes += values
    return codes


def _build_histograms(
    read_codes: BundleCodeReader,
    request: HistogramRequest,
    sizes: Sequence[int],
    amounts: np.ndarray,
) -> np.ndarray:
    """Build a joint histogram for each feature bundle and marginalise it into per-feature histograms.

    Rows must be grouped by leaf, with ``sizes`` giving the row count per leaf.
    """
    num_leaves, feature_hists = len(sizes), {}
    chunks = [
        (leaf_pos, chunk)
        for leaf_pos, bounds in enumerate(pairwise(accumulate(sizes, initial=0)))
        for chunk in _iter_row_chunks(*bounds)
    ]
    # Use only a few histogram size limits so fits with different leaf sizes can still share cached codes.
    max_cells = max(
        num_cells
        for num_cells in (0, 128, 1024, 8192)
        if 2 * num_cells * num_leaves <= sum(sizes)
    )
    bundles = list(_bundle_features(request, max_cells))
    bundle_codes = list(map(read_codes, bundles))
    joint_hists = [
        np.zeros((num_leaves, math.prod(num_bins for num_bins, _ in bundle)), complex)
        for bundle in bundles
    ]
    for leaf_pos, chunk in chunks:
        for codes, joint_hist in zip(bundle_codes, joint_hists):
            np.add.at(
                joint_hist[leaf_pos], codes[chunk].astype(np.intp), amounts[chunk]
            )
    for bundle, joint_hist in zip(bundles, joint_hists):
        for num_bins, feature in bundle[:-1]:
            joint_hist = joint_hist.reshape(num_leaves, num_bins, -1)
            feature_hists[feature], joint_hist = joint_hist.sum(axis=2), joint_hist.sum(
                axis=1
            )
        feature_hists[bundle[-1][1]] = joint_hist.reshape(num_leaves, -1)
    sums = np.concatenate(
        [feature_hists[feature] for feature in request.places], axis=1
    )
    if len(request.starts) < sums.shape[1]:
        sums = np.add.reduceat(sums, request.starts, axis=1)
    row_counts = np.floor(sums.imag / _ROW_COUNT_UNIT)
    return np.stack([sums.real, sums.imag - row_counts * _ROW_COUNT_UNIT, row_counts])


def _bundle_features(
    request: HistogramRequest, max_cells: int
) -> Iterator[FeatureBundle]:
    """Bundle features together as long as the product of their bin counts is at most ``max_cells``."""
    remaining = sorted(zip(request.sizes, request.places))
    while remaining:
        bundle = [remaining.pop()]
        num_cells = bundle[0][0]
        while remaining and (num_cells := num_cells * remaining[0][0]) <= max_cells:
            bundle.insert(0, remaining.pop(0))
        yield tuple(bundle)
