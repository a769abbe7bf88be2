"""Parquet storage for training matrices, written and read column by column within tasks.

Spark processes wide rows one value at a time, which costs several times as much as binning or scoring them. A pass over
the matrix therefore sends only a narrow projection through Spark, partitioned by file, and each task reads the input
features for its rows directly from Parquet.
"""

from __future__ import annotations

import secrets
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from daymark.models.histograms import (
    FeatureReader,
    BatchUnpacker,
    group_batches,
    resolve_mmap_filesystem,
    unpack_arrays,
)
from daymark.runtime import get_shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUT_FILE = "_input_file"
INPUT_ROW = "_input_row"


def input_name(place: int) -> str:
    return f"_input_{place}"


def write_inputs(rows: DataFrame, width: int, file_rows: int) -> DataFrame:
    """Write ``rows`` to Parquet and read them back with one column per input feature.

    The first column must be an array of ``width`` features. ``INPUT_FILE`` and ``INPUT_ROW`` hold each row's file ID
    and its index within that file. Orphaned files from failed tasks are never read.
    """
    spark = rows.sparkSession
    folder = _get_input_dir(rows.sparkSession)
    written_files = rows.mapInArrow(
        partial(_write_files, folder, width, file_rows), f"{INPUT_FILE} long"
    ).collect()
    input_fields = (
        StructField(input_name(index), DoubleType()) for index in range(width)
    )
    schema = (
        StructType([*input_fields, *rows.schema[1:]])
        .add(INPUT_FILE, LongType())
        .add(INPUT_ROW, IntegerType())
    )
    return spark.read.schema(schema).parquet(
        *(f"{folder}/{file_id}.parquet" for (file_id,) in written_files)
    )


def group_by_input_file(
    rows: DataFrame, passthrough_cols: Sequence[Column | str], num_partitions: int
) -> tuple[DataFrame, BatchUnpacker]:
    """Partition and sort stored rows by input file so that each file is opened only once.

    Return the rows without their input features, and a batch unpacker that reads those features from Parquet.
    """
    narrow_df = rows.select(*passthrough_cols, INPUT_FILE, INPUT_ROW)
    partitioned_df = narrow_df.repartition(
        num_partitions, INPUT_FILE
    ).sortWithinPartitions(INPUT_FILE)
    return partitioned_df, partial(
        _read_input_batches, _get_input_dir(rows.sparkSession)
    )


def _get_input_dir(spark: SparkSession) -> str:
    """Return the directory shared by all training matrices.

    With a single directory, a file ID is enough to locate a row's file, even when rows from several matrices are mixed.
    """
    return f"{get_shared_dir(spark)}/matrices"


def _write_files(
    folder: str, width: int, file_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, path), input_names = resolve_mmap_filesystem(folder), list(
        map(input_name, range(width))
    )
    fs.create_dir(path)
    wide_batches = (
        pa.record_batch(
            [*map(read_feature, range(width)), *passthrough.columns],
            [*input_names, *passthrough.column_names],
        )
        for read_feature, passthrough in unpack_arrays(batches)
    )

    def write_file(file_batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        file_id = secrets.randbits(63)
        table = pa.Table.from_batches(file_batches)
        table = table.append_column(
            INPUT_FILE, pa.array(np.full(len(table), file_id, np.int64))
        )
        indexed_table = table.append_column(
            INPUT_ROW, pa.array(np.arange(len(table), dtype=np.int32))
        )
        encodings = {
            "use_dictionary": table.column_names,
            "column_encoding": {INPUT_ROW: "DELTA_BINARY_PACKED"},
        }
        pq.write_table(
            indexed_table,
            f"{path}/{file_id}.parquet",
            filesystem=fs,
            write_statistics=False,
            **encodings,
        )
        return pa.record_batch({INPUT_FILE: [file_id]})

    return map(write_file, group_batches(wide_batches, file_rows))


def _read_input_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[FeatureReader, pa.RecordBatch]]:
    fs, path = resolve_mmap_filesystem(folder)
    batch_slices = (
        (file_id, batch.slice(start, size))
        for batch in batches
        for file_id, start, size in zip(
            *np.unique(batch[INPUT_FILE], return_index=True, return_counts=True)
        )
    )
    for file_id, file_slices in groupby(batch_slices, key=lambda item: item[0]):
        file_batch = pa.concat_batches([batch_slice for _, batch_slice in file_slices])
        with pq.ParquetFile(f"{path}/{file_id}.parquet", filesystem=fs) as file:
            read_feature = partial(
                _read_input_column,
                file,
                file_batch[INPUT_ROW].to_numpy().astype(np.intp),
            )
            yield read_feature, file_batch.drop_columns([INPUT_FILE, INPUT_ROW])


def _read_input_column(
    file: pq.ParquetFile, rows: np.ndarray, place: int
) -> np.ndarray:
    return file.read([input_name(place)], use_threads=False)[0].to_numpy().take(rows)
