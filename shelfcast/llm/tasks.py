"""Helpers for running Arrow and NumPy code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelfcast.session import ship_library

SLICE_BYTES = 2 * 1024 * 1024
_ROWS_PER_BATCH = 1024


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into consecutive row slices of at most `slice_bytes`, not counting each slice's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def text_udf(
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any additional columns.

    `func` receives null texts as empty strings and must return one value of the SQL type `return_type` per text.
    """
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Spark passes a tuple only when there are multiple input columns.
            texts, *extra_columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(texts, slice_bytes):
                values = func(
                    texts[row_slice].fill_null(""),
                    *(column[row_slice] for column in extra_columns),
                )
                # Workers are reused across tasks and would otherwise retain the peak memory of every operator they run.
                pa.default_memory_pool().release_unused()
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    return arrow_udf(apply_to_slices, spark_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like `groupBy(keys).applyInArrow`, but without the per-group overhead. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (record for chunk in chunks for record in chunk.to_pylist())
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in func(list(group))
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by `row_indices`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over `values`, split at the given element `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
