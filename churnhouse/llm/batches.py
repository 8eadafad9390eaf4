"""Helpers for running NumPy code over a column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churnhouse.llm.columns import unpack_struct, unique_column_name
from churnhouse.llm.workers import distribute_modules

SLICE_BYTES = 1 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split a flat array into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View the bytes of an Arrow string or binary array as ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self.bounds) - 1, self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.LargeListArray.from_arrays(self.bounds, self.values)


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each of the sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def iter_slices(column: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each hold fewer than ``slice_size`` bytes or list elements, excluding their first row."""
    slice_ids = np.cumsum(_row_sizes(column) + 1) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(column)]))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns in schema order for each slice of ``source``.

    Only ``source`` is sent to Python. Worker memory scales with the slice or the largest row, not the partition.
    """
    distribute_modules(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    _to_arrow_arrays(compute(batch[row_slice]), fields), fields=fields
                )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    result_col = unique_column_name(df, "computed")
    return unpack_struct(
        df.withColumn(result_col, process_batches.asNondeterministic()(source)),
        result_col,
    )


def map_slices(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    slice_size: int,
) -> DataFrame:
    """Map each partition with ``compute``, which consumes its slices and yields columns matching ``schema``."""
    distribute_modules(df.sparkSession)
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch.to_struct_array(), slice_size)
        )
        for columns in compute(slices):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(columns, fields), schema=pa.schema(fields)
            )

    return df.mapInArrow(process_batches, schema)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(_row_sizes(field) for field in column.flatten())
    if pa.types.is_primitive(column.type):
        return np.full(len(column), column.type.byte_width)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def _to_arrow_arrays(columns: Sequence, fields: Sequence[pa.Field]) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
