"""Helpers for running NumPy code over the Arrow batches of a DataFrame."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillvoice.llm.corpus import text_or_empty

Batches = Iterator[pa.RecordBatch]

_ROW_BATCH_SIZE = 64
_NUM_SLICES = 512
_SLICE_BATCH_BYTES = 256 << 10


def utf8_text() -> Column:
    """Return the text column as binary, so that even invalid UTF-8 can be passed to Python."""
    return text_or_empty().cast("binary").alias("text")


def decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def values_of(column: pa.Array) -> Iterator:
    """Yield the values of `column`, converting only a small batch to Python objects at a time."""
    for start in range(0, len(column), _ROW_BATCH_SIZE):
        yield from column.slice(start, _ROW_BATCH_SIZE).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def batch_by_size(
    items: Iterable, size_func: Callable, target_size: int
) -> Iterator[list]:
    """Yield batches of consecutive `items`, flushing each once its size reaches `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses its Python workers, and both the Arrow and libc allocators retain freed memory.
    A worker would otherwise hold on to the peak allocations of every step it has run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused memory before and after each task."""

    def map_partition(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def apply_text_udf(func: Callable, return_type: str, *extra_cols: Column) -> Column:
    """Return a column that applies `func` to each row's text bytes and `extra_cols` values."""
    return apply_text_iterator_udf(partial(map, func), return_type, *extra_cols)


def apply_text_iterator_udf(
    func: Callable, return_type: str, *extra_cols: Column
) -> Column:
    """Like `apply_text_udf`, but `func` takes an iterator per column and yields a value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = pa.array(list(func(*map(values_of, columns))), arrow_type)
        release_memory()
        return values

    return arrow_udf(process_batch, spark_type)(utf8_text(), *extra_cols)


def aggregate_arrays(
    df: DataFrame,
    seq_op: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition into an array in place with `seq_op`, then sum the arrays.

    The partial arrays are split into slices that are summed across the cluster, so the driver
    collects a single array of the fixed `shape` regardless of the number of partitions.
    """

    def to_record_batches(slices: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for batch in map(
            dict, batch_by_size(slices, lambda pair: pair[1].nbytes, _SLICE_BATCH_BYTES)
        ):
            buffers = pa.array(
                [values.tobytes() for values in batch.values()], pa.binary()
            )
            yield pa.record_batch(
                {"slice": pa.array(list(batch), pa.int32()), "cells": buffers}
            )

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        seq_op(total, batches)
        slices = enumerate(np.array_split(total.ravel(), _NUM_SLICES))
        yield from to_record_batches(
            (index, values) for index, values in slices if values.any()
        )

    def sum_slices(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for index, buffer in iter_rows(batches):
            totals[index] = totals.get(index, 0) + np.frombuffer(buffer, dtype)
        yield from to_record_batches(totals.items())

    schema = "slice int, cells binary"
    totals_df = map_batches(
        map_batches(df, aggregate_partition, schema).repartition("slice"),
        sum_slices,
        schema,
    )
    result = np.zeros(shape, dtype)
    slices = np.array_split(result.ravel(), _NUM_SLICES)
    for index, buffer in totals_df.collect():
        slices[index][:] = np.frombuffer(buffer, dtype)
    return result
