"""Helpers that the text operators share: bounded Arrow slices and saved tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlytics.session import new_run_dir, table_path

#: Text bytes that a task works on at once; a longer single text is taken whole.
SLICE_BYTES = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder that all executors share, and read back.

    Later steps then read the same rows however often they run, also after
    executors are lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null(pa.scalar(b"", pa.binary()).cast(column.type))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize)
    offsets = offsets.astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes of text."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            end = min(max(end, first + 1), batch.num_rows)
            yield batch.slice(first, end - first)
            first = end
