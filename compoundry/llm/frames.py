"""Small helpers the operators share: column picking, Arrow text access, lineage cuts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.session import checkpoint_root, materialize

SLICE_BYTES = 2 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def picked(df: DataFrame, **names: str) -> DataFrame:
    """The columns ``names`` (new name = old name), found by exact spelling.

    Other columns are dropped, so they can have any names, also names that differ
    from a wanted one only in case.
    """
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return plain.select(*[F.col(f"c{df.columns.index(old)}").alias(new) for new, old in names.items()])


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns called like one of ``names`` in any case; a result column replaces them."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def keyed(df: DataFrame) -> DataFrame:
    """``df`` written with a key of its own for each row: its columns as c0, c1 and so on, then ``row_key``.

    Being written, the keys stay the same however often the table is read.
    """
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return materialize(plain.withColumn("row_key", F.monotonically_increasing_id()), "keyed")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder from then on.

    Spark removes the files when nothing refers to the result any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Jobs run inside send Python at most about ``size`` bytes at a time; the setting is put back after."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def give_back() -> None:
    """Returns memory that this process has freed, but still holds, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, giving memory back when it ends.

    Spark keeps Python workers for later tasks, several for each core if a stage has several
    Python steps, so what an ended task leaves behind adds to what the next stage needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    return run


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows so that each piece holds about ``limit`` bytes of text.

    A longer text is a piece of its own. Working arrays are several times as large
    as the text, so this bounds a task's memory by its longest text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
