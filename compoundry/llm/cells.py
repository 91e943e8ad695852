"""Comparing all rows of a bucket in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_into_cells(rows: DataFrame, bucket: list[str], salt: str, tile: int) -> DataFrame:
    """Rows of every bucket with at least two rows, dealt into cells that hold about ``2 * tile`` rows at most.

    A bucket of up to ``tile`` rows is one cell. A larger one is cut into parts by the
    hash of ``salt``, and each pair of parts is a cell; so every pair of rows meets in
    exactly one cell, whatever the size of the bucket. Adds ``part`` (the row's own
    part), ``low`` and ``high`` (the cell's parts); sorted by cell and part.
    """
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / tile).cast("int")
    dealt = (
        rows.join(sizes, bucket)
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(salt), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("n", "parts", "other")
    )
    cell = [*bucket, "low", "high"]
    return dealt.repartition(*cell).sortWithinPartitions(*cell, "part")


def whole_cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole cells, with where each cell begins (the end last); the input is sorted by cell."""
    rest: list[pa.RecordBatch] = []

    def starts(t: pa.Table) -> np.ndarray:
        new = np.zeros(t.num_rows, bool)
        new[:1] = True
        for c in cell:
            v = t.column(c).to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.append(np.flatnonzero(new), t.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        t = pa.Table.from_batches(rest)
        at = starts(t)
        if len(at) > 2:
            yield t.slice(0, at[-2]), at[:-1]
            rest = t.slice(at[-2]).combine_chunks().to_batches()
    if rest:
        t = pa.Table.from_batches(rest)
        yield t, starts(t)


def cell_spans(t: pa.Table, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the rows [first, end) of its cell that it is compared with, each pair once.

    In a cell of two parts only pairs across the parts count, as pairs within a part
    have a cell of their own.
    """
    row, cell = np.arange(t.num_rows), np.repeat(np.arange(len(at) - 1), np.diff(at))
    own, low, high = (t.column(c).to_numpy() for c in ("part", "low", "high"))
    split = np.add.reduceat((own == low).astype(np.int64), at[:-1]) + at[:-1] if len(row) else row
    across = low != high
    first = np.where(across, np.where(own == low, split[cell], at[1:][cell]), row + 1)
    return first, at[1:][cell]
