"""Gap-free row numbers in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by a global sort, each row gets
``monotonically_increasing_id()`` (partition index in the high bits, position
inside the partition in the low bits), the sorted rows are written once, and
the number of rows per sort partition is prefix-summed. That offsets table has
one row per partition, so broadcasting it has a fixed bound whatever the data
size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compoundry.session import materialize

_LOW_BITS = 33
_SEQ = "_seq_id"


def sort_and_tag(df: DataFrame, order_cols: Sequence[str], label: str = "sorted") -> DataFrame:
    """Sort globally, tag each row with its sort position id, and write the result once."""
    tagged = df.orderBy(*order_cols).withColumn(_SEQ, F.monotonically_increasing_id())
    return materialize(tagged, label)


def sort_and_tag_subsets(df: DataFrame, order_cols: Sequence[str], subsets: Sequence[str], label: str = "sorted") -> DataFrame:
    """``sort_and_tag`` for several overlapping subsets of the rows, with one sort and one written table.

    Each of ``subsets`` is a boolean column that marks the rows of a subset. In the result it holds
    their sort position ids, counted among the rows of that subset only, and null for other rows.
    ``subset_of`` then gives one subset as ``sort_and_tag`` would.
    """
    columns = [c for c in df.columns if c not in subsets]
    tagged = df.orderBy(*order_cols).select(*columns, *subsets, F.monotonically_increasing_id().alias(_SEQ))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys(subsets, 0)
        for batch in batches:
            start = batch.column(_SEQ).to_numpy() >> _LOW_BITS << _LOW_BITS
            ids = []
            for s in subsets:
                member = batch.column(s).to_numpy(zero_copy_only=False).astype(bool)
                ids.append(pa.array(start + seen[s] + np.cumsum(member) - 1, pa.int64(), mask=~member))
                seen[s] += int(member.sum())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *ids], [*columns, *subsets])

    schema = df.select(*columns, *[F.lit(None).cast("long").alias(s) for s in subsets]).schema
    return materialize(tagged.mapInArrow(count, schema), label)


def subset_of(tagged: DataFrame, subset: str, subsets: Sequence[str]) -> DataFrame:
    """The rows of one subset of ``sort_and_tag_subsets`` output, tagged like ``sort_and_tag`` output."""
    return tagged.where(F.col(subset).isNotNull()).withColumn(_SEQ, F.col(subset)).drop(*subsets)


def number_tagged(tagged: DataFrame, out_col: str = "row_number") -> DataFrame:
    """Replace the sort position id of ``sort_and_tag`` output by a 1-based row number."""
    part = F.shiftright(F.col(_SEQ), _LOW_BITS)
    local = F.col(_SEQ).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per sort partition: a bounded table, so a single window over it is fine.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias(
            "_offset"
        ),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    cols = [c for c in tagged.columns if c != _SEQ]
    return numbered.select(*cols, (F.col("_offset") + local + 1).alias(out_col))


def partition_sizes(tagged: DataFrame) -> DataFrame:
    """(part, size): rows in each sort partition of ``sort_and_tag`` output; one row per partition."""
    part = F.shiftright(F.col(_SEQ), _LOW_BITS)
    return tagged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))


def number_with_sizes(tagged: DataFrame, sizes: dict[int, int], out_col: str = "row_number") -> DataFrame:
    """Like ``number_tagged``, with the partition sizes already collected (one entry per partition)."""
    offsets, total = [], 0
    for part in sorted(sizes):
        offsets.append((part, total))
        total += sizes[part]
    spark = tagged.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    part = F.shiftright(F.col(_SEQ), _LOW_BITS)
    local = F.col(_SEQ).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    numbered = tagged.join(F.broadcast(table), part == F.col("_part"), "inner")
    cols = [c for c in tagged.columns if c != _SEQ]
    return numbered.select(*cols, (F.col("_offset") + local + 1).alias(out_col))


def number_rows(df: DataFrame, order_cols: Sequence[str], out_col: str = "row_number") -> DataFrame:
    """Number rows 1..n in the order of ``order_cols`` (which should be unique)."""
    return number_tagged(sort_and_tag(df, order_cols), out_col)


def earlier_sums(sizes: DataFrame, order_cols: Sequence[str], size_col: str, out_col: str) -> DataFrame:
    """``sizes`` with the sum of ``size_col`` over all rows before each, in the order of ``order_cols``.

    Rows are summed inside each sort partition, and the partitions' totals among each other, so
    no task sees all rows.
    """
    tagged = sort_and_tag(sizes, order_cols, "sizes").withColumn("_part", F.shiftright(F.col(_SEQ), _LOW_BITS))
    inside = Window.partitionBy("_part").orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy("_part").agg(F.sum(size_col).alias("_total")).select("_part", F.coalesce(F.sum("_total").over(parts), F.lit(0)).alias("_offset"))
    summed = tagged.withColumn("_before", F.coalesce(F.sum(size_col).over(inside), F.lit(0))).join(totals, "_part")
    return summed.select(*sizes.columns, (F.col("_offset") + F.col("_before")).alias(out_col))
