"""Group statistics attached to rows, and ranks within groups, without per-group windows over rows.

A window partitioned by a group key sends every row of a group to one task, so
a group holding a third of the data becomes one huge task. These operators
aggregate first (map-side partial aggregation), keep only one row per group or
per (group, value), and join that small table back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_lookup(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join a per-key lookup table onto rows, null-safe on ``keys``.

    Nothing runs here. Adaptive execution broadcasts the lookup side if its
    measured bytes are few, and otherwise splits skewed partitions of the join.
    """
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_k_{k}" for k in keys])


def rank_desc(df: DataFrame, group_cols: Sequence[str], value: str, out_col: str = "rank") -> DataFrame:
    """(group..., value, out_col): 1 + rows of the group with a larger value; nulls rank last.

    Ties share a rank and leave gaps, like SQL RANK() ordered descending.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *group_cols, value, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + 1).cast("int").alias(out_col)
    )
