"""Exact, interpolated quantiles that scale with the data.

``F.percentile`` keeps a map of every distinct value of a group in one
aggregation buffer, which cannot spill. Here the work is split instead:

1. ``groupBy(group, column, value).count()`` collapses repeated values with a
   map-side partial aggregate, so a hot group or a hot value costs one row per
   map task, not one row per input row;
2. each group's range of values is cut into pieces; running sums over the pieces'
   sizes tell which pieces hold a requested position, and only the values of
   those are ranked, each piece by itself, so no task ranks a whole group;
3. each requested position p*(n-1) is located in its rank interval and the two
   neighbouring values are interpolated linearly: lo + (hi - lo) * frac.

The output has one row per (group, column) with ``n`` and one column per
probability, so it is as small as the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compoundry.operators.grouping import join_lookup


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (), name_col: str = "column") -> DataFrame:
    """Unpivot ``columns`` into (group..., name_col, value) rows; nulls are dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])
    return (
        df.select(*group_cols, F.inline(pairs))
        .withColumnRenamed("k", name_col)
        .withColumnRenamed("v", "value")
        .where(F.col("value").isNotNull())
    )


def value_counts(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """(keys..., value, weight): how many rows hold each distinct value."""
    return long_df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("weight"))


def _piece(value: str) -> Column:
    """A whole number that never falls as ``value`` grows, with 256 steps for each doubling."""
    v = F.col(value)
    steps = F.floor(F.least(F.log2(F.abs(v)), F.lit(1025.0)) * 256).cast("int") + F.lit(1100 * 256)
    return F.when(v == 0, F.lit(0)).when(v < 0, -steps).otherwise(steps)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    value: str = "value",
    weight: str = "weight",
) -> DataFrame:
    """Exact quantiles from a (keys..., value, weight) table of distinct values.

    Returns (keys..., n, <names>...). A group with no values is absent.
    """
    pieces = counts.withColumn("_piece", _piece(value))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(*keys, "_piece").agg(F.sum(weight).alias("_size")).select(
        *keys, "_piece", "_size",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_n"),
    )
    wanted = F.lit(False)
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        wanted |= (F.col("_base") <= F.ceil(pos)) & (F.floor(pos) < F.col("_base") + F.col("_size"))
    running = Window.partitionBy(*keys, "_piece").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        join_lookup(pieces, sizes.where(wanted), [*keys, "_piece"], "inner")
        .withColumn("_end", F.col("_base") + F.sum(weight).over(running))
        .withColumn("_start", F.col("_end") - F.col(weight))
    )
    aggs: list[Column] = [F.first("_n").alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        in_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        in_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        aggs.append(F.max(F.when(in_lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(in_hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_f"))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for name in names:
        vlo, vhi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append(F.when(fr == 0, vlo).otherwise(vlo + (vhi - vlo) * fr).alias(name))
    return out.select(*cols)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    group_cols: Sequence[str] = (),
    name_col: str = "column",
) -> DataFrame:
    """Exact quantiles of each of ``columns`` per group, as (group..., name_col, n, q...) rows.

    Nulls are skipped; a (group, column) with no values is absent from the output.
    """
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    keys = [*group_cols, name_col]
    counts = value_counts(long_values(df, columns, group_cols, name_col), keys)
    return quantiles_from_counts(counts, keys, probs, names)
