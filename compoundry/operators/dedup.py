"""Keep-first deduplication in an explicit order.

``dropDuplicates`` keeps an arbitrary row. Here the first row of each key is
the minimum of a struct that starts with the order columns, taken by a grouped
aggregate: Spark reduces each key on the map side before the shuffle, so a key
that holds a third of all rows still moves one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one key): the row first in ``order_cols``.

    The order columns must identify a row's content (rows equal in them are
    copies), and must never be null. Columns keep their order and types.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in [*order_cols, *rest]])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*").select(*df.columns)


def keep_first_of_both(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], part: str, whole: str) -> DataFrame:
    """The rows that ``keep_first`` keeps of a part of ``df`` or of the whole, each row once, from one shuffle.

    The boolean column ``part``, never null, marks the rows of the part. In the result it tells which
    rows are kept for the part, and the new boolean column ``whole`` which are kept for the whole.
    """
    columns = [c for c in df.columns if c != part]
    rest = [c for c in columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in [*order_cols, *rest]])
    firsts = df.groupBy(*keys).agg(F.min(F.when(F.col(part), packed)).alias("_in"), F.min(F.when(~F.col(part), packed)).alias("_out"))
    inside_leads = F.col("_in").isNotNull() & (F.col("_out").isNull() | (F.col("_in") <= F.col("_out")))
    candidates = F.array(
        F.struct(F.col("_in").alias("_first"), F.col("_in").isNotNull().alias(part), inside_leads.alias(whole)),
        F.struct(F.col("_out").alias("_first"), F.lit(False).alias(part), (~inside_leads & F.col("_out").isNotNull()).alias(whole)),
    )
    kept = firsts.select(*keys, F.inline(candidates)).where(F.col(part) | F.col(whole))
    return kept.select(*keys, "_first.*", part, whole).select(*columns, part, whole)


def first_positions(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], prefix: str = "first_") -> DataFrame:
    """(keys..., first_<order cols>...): the position of the first row of each key."""
    packed = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_p")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_p.{c}").alias(f"{prefix}{c}") for c in order_cols]
    )
