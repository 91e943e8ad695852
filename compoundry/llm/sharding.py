"""A uniform shuffle into shards of exact size, planned as a matrix of row counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from compoundry.llm.frames import cut, table, without

EXACT_BELOW = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good.

    numpy draws this up to a population of 10^9; beyond it the normal
    approximation is used, kept within the possible range.
    """
    if good + bad < EXACT_BELOW:
        return int(rng.hypergeometric(good, bad, n)) if n else 0
    total = good + bad
    mean = n * good / total
    spread = (mean * (bad / total) * ((total - n) / max(1, total - 1))) ** 0.5
    return int(min(good, n, max(0, n - bad, round(rng.normal(mean, spread)))))


def _split(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows spread over lanes with ``room`` free places, as drawing places without return does."""
    total = int(room.sum())
    if total < EXACT_BELOW:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    out = np.zeros_like(room)
    for k, free in enumerate(room.tolist()):
        total -= free
        out[k] = _draw(rng, free, total, n)
        n -= int(out[k])
    return out


def matrix_row(counts: np.ndarray, room: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Row ``part`` of the communication matrix: how many of its rows go to each lane.

    The matrix has the row sums ``counts`` and the column sums ``room``, distributed as
    in a uniform shuffle. It is never built whole: the parts are halved again and again, the
    places split between the halves by a draw that depends on the halving alone, so every
    task finds its own row in as many draws as the parts can be halved.
    """
    low, high, ends = 0, len(counts), np.append(0, np.cumsum(counts))
    while high - low > 1:
        mid = (low + high) // 2
        left = _split(np.random.default_rng([seed, low, high]), room, int(ends[mid] - ends[low]))
        low, high, room = (low, mid, left) if part < mid else (mid, high, room - left)
    return room


def lane_sizes(rows: int, shards: int, lane_rows: int, most_lanes: int = 1 << 16) -> tuple[np.ndarray, int]:
    """Exact sizes of all lanes, shard by shard, and the lanes in a shard.

    Shard sizes differ by one at most. A shard is cut into lanes of about ``lane_rows`` so
    that no task holds a whole shard; the lanes of all shards are ``most_lanes`` at most.
    """
    lanes = max(1, min(-(-rows // (shards * lane_rows)), most_lanes // shards))
    sizes = [rows // shards + (s < rows % shards) for s in range(shards)]
    return np.array([n // lanes + (k < n % lanes) for n in sizes for k in range(lanes)], np.int64), lanes


def shuffled_into_shards(df: DataFrame, shards: int, seed: int = 11, lane_rows: int = 4096, repeatable: bool = False) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard from 0.

    Every assignment of rows to places is equally likely, and shard sizes differ by one at
    most. Each input partition is given its exact number of rows for every lane, deals its
    rows out in random order, and each lane is put in random order again after the exchange.
    Contents don't matter: nulls, ties and repeated rows are rows like any other. Columns
    already called ``shard`` or ``slot`` are replaced; an empty table gives an empty one.

    The input is read twice and must give the same partitions each time. Files do; set
    ``repeatable`` for them. Anything else is written to the checkpoint folder first.
    """
    df = without(df, "shard", "slot")
    names = df.columns
    plain = df.toDF(*[f"c{i}" for i in range(len(names))])
    plain = plain if repeatable else cut(plain)
    found = {r[0]: r[1] for r in plain.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    counts = np.array([found.get(p, 0) for p in range(max(found, default=-1) + 1)], np.int64)
    room, lanes = lane_sizes(int(counts.sum()), shards, lane_rows)

    @F.pandas_udf("lane int, turn long")
    def place(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lane = turn = None
        for at in ids:
            at = at.to_numpy()  # a row's partition, and its place there in the low 33 bits
            if len(at) and lane is None:
                part = int(at[0]) >> 33
                rng = np.random.default_rng([seed, part, len(counts)])
                row = matrix_row(counts, room, part, seed)
                lane = rng.permutation(np.repeat(np.arange(len(room), dtype=np.int32), row))
                turn = rng.integers(0, 1 << 62, len(lane))
            rows = at & ((1 << 33) - 1)
            yield pd.DataFrame({"lane": lane[rows], "turn": turn[rows]} if len(at) else {"lane": [], "turn": []})

    total = int(counts.sum())
    size = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    k = F.col("to.lane") % lanes
    before = k * F.floor(size / lanes) + F.least(k, size % lanes)
    return (
        plain.withColumn("to", place(F.monotonically_increasing_id()))
        .withColumn("turn", F.row_number().over(Window.partitionBy("to.lane").orderBy("to.turn")) - 1)
        .withColumn("shard", F.floor(F.col("to.lane") / lanes).cast("int"))
        .select(*[F.col(c) for c in plain.columns], "shard", (before + F.col("turn")).cast("long").alias("slot"))
        .toDF(*names, "shard", "slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    dealt = shuffled_into_shards(table(spark, root, "documents"), 40, repeatable=True)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
