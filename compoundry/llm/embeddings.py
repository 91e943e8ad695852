"""Near-duplicate vectors: random-hyperplane hashing, exact cosine, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.cells import cell_spans, dealt_into_cells, whole_cells
from compoundry.llm.components import connected_components, merge_labels
from compoundry.llm.frames import cut, picked, table

ROWS_AT_ONCE = 256


def hash_plan(n: int, min_cosine: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """(bits, tables): bits so that a bucket holds about ``bucket_rows`` of ``n`` vectors, and
    as many tables as make a pair exactly at ``min_cosine`` meet with probability ``recall``."""
    bits = min(62, max(0, math.ceil(math.log2(max(1, n) / bucket_rows))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _codes(batches: Iterator[pa.RecordBatch], bits: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Adds to every vector its bucket in each table: the signs against ``bits`` random directions."""
    weights = 1 << np.arange(bits, dtype=np.int64)
    for b in batches:
        vectors, out = b.column("vector"), np.zeros((b.num_rows, tables), np.int64)
        dims = b.column("dim").to_numpy()
        for d in np.unique(dims):
            rows = np.flatnonzero(dims == d)
            x = vectors.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), d)
            planes = np.random.default_rng([seed, d]).standard_normal((d, tables * bits))
            for i in range(0, len(rows), 4096):
                signs = (x[i : i + 4096] @ planes > 0).reshape(-1, tables, bits) if bits else np.zeros((1, tables, 0), bool)
                out[rows[i : i + 4096]] = signs @ weights
        codes = pa.ListArray.from_arrays(np.arange(b.num_rows + 1, dtype=np.int32) * tables, out.ravel())
        yield pa.RecordBatch.from_arrays([*b.columns, codes], [*b.schema.names, "codes"])


def _cell_links(x: np.ndarray, codes: np.ndarray, at_table: np.ndarray, first: np.ndarray, end: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of one cell with a cosine of ``min_cosine`` or more that no earlier table brings together."""
    norms = np.sqrt(np.einsum("ij,ij->i", x, x))
    for a in range(0, len(x), ROWS_AT_ONCE):
        rows = np.arange(a, min(len(x), a + ROWS_AT_ONCE))
        low = int(first[rows].min())
        cosine = (x[rows] @ x[low:].T) / norms[rows, None] / norms[None, low:]
        column = np.arange(low, len(x))
        i, j = np.nonzero((cosine >= min_cosine) & (column >= first[rows, None]) & (column < end[rows, None]))
        i, j = rows[i], column[j]
        for k in range(0, len(i), 1 << 18):
            p, q = i[k : k + (1 << 18)], j[k : k + (1 << 18)]
            new = ~((codes[p] == codes[q]) & (np.arange(codes.shape[1]) < at_table[p, None])).any(1)
            yield p[new], q[new]


def cosine_links(
    vectors: DataFrame, id_col: str, vector_col: str, min_cosine: float = 0.9, recall: float = 0.98, bucket_rows: int = 1024, tile: int = 4096, seed: int = 7
) -> DataFrame:
    """(id, n_links, component_id) of every row of ``vectors``; ids are whole numbers.

    Links are pairs with a cosine of ``min_cosine`` or more in double precision. Pairs are
    searched for in the buckets of several hash tables, whose number grows with the table so
    that a pair right at the limit is found with probability ``recall`` and closer ones more
    surely; every pair found is checked exactly. Equal vectors are compared once and counted
    as often as they occur. Vectors that are null, empty, zero or hold null or non-finite
    components, and vectors of different lengths, link with nothing. Repeated rows are
    vectors of their own; a null id counts as no id in ``component_id``; an empty table gives
    an empty one; other columns are ignored.
    """
    src = picked(vectors, id=id_col, vector=vector_col).withColumn("vector", F.col("vector").cast("array<double>"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    distinct = cut(
        src.where(usable).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("key"), "vector", "least", "copies", F.size("vector").alias("dim"))
    )
    bits, tables = hash_plan(distinct.count(), min_cosine, recall, bucket_rows)
    schema = "key long, vector array<double>, copies long, dim int, codes array<long>"
    coded = distinct.select("key", "vector", "copies", "dim").mapInArrow(lambda b: _codes(b, bits, tables, seed), schema)
    rows = coded.select("*", F.posexplode("codes").alias("table", "code"))
    bucket = ["dim", "table", "code"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, at in whole_cells(batches, [*bucket, "low", "high"]):
            key, copies, at_table = (t.column(c).to_numpy() for c in ("key", "copies", "table"))
            first, end = cell_spans(t, at)
            found, labels = np.zeros(len(key), np.int64), np.arange(len(key))
            for a, b in zip(at, at[1:]):
                cell = t.slice(a, b - a).combine_chunks()
                x = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(b - a, -1)
                codes = cell.column("codes").combine_chunks().flatten().to_numpy().reshape(b - a, -1)
                for i, j in _cell_links(x, codes, at_table[a:b], first[a:b] - a, end[a:b] - a, min_cosine):
                    np.add.at(found, i + a, copies[j + a])
                    np.add.at(found, j + a, copies[i + a])
                    labels = merge_labels(labels, i + a, j + a)
            some = found > 0
            yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(found[some]), pa.array(key[labels[some]])], ["key", "found", "root"])

    links = cut(dealt_into_cells(rows, bucket, "key", tile).mapInArrow(linked, "key long, found long, root long"))
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    named = (
        distinct.join(links.groupBy("key").agg(F.sum("found").alias("found")), "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select("vector", "least", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root"))
    )
    named = cut(named)
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    known = named.join(least, "root").select("vector", "n_links", "component_id")
    return src.where(usable).join(known, "vector").select("id", "n_links", "component_id").union(
        src.where(~usable).select("id", F.lit(0).cast("long"), F.col("id").cast("long"))
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.9."""
    found = cosine_links(table(spark, root, "embeddings"), "vec_id", "embedding", min_cosine=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
