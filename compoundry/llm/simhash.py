"""Near-duplicate texts by SimHash fingerprints, compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.cells import cell_spans, dealt_into_cells, whole_cells
from compoundry.llm.components import connected_components, merge_labels
from compoundry.llm.frames import cut, keyed, picked, slices, table, tidy

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
PLANES_AT_ONCE = 8


def fingerprint(text: bytes, width: int, seed: int) -> int:
    """The SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased; a shingle is
    ``width`` words joined by a space, repeats count. Fewer words make one shingle, none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - width + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, stops)], ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int, seed: int = 42) -> DataFrame:
    """(id, print) of every row; ``print`` holds the 64 bits as a signed long."""
    src = picked(docs, id=id_col, text=text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width, seed) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    return src.mapInArrow(tidy(hashed), f"id {src.schema['id'].dataType.simpleString()}, print long")


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, spread bit by bit over ``counters``, is over ``radius``."""
    over, same = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same &= counters[k]
        else:
            over |= same & counters[k]
            same &= ~counters[k]
    return over


def close_lanes(prints: np.ndarray, first: np.ndarray, end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), ``first[i] <= j < end[i]``, whose fingerprints differ in ``radius`` bits or fewer.

    Bit b of 64 neighbouring fingerprints lies in one word of plane b. A row is compared
    with 64 others at once: the words of differing bits are added into bitwise counters
    with carry-save steps, and a block is left as soon as all its 64 counts exceed the radius.
    """
    n = len(prints)
    bits = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    width = (radius + PLANES_AT_ONCE).bit_length()
    row, word = np.arange(n), first // 64
    while True:
        open_ = word * 64 < end[row]
        row, word = row[open_], word[open_]
        if not len(row):
            return
        low = np.maximum(first[row] - word * 64, 0).astype(np.uint64)
        high = np.minimum(end[row] - word * 64, 64)
        wanted = (ALL << low) & np.where(high == 64, ALL, (np.uint64(1) << (high % 64).astype(np.uint64)) - np.uint64(1))
        r, w, gone, counters = row, word, ~wanted, [np.zeros(len(row), np.uint64) for _ in range(width)]
        for b in range(64):
            carry = planes[b][w] ^ (np.uint64(0) - (prints[r] >> np.uint64(b) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            if b % PLANES_AT_ONCE == PLANES_AT_ONCE - 1:
                gone = gone | _exceeds(counters, radius)
                alive = gone != ALL
                r, w, gone, counters = r[alive], w[alive], gone[alive], [c[alive] for c in counters]
                if not len(r):
                    break
        if len(r):
            hit, lane = np.nonzero(np.unpackbits((~gone).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield r[hit], w[hit] * 64 + lane
        word = word + 1


def simhash_components(prints: DataFrame, radius: int, tile: int = 4096) -> DataFrame:
    """(print, component) for every distinct fingerprint of ``prints`` (print long).

    Two fingerprints link at ``radius`` differing bits or fewer. Cut into radius + 1
    blocks, such a pair agrees in one block whole, so only fingerprints with an equal
    block are compared, and no link is lost. Components are named by a member fingerprint.
    """
    distinct = prints.select("print").distinct()
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1 if b - a < 64 else -1) for a, b in zip(edges, edges[1:])]
    rows = distinct.select("print", F.posexplode(F.array(*blocks)).alias("block", "bits"))
    cell = ["block", "bits", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, at in whole_cells(batches, cell):
            own = t.column("print").to_numpy()
            first, end = cell_spans(t, at)
            labels = np.arange(len(own))
            for i, j in close_lanes(own.view(np.uint64), first, end, radius):
                labels = merge_labels(labels, i, j)
            more = labels != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[more]), pa.array(own[labels[more]])], ["a", "b"])

    links = dealt_into_cells(rows, ["block", "bits"], "print", tile).mapInArrow(tidy(linked), "a long, b long")
    roots = connected_components(links)
    return distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("component")
    )


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(id, print, component_id) of every row of ``docs``; ids are whole numbers.

    ``component_id`` is the smallest id reachable over links between fingerprints with at
    most ``radius`` differing bits, the row's own included. Null and empty texts have
    fingerprint 0 and link like any other; repeated rows come back as often as they are
    given; null ids count as no id (a component of such rows alone has a null
    component_id); an empty table gives an empty one; other columns are ignored.
    """
    prints = cut(fingerprints(docs, id_col, text_col, width, seed))
    first = prints.groupBy("print").agg(F.min("id").alias("least"))
    named = first.join(simhash_components(prints, radius), "print")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = cut(named.join(least, "component").select("print", "component_id"))
    return prints.join(ids, "print").select("id", "print", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, 2 differing bits at most."""
    found = near_duplicates(table(spark, root, "documents"), "doc_id", "text", width=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str, text_col: str, width: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` (all columns), one row of each near-duplicate group: that of the smallest id.

    Of several rows with that id one stays. Rows are told apart by a key of their own, so rows of
    different groups all stay if their ids are equal or null; ids go before null.
    """
    rows = keyed(docs)
    own = F.col(f"c{docs.columns.index(id_col)}")
    order = F.struct(own.isNull().alias("none"), own.alias("id"), F.col("row_key").alias("row_key"))
    texts = rows.select(order.alias("id"), F.col(f"c{docs.columns.index(text_col)}").alias("text"))
    prints = cut(fingerprints(texts, "id", "text", width, seed))
    first = prints.groupBy("print").agg(F.min("id").alias("least"))
    chosen = first.join(simhash_components(prints, radius), "print").groupBy("component").agg(F.min("least").alias("least"))
    return rows.join(cut(chosen.select("least.row_key")), "row_key", "left_semi").drop("row_key").toDF(*docs.columns)
