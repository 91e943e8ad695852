"""Finds test items inside documents: MinHash sketches by item size, then exact shingle containment."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, slices, table, tidy

WORD = re.compile(r"\w+")
BLOCK_BYTES = 8 << 20


def words_of(text: str | None) -> list[str]:
    """Lower-case words; marks and white space only separate them."""
    return WORD.findall((text or "").lower())


def _codes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` word numbers in a row; 0 where a word is unknown (number 0)."""
    n = len(ids) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    code, known = np.full(n, width, np.uint64), np.ones(n, bool)
    for k in range(width):
        part = ids[k : k + n]
        known &= part > 0
        code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return np.where(known, np.maximum(code, 1), 0)


class ItemIndex:
    """Sketches of a block of test items.

    Items are split by size, a class for each power of two. Every item of a class is sketched
    by its smallest shingle hashes, so many that a text with the wanted share of the item's
    shingles must hold one of them: one more than may be missing from the class's largest item.
    """

    def __init__(self, texts: list[str | None], width: int, containment: float):
        self.containment, self.vocabulary = containment, {}
        number = self.vocabulary.setdefault
        self.items: list[tuple[int, np.ndarray, set]] = []
        codes, owners = [], []
        for k, text in enumerate(texts):
            ids = np.array([number(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int64)
            w = min(width, len(ids))
            own = np.unique(_codes(ids, w)) if w else np.zeros(0, np.uint64)
            self.items.append((w, own, set(zip(*[ids[i:].tolist() for i in range(w)]))))
            largest = (1 << len(own).bit_length()) - 1
            sketch = own[: largest - math.ceil(containment * largest) + 1]
            codes.append(sketch)
            owners.append(np.full(len(sketch), k))
        codes, owners = np.concatenate([*codes, np.zeros(0, np.uint64)]), np.concatenate([*owners, np.zeros(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owners = codes[order], owners[order].astype(np.int64)
        self.widths = sorted({w for w, _, _ in self.items if w})

    def found_in(self, text: str) -> list[tuple[int, int, int]]:
        """(item, its shingles, those found in ``text``) for every item that ``text`` contains."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words_of(text)], np.int64)
        out = []
        for w in self.widths:
            codes = _codes(ids, w)
            codes = codes[codes > 0]
            low, high = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, side="right")
            candidates = {int(k) for a, b in zip(low[high > low], high[high > low]) for k in self.owners[a:b]}
            candidates = {k for k in candidates if self.items[k][0] == w}
            if candidates:
                own = set(zip(*[ids[i:].tolist() for i in range(w)]))
                for k in sorted(candidates):
                    wanted = self.items[k][2]
                    shared = len(wanted & own)
                    if shared >= self.containment * len(wanted) - 1e-9:
                        out.append((k, len(wanted), shared))
        return out


def contained_items(
    docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str, width: int = 5, containment: float = 0.8
) -> DataFrame:
    """(id, item, shingles, shared): documents that hold ``containment`` or more of an item's word shingles.

    Items are the queries: they are taken in blocks of about ``BLOCK_BYTES`` of text, and each
    block is held against all documents where they lie, so documents are never shuffled. An
    item of fewer than ``width`` words is one shingle; items without words, and null or empty
    texts, match nothing. Repeated rows and null ids on either side each count for themselves;
    other columns are ignored.
    """
    src = picked(docs, id=id_col, text=text_col)
    queries = picked(items, item=item_col, text=item_text_col).where("text is not null")
    kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((src, "id"), (queries, "item")))
    schema = f"id {kind}, item {item_kind}, shingles int, shared int"
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    def search(block: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((ItemIndex([r["text"] for r in block], width, containment), [r["item"] for r in block]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for b in slices(batches, "text"):
                hits = [(i, *hit) for i, t in enumerate(b.column("text")) for hit in index.found_in(t.as_py() or "")]
                if hits:
                    row, item, n, both = zip(*hits)
                    out = [b.column("id").take(pa.array(row)), pa.array([names[k] for k in item], items_type), pa.array(n, pa.int32()), pa.array(both, pa.int32())]
                    yield pa.RecordBatch.from_arrays(out, ["id", "item", "shingles", "shared"])

        return src.mapInArrow(tidy(run), schema)

    from pyspark.sql.pandas.types import to_arrow_type

    items_type = to_arrow_type(queries.schema["item"].dataType)
    found = None
    for k in range(blocks):
        part = search(queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect())
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    found = contained_items(table(spark, root, "documents"), "doc_id", "text", table(spark, root, "benchmark"), "item_id", "text")
    return found.select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "shingles", "shared", (F.col("shared") / F.col("shingles")).alias("containment")
    )
