"""A text-quality classifier: a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import give_back, picked, slices, table, tidy, without

#: Byte classes whose shares of the text are features.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r",
    "line": b"\n",
    "stop": b".,;:?'\"-()",
    "shout": b"!",
    "rule": b"|_=/\\<>{}[]~^",
    "symbol": b"#$%&*@+",
    "above": bytes(range(128, 256)),
}
FEATURES = [*BYTE_CLASSES, "log_bytes", "word_bytes", "new_words", "new_lines", "line_words", "doubled", "common_word"]
_CLASS_OF = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], float)


def features(text: bytes) -> list[float]:
    """The features of a UTF-8 text, in the order of ``FEATURES``; an empty text has zeros."""
    if not text:
        return [0.0] * len(FEATURES)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    counts = Counter(words)
    return [
        *shares.tolist(),
        float(np.log1p(len(text))),
        sum(map(len, words)) / n,
        len(counts) / n,
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
        sum(map(eq, words, words[1:])) / n,
        max(counts.values(), default=0) / n,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables by feature bin: one for each feature, one for each chosen pair of features."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    grids: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row: the sum of one table entry for each term."""
        bins = binned(x, self.edges)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(1)
        for grid, (a, b) in zip(self.grids, self.pairs):
            total += grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def _leaf(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    return gradient / (weight + ridge)


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 if none gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
    k = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[k]), k + 1) if len(gain) and gain[k] > 0 else (0.0, 0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Leaf values by bin of a tree with up to ``leaves`` leaves over one feature."""
    cuts = [0, len(g)]
    for _ in range(leaves - 1):
        gain, at = max((lambda f: (f[0], a + f[1] if f[1] else 0))(_best_cut(g[a:b], h[a:b], ridge)) for a, b in zip(cuts, cuts[1:]))
        if not at:
            break
        cuts = sorted([*cuts, at])
    out = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum(), ridge)
    return out


def _quarter_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and leaf values by pair of bins of the best tree that cuts each of two features once."""
    parts = []
    for m in (g, h):
        c = np.cumsum(np.cumsum(m, 0), 1)
        nw, n, w = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        parts.append((nw, n - nw, w - nw, c[-1, -1] - n - w + nw))
    gain = sum(a**2 / (b + ridge) for a, b in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [_leaf(a[i, j], b[i, j], ridge) for a, b in zip(*parts)]
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, pairs: int = 8, rounds: int = 150, rate: float = 0.15, leaves: int = 3, ridge: float = 5.0) -> AdditiveModel:
    """The model for features ``x`` and labels ``y`` (0 or 1).

    Round after round every feature in turn gets a shallow tree that fits what the model so
    far leaves over, added to the feature's table. The ``pairs`` pairs of features that then
    explain most of the rest get tables of their own in the same way. Without rows, or with
    one label only, every score is that label's (smoothed) share.
    """
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for k in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], bins)), [], np.zeros((0, bins, bins)))
    if not 0 < y.sum() < len(y):
        return model
    at, total = binned(x, edges), np.full(len(y), model.base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(x.shape[1]):
            g, h = (np.bincount(at[:, k], v, bins) for v in rest())
            step = rate * _shallow_tree(g, h, leaves, ridge)
            model.single[k] += step
            total += step[at[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(at[:, a] * bins + at[:, b], v, bins * bins).reshape(bins, bins) for v in rest())

    gains = {(a, b): _quarter_tree(*grid(a, b), ridge)[0] for a, b in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.grids = np.zeros((len(model.pairs), bins, bins))
    for _ in range(rounds // 3):
        for k, (a, b) in enumerate(model.pairs):
            step = rate * _quarter_tree(*grid(a, b), ridge)[1]
            model.grids[k] += step
            total += step[at[:, a], at[:, b]]
    return model


def _with_features(docs: DataFrame, keep: str) -> DataFrame:
    """``keep`` (a column) and the features of every ``text``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            x = np.array([features(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in b.column("text")])
            rows = pa.FixedSizeListArray.from_arrays(x.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(keep), rows], [keep, "x"])

    return docs.select(keep, "text").mapInArrow(tidy(measured), f"{keep} {docs.schema[keep].dataType.simpleString()}, x array<double>")


def held_out(ids) -> F.Column:
    """Rows that no model learns from: a fifth, by the CRC-32 of the id's text."""
    return F.crc32(ids.cast("string").cast("binary")) % 5 == 0


def trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = 20000) -> AdditiveModel:
    """A model learnt from ``rows`` labelled rows at most, drawn by a hash of their ids.

    Only this bounded sample's features reach Spark's driver. Held-out rows and rows with a
    null id, a null label or a label other than 0 and 1 are left out.
    """
    known = picked(labels, id=id_col, label=label_col).where("id is not null and label in (0, 1)")
    sample = known.where(~held_out(F.col("id"))).orderBy(F.xxhash64("id"), "label").limit(rows)
    texts = picked(docs, id=id_col, text=text_col).join(F.broadcast(sample), "id").select("label", "text")
    found = _with_features(texts, "label").toPandas()
    x = np.stack(found["x"].to_numpy()) if len(found) else np.zeros((0, len(FEATURES)))
    order = np.lexsort([*x.T, found["label"].to_numpy()])  # the same model whatever order the rows came in
    return fit(x[order], found["label"].to_numpy(float)[order])


def scored_rows(docs: DataFrame, model: AdditiveModel, text_col: str) -> DataFrame:
    """``docs`` (all columns) with ``score``, the probability of label 1 from the text alone.

    Null and empty texts get the model's score for an empty text. Repeated rows and nulls in
    other columns come back as given; an empty table gives an empty one; a column that is
    already called ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            x = np.array([features(bytes(t) if t is not None else b"") for t in part]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x))
        give_back()

    kept = without(docs, "score")
    return kept.withColumn("score", judged(F.col(f"`{text_col}`").cast("binary")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones; 0.3 or more is accepted."""
    docs = table(spark, root, "documents")
    model = trained(docs, table(spark, root, "labels"), "doc_id", "text", "quality")
    return scored_rows(docs, model, "text").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
