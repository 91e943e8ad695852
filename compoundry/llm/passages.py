"""Removes passages that an earlier document holds too, found by sorting suffixes in buckets.

Two equal strings of ``length`` bytes hold the same k-grams, so the smallest k-gram hash of both
lies at the same place in them. These places are the cover sample: like a difference cover,
it meets any two equal strings at a common offset, but its members are chosen by content and
are far fewer. Suffixes fall into buckets by the k-gram at their sample place; a bucket is
sorted at a time, and the ranks of the sample settle which suffixes can tie at all.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import give_back, picked, slices, small_batches, table, text_buffer, tidy
from compoundry.session import materialize

GRAM = 12
BUCKET_BYTES = 24 << 20
HOT_BYTES = 96 << 20
PACKED_BYTES = 12 << 20
SORTED_AT_ONCE = 1 << 19
ODD = np.uint64(0x9E3779B97F4A7C15)
ROOT = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(ROOT), -1, 1 << 64))


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every place as a number; ``data`` has eight bytes of padding."""
    return np.ndarray((len(data) - 8,), "<u8", data, 0, (1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * ODD
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def gram_hashes(data: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at the places ``at``, or at every place."""
    w = words_at(data)
    return _mixed(_mixed(w[: len(w) - GRAM + 8][at]) ^ w[GRAM - 8 :][at]) if len(w) >= GRAM else np.zeros(0, np.uint64)


class RangeHashes:
    """Hashes of byte ranges of ``data``, all from one running sum."""

    def __init__(self, data: np.ndarray):
        w = words_at(data)
        powers = np.ones(len(w) + 1, np.uint64)
        powers[1:] = ROOT
        self.sums = np.zeros(len(w) + 1, np.uint64)
        np.cumsum(_mixed(w) * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of every range [start, end) of eight bytes or more."""
        return (self.sums[end - 7] - self.sums[start]) * self.back[start]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, in a row."""
    first = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)


def sampled(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same sample place: text, first suffix, number of suffixes, place.

    ``data`` is padded; a suffix counts if ``length`` bytes of its text follow.
    """
    window = length - GRAM + 1
    hashes = gram_hashes(data)
    if len(hashes) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    # The place is kept in the low half, so the leftmost of equal hashes wins.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(hashes) - window + 1], low[window - span :][: len(hashes) - window + 1])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - length + 1, 0)
    start = ranges(offsets[:-1], counts)
    text = np.repeat(np.arange(len(sizes)), counts)
    new = np.ones(len(start), bool)
    new[1:] = (place[start[1:]] != place[start[:-1]]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], start[first], np.diff(np.append(first, len(start))), place[start[first]]


def _spans(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of what suffixes of ``length`` bytes cover; suffixes that follow each other are one span."""
    if not len(doc):
        return doc, start, start
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], start[last] + length


def _batch(kind: str, doc: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray | None = None) -> pa.RecordBatch:
    n = len(doc)
    code = np.zeros(n, np.int64) if code is None else code.view(np.int64)
    columns = [pa.array([kind] * n, pa.string()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(code)]
    return pa.RecordBatch.from_arrays(columns, ["kind", "doc", "start", "end", "code"])


def _packed(codec: pa.Codec, values: np.ndarray) -> bytes:
    """Compressed steps between numbers, byte by byte of significance so that like bytes stand together."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return codec.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), -1).T).tobytes(), asbytes=True)


def _packed_bytes(codec: pa.Codec, values: np.ndarray) -> bytes:
    """Compressed numbers below 256."""
    return codec.compress(values.astype(np.uint8).tobytes(), asbytes=True)


def _unpacked_bytes(codec: pa.Codec, data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(codec.decompress(data, n), np.uint8).astype(np.int64)


def _unpacked(codec: pa.Codec, data: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(codec.decompress(data, n * 8), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(8, n).T).view(np.int64).ravel())


class _Runs:
    """Runs of suffixes with the bytes they need: ``raw`` holds those of all runs in a row."""

    def __init__(self, doc: np.ndarray, at: np.ndarray, count: np.ndarray, place: np.ndarray, raw: np.ndarray, length: int):
        self.doc, self.at, self.count, self.place, self.raw, self.length = doc, at, count, place, raw, length
        self.size = count + length - 1
        self.start = np.cumsum(self.size) - self.size

    @classmethod
    def joined(cls, parts: list[_Runs]) -> _Runs:
        columns = [np.concatenate([getattr(p, c) for p in parts]) for c in ("doc", "at", "count", "place", "raw")]
        return cls(*columns, parts[0].length)

    def only(self, rows: np.ndarray) -> _Runs:
        raw = self.raw[ranges(self.start[rows], self.size[rows])]
        return _Runs(self.doc[rows], self.at[rows], self.count[rows], self.place[rows], raw, self.length)

    def padded(self) -> np.ndarray:
        return np.append(self.raw, np.zeros(16, np.uint8))

    def grams(self) -> np.ndarray:
        """The hash of each run's sample string."""
        return gram_hashes(self.padded(), self.start + self.place)

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, place in the document and place in ``raw`` of every suffix."""
        return np.repeat(self.doc, self.count), ranges(self.at, self.count), ranges(self.start, self.count)


PACKED = pa.schema([("bucket", pa.int64()), ("n", pa.int32()), ("size", pa.int32()), *[(c, pa.binary()) for c in ("raw", "doc", "at", "count", "place")]])


def _runs_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[_Runs, np.ndarray]]:
    """All runs of the texts, gathered until they hold about ``PACKED_BYTES``, and a hash of each run's bytes."""
    parts, hashes, size = [], [], 0
    for batch in slices(batches, "text", 1 << 18):
        ids = batch.column("id").to_numpy()
        data, offsets = text_buffer(batch.column("text"))
        data = np.append(data, np.zeros(16, np.uint8))
        text, start, count, place = sampled(data, offsets, length)
        if len(text):
            raw = data[ranges(start, count + length - 1)]
            parts.append(_Runs(ids[text], start - offsets[text], count, place - start, raw, length))
            hashes.append(RangeHashes(data).of(start, start + count + length - 1) ^ _mixed(count.astype(np.uint64)))
            size += len(raw)
        if size > PACKED_BYTES:
            yield _Runs.joined(parts), np.concatenate(hashes)
            parts, hashes, size = [], [], 0
    if parts:
        yield _Runs.joined(parts), np.concatenate(hashes)


def dealt_suffixes(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packs runs of suffixes for the bucket of their sample string.

    Of runs that are equal to the last byte only those of the smallest document go out for
    comparison; for the others the answer is known, and their spans travel along, as rows
    without ``raw``.
    """
    codec = pa.Codec("zstd", 6)
    for runs, same in _runs_of(batches, length):
        order = np.lexsort((runs.doc, same))
        head = np.append(True, same[order][1:] != same[order][:-1])
        known = np.zeros(len(order), bool)
        known[order] = runs.doc[order] > runs.doc[order][head][np.cumsum(head) - 1]
        rows = []
        if known.any():
            doc, a = runs.doc[known], runs.at[known]
            b = a + runs.size[known]
            new = np.append(True, (doc[1:] != doc[:-1]) | (a[1:] > b[:-1]) | (a[1:] < a[:-1]))
            last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
            spans = {"doc": doc[new], "at": a[new], "count": b[last]}
            rows.append({"bucket": int(doc[0]) % buckets, "n": int(new.sum()), "size": 0} | {c: _packed(codec, v) for c, v in spans.items()})
        bucket = (_mixed(runs.grams()) % np.uint64(buckets)).astype(np.int64)
        keep = np.flatnonzero(~known)
        keep = keep[np.argsort(bucket[keep], kind="stable")]
        cuts = np.append(np.flatnonzero(np.diff(bucket[keep], prepend=-1)), len(keep))
        for a, b in zip(cuts, cuts[1:]):
            own = runs.only(keep[a:b])
            row = {"bucket": int(bucket[keep[a]]), "n": int(b - a), "size": len(own.raw), "raw": codec.compress(own.raw.tobytes(), asbytes=True)}
            row |= {c: _packed(codec, getattr(own, c)) for c in ("doc", "at")}
            rows.append(row | {c: _packed_bytes(codec, getattr(own, c)) for c in ("count", "place")})
        for k in range(0, len(rows), 32):
            yield pa.RecordBatch.from_pylist(rows[k : k + 32], PACKED)


class _Bucket:
    """The runs of one bucket, gathered until the bucket ends."""

    def __init__(self):
        self.parts, self.size, self.limit, self.hot = [], 0, HOT_BYTES, np.zeros(0, np.uint64)

    def add(self, runs: _Runs) -> Iterator[pa.RecordBatch]:
        """Takes runs in; sends the suffixes of very frequent sample strings on as ``open`` rows.

        Those are compared by their own hashes, so what is kept here stays bounded however
        often one string occurs.
        """
        if len(self.hot):
            runs = yield from self.passed_on(runs)
        self.parts.append(runs)
        self.size += len(runs.raw)
        if self.size > self.limit:
            runs = _Runs.joined(self.parts)
            names, n = np.unique(runs.grams(), return_counts=True)
            self.hot = np.union1d(self.hot, names[n * 16 > len(runs.doc)])
            self.parts = [(yield from self.passed_on(runs))]
            self.size = len(self.parts[0].raw)
            self.limit = max(self.limit, 2 * self.size)

    def passed_on(self, runs: _Runs) -> Generator[pa.RecordBatch, None, _Runs]:
        hot = np.isin(runs.grams(), self.hot)
        for rows in np.array_split(np.flatnonzero(hot), 1 + int(runs.count[hot].sum()) // SORTED_AT_ONCE):
            if len(rows):
                own = runs.only(rows)
                doc, at, place = own.suffixes()
                yield _batch("open", doc, at, at + own.length, RangeHashes(own.padded()).of(place, place + own.length))
        return runs.only(np.flatnonzero(~hot))

    def settled(self) -> Iterator[pa.RecordBatch]:
        """Sorts the bucket and yields what suffixes of earlier documents cover."""
        runs = _Runs.joined(self.parts) if self.parts else None
        self.parts = []
        if runs is None or not len(runs.doc):
            return
        # Rank of the sample strings: suffixes tie only within a rank that several documents share.
        gram = runs.grams()
        order = np.argsort(gram, kind="stable")
        head = np.flatnonzero(np.append(True, gram[order][1:] != gram[order][:-1]))
        shared = np.minimum.reduceat(runs.doc[order], head) < np.maximum.reduceat(runs.doc[order], head)
        sizes = np.diff(np.append(head, len(order)))
        tied = order[np.repeat(shared, sizes)]
        # Whole ranks at a time, about SORTED_AT_ONCE suffixes.
        rank = np.repeat(np.arange(int(shared.sum())), sizes[shared])
        block = np.cumsum(runs.count[tied]) // SORTED_AT_ONCE
        ends = np.append(np.flatnonzero(np.diff(rank)) + 1, len(tied)) if len(tied) else np.zeros(0, np.int64)
        ends = ends[np.append(np.diff(block[ends - 1]) > 0, True)] if len(ends) else ends
        for a, b in zip(np.append(0, ends), ends):
            yield _covered(runs.only(np.sort(tied[a:b])))


def _covered(runs: _Runs) -> pa.RecordBatch:
    """Spans that equal suffixes of smaller documents cover, among runs that hold all suffixes of their ranks."""
    doc, at, place = runs.suffixes()
    raw = runs.padded()
    code = RangeHashes(raw).of(place, place + runs.length)
    order = np.argsort(code, kind="stable")
    new = np.append(True, code[order][1:] != code[order][:-1])
    least = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    group = np.cumsum(new) - 1
    late = np.flatnonzero(doc[order] > least[group])
    # Equal hashes are confirmed byte by byte against a suffix of the smallest document.
    holder = np.zeros(len(least), np.int64)
    best = np.flatnonzero(doc[order] == least[group])
    holder[group[best]] = place[order[best]]
    mine, other, words = place[order[late]], holder[group[late]], words_at(raw)
    equal = np.ones(len(late), bool)
    for k in [*range(0, runs.length - 8, 8), runs.length - 8]:
        equal &= words[mine + k] == words[other + k]
    hit = np.sort(order[late[equal]])
    return _batch("span", *_spans(doc[hit], at[hit], runs.length))


def sorted_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Covered spans from packed runs that come sorted by bucket; ``open`` rows still wait for comparison."""
    codec, bucket, at = pa.Codec("zstd", 6), None, None
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            doc, start = (_unpacked(codec, row[c], row["n"]) for c in ("doc", "at"))
            if row["raw"] is None:
                yield _batch("span", doc, start, _unpacked(codec, row["count"], row["n"]))
                continue
            if row["bucket"] != at:
                if bucket:
                    yield from bucket.settled()
                bucket, at = _Bucket(), row["bucket"]
            raw = np.frombuffer(codec.decompress(row["raw"], row["size"]), np.uint8)
            count, place = (_unpacked_bytes(codec, row[c], row["n"]) for c in ("count", "place"))
            yield from bucket.add(_Runs(doc, start, count, place, raw, length))
    if bucket:
        yield from bucket.settled()


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = 50) -> DataFrame:
    """(doc, start, end): the bytes of each text covered by strings of ``length`` bytes of documents with a smaller id.

    Ids are whole numbers; ``length`` is 32 to 200. Spans of a document may overlap.
    """
    src = picked(docs, id=id_col, text=text_col).where("id is not null and octet_length(text) >= {}".format(length)).withColumn("id", F.col("id").cast("long"))
    size = src.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(16, 4 * size // BUCKET_BYTES)
    schema = "bucket long, n int, size int, raw binary, doc binary, at binary, count binary, place binary"
    packed = src.mapInArrow(tidy(lambda b: dealt_suffixes(b, length, buckets)), schema)
    packed = packed.repartition("bucket").sortWithinPartitions("bucket")
    with small_batches(docs.sparkSession):
        found = materialize(packed.mapInArrow(tidy(lambda b: sorted_buckets(b, length)), "kind string, doc long, start int, end int, code long"), "spans")
    open_ = found.where("kind = 'open'")
    least = open_.groupBy("code").agg(F.min("doc").alias("least"))
    late = open_.join(least, "code").where("doc > least")
    return found.where("kind = 'span'").select("doc", "start", "end").union(late.select("doc", "start", "end"))


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans (start, end), with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in spans:
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the characters of UTF-8 ``text`` that they only hold a part of."""
    inside = lambda k: k < len(text) and text[k] & 0xC0 == 0x80
    out = []
    for a, b in spans:
        while inside(a):
            a += 1
        while inside(b):
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def without_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = 50, characters: bool = False) -> DataFrame:
    """``docs`` (all columns) with ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes around it also stands in a document with a
    smaller id; strings are judged on the input, not on what is left, and never reach across
    documents. So the first holder of a passage keeps it. Null and empty texts keep no bytes
    and lose none; rows with a null id are left as they are; repeated rows with one id are
    treated alike. Columns already called like a result are replaced.

    With ``characters`` a character of which only some bytes repeat stays whole, so that what
    is kept is valid text.
    """
    names = [c for c in docs.columns if c.lower() not in ("kept", "n_removed", "n_spans")]
    plain = picked(docs, **{f"c{i}": c for i, c in enumerate(names)})
    key, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    spans = repeated_spans(docs, id_col, text_col, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("binary")
    def small(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: None if t is None else zstandard.compress(bytes(t), 6))
        give_back()

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(texts, spans):
            t = whole = None if t is None else zstandard.decompress(t)
            t = t or b""
            if found is None or not len(found):
                out.append((whole, t, 0, 0))
                continue
            runs = joined_spans(sorted((s["start"], s["end"]) for s in found))
            if characters:
                runs = whole_characters(t, runs)
            edges = [0, *[e for run in runs for e in run], len(t)]
            kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((whole, kept, len(t) - len(kept), len(runs)))
        return pd.DataFrame(out, columns=["text", "kept", "n_removed", "n_spans"])

    @F.pandas_udf("text binary, kept binary, n_removed long, n_spans long")
    def left_over(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield cut(texts, spans)
        give_back()

    # Texts are the bulk of what the join moves, so they are compressed on the way.
    packed = plain.withColumn(text, small(F.col(text).cast("binary")))
    both = packed.join(spans, F.col(key) == F.col("doc"), "left").withColumn("left", left_over(F.col(text), "spans"))
    columns = [F.col("left.text").cast("string") if c == text else F.col(c) for c in plain.columns]
    return both.select(*columns, "left.kept", "left.n_removed", "left.n_spans").toDF(*names, "kept", "n_removed", "n_spans")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once 50-byte strings of earlier documents are removed."""
    left = without_repeats(table(spark, root, "documents"), "doc_id", "text", 50)
    return left.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
