"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Every text is encoded whole by both. Where tokens of both begin with a space at the same byte,
the text is cut into windows, about a word each; the alignment of a window depends on its token
ids alone and is remembered by them. Inside a window, tokens of both that end at the same byte
close a group, and all tokens of a group are linked.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.bpe import Encoder
from compoundry.llm.frames import picked, slices, table, tidy
from compoundry.llm.passages import ranges
from compoundry.session import materialize

#: How a text is split before byte-level merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
#: Texts are encoded in parts of about so many characters, cut where no token can reach across.
PART_CHARS = 1 << 20
#: Text whose documents share one dictionary of linked pairs.
BATCH_BYTES = 16 << 20
KNOWN_WINDOWS = 300_000
WORD_START = re.compile(r"(?<=\S) (?=\S)")
LONG_GAP = re.compile(r"\s{20000}")


def byte_level_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token ids by token bytes, from the JSON file of a byte-level BPE vocabulary.

    In the file printable Latin-1 characters stand for their own bytes, and the characters
    from U+0100 on for the other bytes in order. Ids must follow the order of the merges.
    """
    model = json.loads(vocabulary)["model"]
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merges]
    if ids != sorted(ids):
        raise ValueError("the token ids of this vocabulary do not follow its merges")
    return {bytes(byte[c] for c in t): model["vocab"][t] for t in [*byte, *merges]}


class Aligned(NamedTuple):
    """The alignment of one text; ``times`` says how often each pair of ids in ``pairs``, coded as a * (ids of b) + b, is linked."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: np.ndarray = np.zeros(0, np.int64)
    times: np.ndarray = np.zeros(0, np.int64)


class Aligner:
    """Both tokenizers with the bytes of their tokens, and the windows met so far.

    ``known`` has, by the ids of a window, its groups as text and its links as numbers (pair, times).
    """

    def __init__(self, vocabulary: bytes, pieces: bytes):
        ranks = byte_level_ranks(vocabulary)
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.long_gaps = Encoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            bytes_a[rank] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(names)]
        self.parted = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in names)
        self.bytes = bytes_a, bytes_b
        self.sizes = [np.array([len(t) for t in own], np.int64) for own in self.bytes]
        self.marked = [np.array([t[:1] == b" " for t in own]) for own in self.bytes]
        # How an id is written inside a group, and at the end of its side.
        self.written = [np.array([(f"{i},", f"{i}{end}") for i in range(len(own))], object) for own, end in zip(self.bytes, "|;")]
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts, without the one space between them, which both tokenizers put before a part."""
        at = 0
        while self.parted and len(text) - at > PART_CHARS and (m := WORD_START.search(text, at + PART_CHARS)):
            yield text[at : m.start()]
            at = m.end()
        yield text[at:]

    def encoded(self, part: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers for a space and ``part``; None if the tokens' bytes differ from it."""
        text = " " + part
        a = self.long_gaps.encode([text])[0].tolist() if LONG_GAP.search(text) else self.a.encode_ordinary(text)
        b, data = self.b.encode(part), text.encode()
        same = all(b"".join([own[i] for i in ids]) == data for own, ids in zip(self.bytes, (a, b)))
        return (a, b) if same else None

    def aligned(self, texts: list[str | None]) -> list[Aligned]:
        """The alignment of each whole text; nothing for a text that either tokenizer does not give back."""
        out = [Aligned() for _ in texts]
        short = [k for k, t in enumerate(texts) if t and len(t) <= PART_CHARS]
        both = [(k, ids) for k in short if (ids := self.encoded(texts[k]))]
        for (k, _), found in zip(both, self.joined([ids for _, ids in both])):
            out[k] = found
        for k in {k for k, t in enumerate(texts) if t}.difference(short):
            found = []
            for part in self.parts(texts[k]):
                if (ids := self.encoded(part)) is None:
                    break
                found += self.joined([ids])
            else:
                links = np.column_stack([np.concatenate([f.pairs for f in found]), np.concatenate([f.times for f in found])])
                _, pairs, times = self.summed(np.zeros(len(links), np.int64), links)
                out[k] = Aligned(*(sum(f[i] for f in found) for i in range(4)), ";".join(f.groups for f in found), pairs, times)
        return out

    def joined(self, texts: list[tuple[list[int], list[int]]]) -> list[Aligned]:
        """The alignments of encoded texts, put together from those of their windows."""
        if not texts:
            return []
        windows, at = self.windows(texts)
        data = [b"".join([w[1] for w in windows[i:j]]) for i, j in zip(at, at[1:])]
        text, pairs, times = self.summed(np.repeat(np.arange(len(texts)), [len(d) // 16 for d in data]), np.frombuffer(b"".join(data), np.int64).reshape(-1, 2))
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        out = []
        for (a, b), i, j, k, m in zip(texts, at, at[1:], cuts, cuts[1:]):
            groups = "".join([w[0] for w in windows[i:j]])
            out.append(Aligned(len(a), len(b), groups.count(";"), int(times[k:m].sum()), groups[:-1], pairs[k:m], times[k:m]))
        return out

    def windows(self, texts: list[tuple[list[int], list[int]]]) -> tuple[list[tuple[str, bytes]], list[int]]:
        """The alignments of all windows of the texts, and where each text's windows begin (the end last).

        A window reaches from a byte where space-marked tokens of both begin to the next one;
        every text begins with one.
        """
        ids = [np.fromiter(chain.from_iterable(t[side] for t in texts), np.int64, sum(len(t[side]) for t in texts)) for side in (0, 1)]
        ends = [np.cumsum(size[i]) for i, size in zip(ids, self.sizes)]
        starts = [e - size[i] for e, i, size in zip(ends, ids, self.sizes)]
        anchors = np.intersect1d(*[s[m[i]] for i, s, m in zip(ids, starts, self.marked)], assume_unique=True)
        of_a, of_b = (np.append(np.searchsorted(s, anchors), len(s)) for s in starts)
        # The ids of each window stand together, those of the second tokenizer above all of the first.
        both = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        both[np.arange(len(ids[0])) + np.repeat(of_b[:-1], np.diff(of_a))] = ids[0]
        both[np.arange(len(ids[1])) + np.repeat(of_a[1:], np.diff(of_b))] = ids[1] + len(self.sizes[0])
        data, cuts, known = both.tobytes(), (4 * (of_a + of_b)).tolist(), self.known
        keys = [data[i:j] for i, j in zip(cuts, cuts[1:])]
        found = [known.get(k) for k in keys]
        missing = [w for w, alignment in enumerate(found) if alignment is None]
        if missing:
            new = {keys[w]: w for w in missing}
            rows = np.sort(np.fromiter(new.values(), np.int64, len(new)))
            own = [ranges(of[rows], of[rows + 1] - of[rows]) for of in (of_a, of_b)]
            met = zip([keys[w] for w in rows.tolist()], self.aligned_windows([i[o] for i, o in zip(ids, own)], [e[o] for e, o in zip(ends, own)], ends[0][of_a[rows + 1] - 1]))
            known.update(met)
            for w in missing:
                found[w] = known[keys[w]]
        if len(known) > KNOWN_WINDOWS:
            known.clear()
        first = np.append(0, np.cumsum([len(t[0]) for t in texts]))
        return found, np.searchsorted(of_a, first).tolist()

    def aligned_windows(self, ids: list[np.ndarray], ends: list[np.ndarray], stops: np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Aligns windows that end at the bytes ``stops``, from their tokens' ids and ends on both sides.

        Tokens between two bytes at which tokens of both sides end are a group. A group's links
        are counted by distinct ids, of which there are no more than the vocabularies have.
        """
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        of_group = [np.append(0, np.cumsum(np.bincount(g, minlength=len(shared)))) for g in group]
        text = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, other in ((0, of_group[1][:-1]), (1, of_group[0][1:])):
            last = np.zeros(len(ids[side]), np.int64)
            last[of_group[side][1:] - 1] = 1
            text[np.arange(len(last)) + other[group[side]]] = self.written[side][ids[side], last]
        text = text.tolist()
        (held_a, times_a), (held_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids))
        of_b = np.append(0, np.cumsum(np.bincount(held_b >> 32, minlength=len(shared))))
        mine = held_a >> 32
        n = of_b[mine + 1] - of_b[mine]
        other = ranges(of_b[mine], n)
        links = np.column_stack([np.repeat(held_a & 0xFFFFFFFF, n) * len(self.sizes[1]) + (held_b[other] & 0xFFFFFFFF), np.repeat(times_a, n) * times_b[other]])
        data, stop = links.tobytes(), np.searchsorted(shared, stops) + 1
        link_cuts = [0, *(16 * np.searchsorted(np.repeat(mine, n), stop)).tolist()]
        text_cuts = [0, *(of_group[0][stop] + of_group[1][stop]).tolist()]
        for i, j, k, m in zip(text_cuts, text_cuts[1:], link_cuts, link_cuts[1:]):
            yield "".join(text[i:j]), data[k:m]

    def summed(self, text: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, times) with each pair of a text once, sorted; ``links`` has rows (pair, times)."""
        codes = len(self.sizes[0]) * len(self.sizes[1])
        code = text * codes + links[:, 0]
        order = np.argsort(code)
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
        text = code[first] // codes
        return text, code[first] - text * codes, np.add.reduceat(links[order, 1], first) if len(first) else links[:, 1]


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(shared) -> Aligner:
    """One aligner for each pair of broadcast vocabularies and worker process."""
    key = id(shared.value)
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(*shared.value)
    return _ALIGNERS[key]


class Alignment(NamedTuple):
    """``documents`` has one row per text, ``pairs`` one per linked pair of token ids."""

    documents: DataFrame
    pairs: DataFrame


def token_alignment(docs: DataFrame, id_col: str, text_col: str, vocabulary: bytes, pieces: bytes, digest: bool = False) -> Alignment:
    """Aligns a byte-level BPE (``vocabulary``, a JSON file) with a piece model (``pieces``) over all texts.

    ``documents``: id, n_a, n_b (tokens), n_groups, n_links, ``groups`` (ids as ``a1,a2|b1;a3|b2``,
    or their SHA-256 with ``digest``; empty without tokens), ``count_sum`` (the links' pair counts
    added up) and ``n_best`` (links whose pair count is the highest of their first id).
    ``pairs``: a, b, ``n_docs`` (documents that link the two) and ``best``.

    Null and empty texts, and texts that either tokenizer changes, have no tokens and count
    nowhere. Repeated rows count as documents of their own, null ids come back as given, an
    empty table gives empty ones, other columns are ignored.

    Documents of a task share a dictionary of their pairs, so only its distinct pairs are
    counted and looked up across the corpus, however often a pair occurs. A long text is
    encoded in parts; its links are kept as one count per distinct pair.
    """
    src = picked(docs, id=id_col, text=text_col)
    kind = src.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, size, held = _aligner(shared), TaskContext.get().partitionId() << 32, 0, []
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            for i, text, found in zip(batch.column("id"), texts, aligner.aligned(texts)):
                groups = hashlib.sha256(found.groups.encode()).hexdigest() if digest and found.groups else found.groups
                held.append((i, *found[:4], groups, found.pairs, found.times))
                size += len(text or "") + (0 if digest else len(groups))
                if size > BATCH_BYTES:
                    yield from _with_dictionary(held, number)
                    number, size, held = number + 1, 0, []
        if held:
            yield from _with_dictionary(held, number)

    schema = f"batch long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, steps array<int>, times array<long>, pairs array<long>, docs array<int>"
    found = materialize(src.mapInArrow(tidy(run), schema), "aligned")
    asked = found.where("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "e")).select("batch", "place", F.col("e.pairs").alias("pair"), F.col("e.docs").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("n_docs")).withColumn("a", F.expr(f"int(pair div {size_b})"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    pairs = materialize(counts.join(most, "a").select("pair", "a", (F.col("pair") % size_b).cast("int").alias("b"), "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "linked-pairs")
    answers = asked.join(pairs, "pair").select(F.col("batch").alias("of"), "place", "n_docs", "best")
    rows = found.where("pairs is null").drop("pairs", "docs")
    documents = rows.groupBy("batch").cogroup(answers.groupBy("of")).applyInArrow(
        _with_counts, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )
    return Alignment(documents, pairs.drop("pair"))


def _with_dictionary(held: list[tuple], number: int) -> Iterator[pa.RecordBatch]:
    """Rows of a batch of documents, whose links are places in the batch's dictionary, and the dictionary as a last row.

    The dictionary has the documents that hold each pair. A document's places ascend and are
    written as steps, which compress well.
    """
    ids, *counts, groups, codes, times = zip(*held)
    sizes = np.array([len(c) for c in codes])
    pairs, places, docs = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    steps = np.diff(places, prepend=0)
    first = (ends - sizes)[sizes > 0]
    steps[first] = places[first]
    at, n = pa.array(np.append(0, ends).astype(np.int32)), len(held)
    lists = [pa.ListArray.from_arrays(at, pa.array(steps, pa.int32())), pa.ListArray.from_arrays(at, pa.array(np.concatenate(times), pa.int64()))]
    names = ["batch", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "steps", "times", "pairs", "docs"]
    of = pa.array([i.as_py() for i in ids], ids[0].type)
    none = [pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))]
    rows = pa.RecordBatch.from_arrays([pa.array([number] * n, pa.int64()), of, *[pa.array(c, pa.int64()) for c in counts], pa.array(groups, pa.string()), *lists, *none], names)
    for k in range(0, n, 512):
        yield rows.slice(k, 512)
    last = {"batch": [number], "pairs": [pairs], "docs": [docs.astype(np.int32)]}
    yield pa.RecordBatch.from_arrays([pa.array(last[f.name], f.type) if f.name in last else pa.nulls(1, f.type) for f in rows.schema], names)


def _with_counts(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Documents of a batch with the counts of their pairs added up."""
    place = answers.column("place").to_numpy()
    n_docs, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    n_docs[place], best[place] = answers.column("n_docs").to_numpy(), answers.column("best").to_numpy()
    sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in rows.column("steps").chunks] or [np.zeros(0, np.int64)])
    steps, times = (np.concatenate([c.flatten().to_numpy() for c in rows.column(name).chunks] or [np.zeros(0, np.int64)]).astype(np.int64) for name in ("steps", "times"))
    ends = np.cumsum(sizes)
    before = np.append(0, np.cumsum(steps))
    places = before[1:] - np.repeat(before[ends - sizes], sizes)
    sums = [np.append(0, np.cumsum(times * of[places])) for of in (best, n_docs)]
    kept = rows.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    for name, total in zip(("n_best", "count_sum"), sums):
        kept = kept.append_column(name, pa.array(total[ends] - total[ends - sizes], pa.int64()))
    return kept


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies match in every document, with a digest of the aligned ids."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    found = token_alignment(table(spark, root, "documents"), "doc_id", "text", *files, digest=True).documents
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
