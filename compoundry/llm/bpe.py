"""Byte-level BPE: pre-tokenising by scans over character classes, cached pair merging, decoding."""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, slices, table, tidy

CACHE_WORDS = 400_000
NO_RANK = 1 << 40
BLOCK = 256

# What a character is to the split rule. A space that other text follows joins it; 's 't 'm 'd
# and 're 've 'll are tokens of their own where no token is open before them.
LETTER, NUMBER, OTHER, GAP, LAST_GAP, LAST_SPACE, SHORT, LONG, STOP = range(9)
# States after a character: what kind of token is open, or how many letters a contraction still takes.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_GAP, JOINING, ONE_MORE, TWO_MORE = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """By class and state: the next state, and whether the character begins a token."""
    to, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        to[kind] = inside
        begins[kind, [inside, JOINING]] = False
    to[LETTER, TWO_MORE], to[LETTER, ONE_MORE] = ONE_MORE, CLOSED
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    to[GAP], to[LAST_GAP], to[LAST_SPACE] = IN_GAP, CLOSED, JOINING
    begins[GAP, IN_GAP] = False
    for kind, inside in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        to[kind] = inside
        to[kind, [IN_OTHER, JOINING]] = IN_OTHER
        begins[kind, [IN_OTHER, JOINING]] = False
    to[STOP] = CLOSED
    return to, begins


NEXT, BEGINS = _transitions()


#: Letters and numbers of Unicode 16 that older Unicode tables in Python lack: first and last code point.
NEWER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEWER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, GAP or OTHER for every code point, by general category and the white-space property."""
    by = {"L": LETTER, "N": NUMBER}
    out = np.array([by.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for kind, ranges in ((LETTER, NEWER_LETTERS), (NUMBER, NEWER_NUMBERS)):
        for first, last in ranges:
            out[first : last + 1] = kind
    out[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = GAP
    return out


def token_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which code points begin a pre-token; ``ends`` are the places where texts end, with one filler there.

    Each class is a function from the state before a character to the one after it. Such
    functions compose, so blocks are reduced to one function each at the same time, the
    states between blocks follow from these, and then all blocks are walked at once.
    """
    kind = _classes()[points]
    kind[ends] = STOP
    after = np.append(kind[1:], STOP)
    text_follows = (after != GAP) & (after != STOP)
    gap = kind == GAP
    kind[gap & text_follows] = LAST_GAP
    kind[gap & text_follows & (points == 0x20)] = LAST_SPACE
    mark = np.flatnonzero(points == 0x27)
    padded = np.append(points, [0, 0])
    one, two = padded[mark + 1], padded[mark + 2]
    kind[mark[np.isin(one, [115, 116, 109, 100])]] = SHORT
    kind[mark[((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)]] = LONG

    n = len(kind)
    rows = np.full(-(-n // BLOCK) * BLOCK, STOP, np.uint8)
    rows[:n] = kind
    columns = np.ascontiguousarray(rows.reshape(-1, BLOCK).T).astype(np.int64) * 8
    flat, opens = NEXT.ravel(), BEGINS.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for c in columns:
        whole = flat[c[:, None] + whole]
    state = np.zeros(len(whole), np.uint8)
    for i in range(1, len(whole)):
        state[i] = whole[i - 1, state[i - 1]]
    out = np.empty(columns.shape, bool)
    for i, c in enumerate(columns):
        c = c + state
        out[i], state = opens[c], flat[c]
    return out.T.ravel()[:n]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: its bytes, the first pair of lowest rank merged until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 100:
        return _merged_long([piece[i : i + 1] for i in range(len(piece))], ranks)
    get, cuts = ranks.get, list(range(len(piece) + 1))
    pairs = [get(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) != NO_RANK:
        i = pairs.index(low)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(piece[cuts[i] : cuts[i + 2]], NO_RANK)
        if i:
            pairs[i - 1] = get(piece[cuts[i - 1] : cuts[i + 1]], NO_RANK)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merged_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same for long pieces, with a heap of pairs and links between parts."""
    import heapq

    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, p = heapq.heappop(heap)
        j = after[i]
        if parts[i] is None or j >= n or parts[i] + parts[j] != p:
            continue
        parts[i], parts[j], after[i] = p, None, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (q := parts[a] + parts[b]) in ranks:
                heapq.heappush(heap, (ranks[q], a, q))
    return [ranks[p] for p in parts if p is not None]


class Encoder:
    """Encodes texts by a table of ranks; remembers the ids of pre-tokens it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (the end last)."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = np.flatnonzero(token_starts(points, ends))
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.append(0, np.cumsum(width))
        data, cuts = joined.encode("utf-8", "surrogatepass"), at[np.append(starts, len(points))].tolist()
        known, ranks, found = self.known, self.ranks, []
        for a, b in zip(cuts, cuts[1:]):
            piece = data[a:b]
            ids = known.get(piece)
            if ids is None:
                ids = np.array(merged(piece, ranks), np.int32).tobytes()
                if b - a <= 64 and len(known) < CACHE_WORDS:
                    known[piece] = ids
            found.append(ids)
        ids = np.frombuffer(b"".join(found), np.int32)
        # The filler after each text is a pre-token of its own: drop its ids.
        first = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4))
        filler = np.searchsorted(starts, ends)
        keep = np.ones(len(ids), bool)
        for k in range(int((first[filler + 1] - first[filler]).max())):
            keep[first[filler] + k] = False
        kept = np.append(0, np.cumsum(keep))
        return ids[keep], np.append(0, kept[first[filler + 1]])


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder for each broadcast vocabulary and worker process, so that later tasks find the pre-tokens of earlier ones."""
    key = id(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file with a base-64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


def encoded(docs: DataFrame, id_col: str, text_col: str, ranks: dict[bytes, int]) -> DataFrame:
    """(id, ids, ends) of every row: token ids, and for each token the byte of the text after its last.

    Every match of the split rule is encoded for itself, without special tokens. Null and
    empty texts have no tokens; repeated rows and null ids come back as given; an empty
    table gives an empty one; other columns are ignored. ``ranks`` is as large as the
    vocabulary and goes to every task.
    """
    src = picked(docs, id=id_col, text=text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        lengths = np.zeros(max(shared.value.values(), default=0) + 1, np.int32)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for b in slices(batches, "text", 1 << 20):
            ids, at = encoder.encode([t or "" for t in b.column("text").to_pylist()])
            ends = np.append(0, np.cumsum(lengths[ids], dtype=np.int64))
            ends = (ends[1:] - np.repeat(ends[at[:-1]], np.diff(at))).astype(np.int32)
            at = pa.array(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.ListArray.from_arrays(at, ids), pa.ListArray.from_arrays(at, ends)], ["id", "ids", "ends"])

    return src.mapInArrow(tidy(run), f"id {src.schema['id'].dataType.simpleString()}, ids array<int>, ends array<int>")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (id, ids, ends) with ``bytes``: the tokens' bytes in a row.

    The offsets in ``ends`` say where each token's bytes go, so all tokens of a batch are
    written at once, one byte of each at a time.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(shared.value.values(), default=0) + 1
        starts, lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        starts[1:] = np.cumsum(lengths)[:-1]
        vocabulary = np.zeros(int(lengths.sum()), np.uint8)
        for token, rank in shared.value.items():
            vocabulary[starts[rank] : starts[rank] + len(token)] = np.frombuffer(token, np.uint8)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                b = batch.slice(i, 256)
                ids, ends = b.column("ids").flatten().to_numpy(), b.column("ends").flatten().to_numpy().astype(np.int64)
                counts = np.diff(b.column("ids").offsets.to_numpy())
                last = np.cumsum(counts) - 1
                sizes = np.where(counts > 0, ends[np.maximum(last, 0)] if len(ends) else 0, 0)
                at = np.append(0, np.cumsum(sizes))
                stop, width = ends + np.repeat(at[:-1], counts), lengths[ids]
                out = np.zeros(int(at[-1]), np.uint8)
                k, live = 0, np.arange(len(ids))
                while len(live):
                    out[stop[live] - width[live] + k] = vocabulary[starts[ids[live]] + k]
                    k += 1
                    live = live[width[live] > k]
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b.num_rows, [None, pa.py_buffer(at), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*b.columns, data.cast(pa.binary())], [*b.schema.names, "bytes"])

    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.mapInArrow(tidy(run), f"id {kind}, ids array<int>, ends array<int>, bytes binary")


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(ranks_path or default_ranks())
    both = decoded(encoded(table(spark, root, "documents"), "doc_id", "text", ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
