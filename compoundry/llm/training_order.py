"""Token files in training order: a keyed permutation gives every sequence its slot."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.bpe import default_ranks, read_ranks
from compoundry.llm.frames import cut, picked, slices, table
from compoundry.session import checkpoint_root
from compoundry.sources.listing import filesystem_for

ROUNDS = 6
#: The split rule of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of every index under a keyed permutation of 0 to ``n`` - 1.

    A Feistel network permutes the next power of four; a result of ``n`` or more is permuted
    again until it falls below ``n``, which keeps the whole a permutation.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * (k | np.uint64(1))
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(index).astype(np.uint64))
    while len(over := np.flatnonzero(out >= np.uint64(n))):
        out[over] = once(out[over])
    return out.astype(np.int64)


class _Shard:
    """A token file being written: rows of ``stride`` tokens, put under its name when it is whole."""

    def __init__(self, folder: str, shard: int, stride: int, kind: str, end: int):
        self.files, path = filesystem_for(folder)
        self.path = f"{path}/shard-{shard:06d}.bin"
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.files.create_dir(path, recursive=True)
        self.out = self.files.open_output_stream(self.part)
        self.stride, self.kind, self.end, self.tokens = stride, kind, end, 0

    def add(self, ids: np.ndarray) -> None:
        self.out.write(ids.astype(self.kind).tobytes())
        self.tokens += len(ids)

    def close(self) -> None:
        self.add(np.full(-self.tokens % self.stride, self.end))
        self.out.close()
        self.files.move(self.part, self.path)


def written_in_training_order(
    docs: DataFrame, id_col: str, text_col: str, ranks: dict[bytes, int], folder: str, stride: int = 2048, shard_bytes: int = 32 << 20, key: int = 5, repeatable: bool = False
) -> DataFrame:
    """Writes the tokens of all texts to ``folder`` in a random but fixed order; returns where each sequence is.

    The order is a keyed permutation: every row's text is a sequence with a slot of its own
    from 0 to the number of rows - 1. A shard holds a range of slots, about ``shard_bytes`` of
    text, each sequence followed by the first id that ``ranks`` leaves free. Files are plain
    little-endian numbers (two bytes, or four for a vocabulary over 65,535) in rows of ``stride`` tokens, the
    last one filled up, so a reader finds any row by its number and can go on where it stopped.

    Returns (id, slot, shard, first_token, n_tokens), ``first_token`` counted from the start of
    the shard's file. Null and empty texts are sequences without tokens; repeated rows and null
    ids count like others; an empty table writes nothing; other columns are ignored. The input
    is read twice and must give the same partitions each time: set ``repeatable`` for files,
    anything else is written to the checkpoint folder first. A task that is run again writes
    the same file anew and puts it in place whole.
    """
    src = picked(docs, id=id_col, text=text_col)
    src = src if repeatable else cut(src)
    parts = src.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*"), F.sum(F.octet_length("text").cast("long"))).collect()
    sizes = {p: n for p, n, _ in parts}
    counts = np.array([sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1)], np.int64)
    before, rows = np.append(0, np.cumsum(counts)), int(counts.sum())
    in_shard = max(1, -(-rows // max(1, sum(b or 0 for *_, b in parts) // shard_bytes)))

    @F.pandas_udf("long")
    def slot(at: pd.Series) -> pd.Series:
        at = at.to_numpy()  # a row's partition, and its place there in the low 33 bits
        return pd.Series(permuted(before[at >> 33] + (at & ((1 << 33) - 1)), rows, key), dtype="int64")

    dealt = src.withColumn("slot", slot(F.monotonically_increasing_id())).withColumn("shard", F.floor(F.col("slot") / in_shard).cast("int"))
    end = max(ranks.values(), default=-1) + 1
    kind = "<u2" if end < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, at = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={}), None, None
        for b in slices(batches, "text", 1 << 20):
            first, sizes = [], []
            for text, own in zip(b.column("text").to_pylist(), b.column("shard").to_pylist()):
                if own != at:
                    if shard:
                        shard.close()
                    shard, at = _Shard(folder, own, stride, kind, end), own
                ids = encoder.encode_to_numpy(text or "", disallowed_special=())
                first.append(shard.tokens)
                sizes.append(len(ids))
                shard.add(np.append(ids, end))
            columns = [b.column("id"), b.column("slot"), b.column("shard"), pa.array(first, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "slot", "shard", "first_token", "n_tokens"])
        if shard:
            shard.close()

    schema = f"id {src.schema['id'].dataType.simpleString()}, slot long, shard int, first_token long, n_tokens long"
    return cut(dealt.repartition("shard").sortWithinPartitions("shard", "slot").mapInArrow(write, schema))


def read_rows(folder: str, shard: int, first: int, count: int, stride: int = 2048, kind: str = "<u2") -> np.ndarray:
    """``count`` rows of ``stride`` tokens of a shard, from row ``first`` on; fewer at its end."""
    files, path = filesystem_for(folder)
    with files.open_input_file(f"{path}/shard-{shard:06d}.bin") as f:
        f.seek(first * stride * np.dtype(kind).itemsize)
        return np.frombuffer(f.read(count * stride * np.dtype(kind).itemsize), kind).reshape(-1, stride)


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents' tokens in training order under the checkpoint folder; lists every document's place."""
    folder = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    ranks = read_ranks(default_ranks())
    placed = written_in_training_order(table(spark, root, "documents"), "doc_id", "text", ranks, folder, repeatable=True)
    return placed.withColumnRenamed("id", "doc_id").withColumn("folder", F.lit(folder))
