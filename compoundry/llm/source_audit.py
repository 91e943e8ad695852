"""Audit of sources: how far the words of each source differ from its language and from the other sources.

Every source of a language is compared by smoothed shares of its words, in whole parts of a
thousand million, so that results are exact. Words that occur equally often in a source and in
its language differ equally; they are counted as one cell and told apart only where they are listed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, slices, table, tidy
from compoundry.session import materialize

#: Bytes of words: ASCII letters, lower-cased, and all bytes of other characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD_TERMS = 400_000
BLOCK_BYTES = 4 << 20
MATRIX_CELLS = 2 << 20


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, some million bytes at a time."""
    data, at = text.encode().translate(WORD_BYTES), 0
    while len(data) - at > BLOCK_BYTES and (end := data.find(b" ", at + BLOCK_BYTES)) >= 0:
        yield data[at:end].split()
        at = end
    yield data[at:].split()


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of a task's texts, added up as far as memory allows."""
    n, docs = defaultdict(Counter), defaultdict(Counter)

    def added_up() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in n.items():
            holders = docs[lang, source]
            columns = [pa.array([v] * len(own), pa.string()) for v in (lang, source)]
            columns += [pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64()), pa.array([holders[t] for t in own], pa.int64())]
            yield from pa.Table.from_arrays(columns, ["lang", "source", "term", "n", "docs"]).to_batches(10_000)
        n.clear()
        docs.clear()

    for batch in slices(batches, "text"):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            own, seen = n[lang, source], set()
            for terms in terms_of(text):
                own.update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
        if sum(map(len, n.values())) > HELD_TERMS:
            yield from added_up()
    yield from added_up()


def share(count: str, of: str, terms: str) -> str:
    """SQL for 1 + floor(10^9 * (count + 2) / (of + 2 * terms)), exact for counts of any size."""
    return f"(1 + cast({count} + 2 as decimal(24,0)) * cast(1000000000 as decimal(10,0)) div cast({of} + 2 * {terms} as decimal(24,0)))"


def _shares(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The same for numbers; 10^9 is multiplied in two steps, so that counts up to 10^14 fit."""
    whole, rest = np.divmod((counts + 2) * 32_000, of)
    return 1 + whole * 31_250 + rest * 31_250 // of


def _pair_sums(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, source, item, value): the differences of every two sources, added up over ``terms``."""
    names = sources.column("source").combine_chunks()
    of = sources.column("n").to_numpy() + 2 * sources.column("terms").to_numpy()
    held = terms.column("held").combine_chunks()
    counts = np.zeros((len(terms), len(names)), np.int64)
    if len(terms):
        flat = held.flatten()
        row = np.repeat(np.arange(len(terms)), np.diff(held.offsets.to_numpy()))
        counts[row, pc.index_in(flat.field("source"), value_set=names).to_numpy()] = flat.field("n").to_numpy()
    p = _shares(counts, of) if len(terms) else counts
    first, second, values = [], [], []
    for i in range(len(names) - 1):
        own, others = p[:, i : i + 1], p[:, i + 1 :]
        first += [i] * (len(names) - 1 - i)
        second += range(i + 1, len(names))
        values.append(((own - others) ** 2 // np.maximum(own + others, 1)).sum(axis=0))
    value = pa.array(np.concatenate(values) if values else np.zeros(0, np.int64), pa.int64())
    lang = pa.array([sources.column("lang")[0].as_py()] * len(value), pa.string())
    take = lambda at: names.take(pa.array(at, pa.int64()))
    return pa.Table.from_arrays([lang, take(first), take(second), value], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, text_col: str, lang_col: str, source_col: str, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Words are runs of letters and of characters beyond ASCII; only A to Z are lower-cased. Each
    language keeps the words of at least ``min_docs`` of its documents. A word's share in a
    source is p = 1 + floor(10^9 (count + 2) / (all + 2 words)); shares p and q differ by
    floor((p - q)^2 / (p + q)).

    Part ``pair`` lists every other source of the language, with the differences of all kept
    words added up. Part ``term`` lists the source's ``top`` words with a larger share than in the
    whole language. The largest values come first, ties in UTF-8 order.

    Null texts, languages and sources count as empty strings; a source without words is compared
    like any other; languages without kept words have pairs of value 0; repeated rows count as
    often as they occur; an empty table gives an empty one; other columns are ignored.
    """
    src = picked(docs, text=text_col, lang=lang_col, source=source_col).fillna("")
    counts = src.mapInArrow(tidy(counted), "lang string, source string, term string, n long, docs long")
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
    terms = materialize(by_term.where(F.col("docs") >= min_docs), "kept-terms")
    counts = terms.select("lang", "term", "total", F.inline("held"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("of_lang"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = src.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = materialize(sources, "sources")
    return _pairs(terms, sources).unionByName(_top_terms(counts, sources, top))


def _pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Part ``pair``: a matrix of words and sources for each block of a language's words."""
    blocks = sources.groupBy("lang").agg(F.ceil(F.count("*") * F.max("terms") / MATRIX_CELLS).alias("blocks")).withColumn("blocks", F.greatest("blocks", F.lit(1)))
    dealt = terms.join(blocks, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "held")
    listed = sources.join(blocks, "lang").select("lang", "source", "n", "terms", F.explode(F.expr("sequence(0L, blocks - 1)"))).toDF("lang", "source", "n", "terms", "part")
    sums = dealt.groupBy("lang", "block").cogroup(listed.groupBy("lang", "part")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    once = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = once.select("lang", F.inline(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _top_terms(counts: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """Part ``term``: ranks cells of equal counts first, then lists the words of the leading ones."""
    cells = counts.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("words"))
    sizes = sources.select("lang", "source", F.col("n").alias("of_source"), "terms", "of_lang")
    cells = (
        cells.join(sizes, ["lang", "source"])
        .withColumn("p", F.expr(share("n", "of_source", "terms")))
        .withColumn("q", F.expr(share("total", "of_lang", "terms")))
        .where("p > q")
        .select("lang", "source", "n", "total", "words", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("words").alias("words"))
    values = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("words").over(by_value) - F.col("words")).where(F.col("before") < top)
    leading = cells.join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"]).drop("words")
    listed = counts.join(leading, ["lang", "source", "n", "total"])
    ties = Window.partitionBy("lang", "source", "value").orderBy("term")
    listed = listed.withColumn("place", F.row_number().over(ties)).where(F.col("place") <= top)
    rank = (F.col("before") + F.col("place")).cast("int")
    return listed.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).where(F.col("rank") <= top)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far every source's words differ from the other sources and from its language."""
    return divergence(table(spark, root, "documents"), "text", "lang", "source")
