"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the folder of the input
tables. It works on all documents the stage before kept; every stage but the last returns them
with the columns of the table ``documents``. A table with repeated rows, nulls in any column or
no rows passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.bpe import decoded, default_ranks, encoded, read_ranks
from compoundry.llm.decontamination import contained_items
from compoundry.llm.frames import keyed, small_batches, table
from compoundry.llm.passages import without_repeats
from compoundry.llm.quality import scored_rows, trained
from compoundry.llm.simhash import one_of_each_group
from compoundry.session import materialize

MIN_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null texts are scored as empty, repeated rows each for itself."""
    model = trained(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return scored_rows(docs, model, "text").where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return one_of_each_group(docs, "doc_id", "text", width=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; documents with nothing left go.

    Earlier is the smaller id. Where ids are null or repeat, every row gets a key of its own and
    the keys decide, so no row gets the cuts of another one. Characters stay whole.
    """
    text, names = f"c{docs.columns.index('text')}", docs.columns
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        rows, key = docs.toDF(*[f"c{i}" for i in range(len(names))]), f"c{names.index('doc_id')}"
    else:
        rows, key = keyed(docs), "row_key"
    left = without_repeats(rows, key, text, 50, characters=True)
    kept = left.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col(text))).where(f"n_removed = 0 or trim({text}) <> ''")
    if "n_chars" in names:
        n = f"c{names.index('n_chars')}"
        kept = kept.withColumn(n, F.when(F.col("n_removed") > 0, F.char_length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col(n)))
    with small_batches(spark):  # texts and what is left of them are held side by side
        return materialize(kept.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)]), "cut-passages")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    leaks = contained_items(rows, "row_key", f"c{docs.columns.index('text')}", table(spark, sf_dir, "benchmark"), "item_id", "text")
    found = materialize(leaks.select(F.col("id").alias("row_key")).distinct(), "leaks")
    return rows.join(found, "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and a digest of the text they decode to; null texts have no tokens, repeated rows stay."""
    ranks = read_ranks(default_ranks())
    both = decoded(encoded(docs, "doc_id", "text", ranks), ranks)
    return both.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
