"""Quality rules with a verdict on hosts: documents of a host whose documents mostly break the rules go too."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.llm.frames import picked, table
from compoundry.session import materialize

#: White space between words, and the same as what words are made of.
GAP, WORD = r"[ \t-\r]+", r"[^ \t-\r]"
SYMBOLS = "#*$%&|<>"

#: A document breaks a rule if its condition holds. The first two also decide on the document itself.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeats": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}
#: Largest share of a host's documents that may break one rule.
MAX_RATE = 0.5


def measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the measures of the column ``text``: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words that a repeated window of three words covers are found by sorting the windows' hashes
    with their places, so a text of any length takes about as long as its words to sort.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    split = docs.withColumns({"words": F.array_remove(F.split(whole, GAP), ""), "lines": lines})
    last = F.greatest(F.size("words") - 2, F.lit(0))
    window = lambda word, i: F.struct(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at"))
    sorted_ = split.withColumn("windows", F.sort_array(F.transform(F.slice("words", 1, last), window)))
    same = lambda w, i: (w["h"] == F.get("windows", i + 1)["h"]) | (w["h"] == F.get("windows", i - 1)["h"])
    found = sorted_.withColumn("again", F.sort_array(F.transform(F.filter("windows", same), lambda w: w["at"])))
    # A window covers three words, or those up to the next repeated window.
    covered = F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3))))
    return found.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.octet_length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long"),
        }
    ).drop("words", "lines", "windows", "again")


class Prior(NamedTuple):
    """A beta distribution of the hosts' rates: its mean, and how many documents it weighs as much as."""

    mean: float
    weight: float


def priors(hosts: DataFrame, rules: list[str]) -> dict[str, Prior]:
    """For each rule the beta prior whose mean and variance are those of the rates of ``hosts`` (n and a count for each rule).

    The variance that is due to small hosts is taken off first. If nothing is left, all hosts
    share one rate.
    """
    rate = lambda r: F.col(r) / F.col("n")
    sums = [c for r in rules for c in (F.avg(rate(r)).alias(f"mean_{r}"), F.var_pop(rate(r)).alias(f"var_{r}"))]
    got = hosts.agg(F.avg(1 / F.col("n")).alias("inverse"), *sums).first()
    out = {}
    for r in rules:
        mean, var = got[f"mean_{r}"] or 0.0, got[f"var_{r}"] or 0.0
        noise = mean * (1 - mean) * (got["inverse"] or 0.0)
        between = max(var - noise, 1e-9)
        out[r] = Prior(mean, max(mean * (1 - mean) / between - 1, 1.0))
    return out


def host_verdicts(docs: DataFrame, rules: dict[str, str], max_rate: float) -> DataFrame:
    """(host, n, rate of each rule, ``rejected``) from measured documents.

    A host's rate is drawn towards the usual one, the more the fewer documents it has, so that
    a few bad documents don't condemn a small host.
    """
    hosts = materialize(docs.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(F.expr(c)).alias(r) for r, c in rules.items()]), "hosts")
    prior = priors(hosts, list(rules))
    rates = {r: (F.col(r) + p.weight * p.mean) / (F.col("n") + p.weight) for r, p in prior.items()}
    return hosts.withColumns(rates).withColumn("rejected", F.greatest(*rules) > max_rate)


def judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, rules: dict[str, str] = HOST_RULES, max_rate: float = MAX_RATE) -> DataFrame:
    """(id, host, the measures of ``measured``, base_failed, host_failed, kept) of every row.

    A document goes if it breaks one of ``BASE_RULES`` itself, or if its host breaks one of
    ``rules`` with more than ``max_rate`` of its documents. Null and empty texts have no words
    and go. Documents without a host are judged by themselves. Repeated rows and null ids come
    back as given, an empty table gives an empty one, and other columns are ignored.

    Texts are read once; what is counted by host and joined back are their measures.
    """
    src = picked(docs, id=id_col, text=text_col, host=host_col)
    rows = materialize(measured(src, "text").drop("text"), "measured")
    bad = host_verdicts(rows, rules, max_rate).where("rejected").select("host", F.lit(True).alias("host_failed"))
    base = F.expr(" or ".join(f"({c})" for c in BASE_RULES.values()))
    both = rows.join(bad, "host", "left").withColumns({"base_failed": base, "host_failed": F.coalesce("host_failed", F.lit(False))})
    return both.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it; a document's source is its host."""
    found = judged(table(spark, root, "documents"), "doc_id", "text", "source").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")
