"""Named analysis queries, views and chart datasets over the cleaned compound table.

Every function takes the cleaned (or published) table as a DataFrame and returns
a DataFrame; nothing is collected. Means are rounded half away from zero from
exact decimal sums (see ``functions.rounding``); sorts put nulls last and add a
tie-break so the output order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compoundry.functions.properties import flag
from compoundry.functions.rounding import (
    as_decimal,
    decimal_sum,
    fixed_two_decimals,
    round_ratio_half_up,
    rounded_mean,
)
from compoundry.operators.grouping import join_lookup, rank_desc
from compoundry.schemas import HIGH_POTENCY, OUTLIER_MEASURES, VALIDATED


def validated(df: DataFrame) -> DataFrame:
    """Rows whose data_quality is exactly 'validated'."""
    return df.where(F.col("data_quality") == F.lit(VALIDATED))


def target_statistics(cleaned: DataFrame) -> DataFrame:
    """Potency statistics per target over validated rows, most potent targets first."""
    out = (
        validated(cleaned)
        .groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("n_compounds"),
            rounded_mean("pic50", 3).alias("avg_potency"),
            F.round(F.stddev_samp("pic50"), 3).alias("std_potency"),
            F.round(F.min("pic50"), 3).alias("min_potency"),
            F.round(F.max("pic50"), 3).alias("max_potency"),
            rounded_mean("logp", 3).alias("avg_lipophilicity"),
            rounded_mean("mw", 1).alias("avg_mol_weight"),
        )
    )
    return out.orderBy(F.desc_nulls_last("avg_potency"), F.asc_nulls_last("target"))


def candidates(cleaned: DataFrame, threshold: float = HIGH_POTENCY, only_validated: bool = True) -> DataFrame:
    """Rule-of-five compliant rows with pic50 strictly above ``threshold``."""
    df = validated(cleaned) if only_validated else cleaned
    return df.where((F.col("lipinski_compliant") == 1) & (F.col("pic50") > F.lit(threshold)))


def drug_like_candidates(cleaned: DataFrame) -> DataFrame:
    """Validated, compliant compounds with pic50 above 8, most potent first."""
    cols = [
        "name", "target", "pic50", "logp", "logs", "mw", "tpsa",
        "lipinski_violations", "solubility_class", "potency_class",
    ]
    return candidates(cleaned).select(*cols).orderBy(F.desc_nulls_last("pic50"), F.asc_nulls_last("name"))


def candidate_shortlist(cleaned: DataFrame) -> DataFrame:
    """Compliant compounds with pic50 above 8 whatever their status, most potent first."""
    cols = ["name", "target", "pic50", "logp", "logs", "mw", "solubility_class"]
    return (
        candidates(cleaned, only_validated=False)
        .select(*cols)
        .orderBy(F.desc_nulls_last("pic50"), F.asc_nulls_last("name"))
    )


def target_potency_stats(df: DataFrame) -> DataFrame:
    """(target, _sum, _n, _mean): exact pic50 sum, count and floating-point mean; one row per target."""
    return df.groupBy("target").agg(decimal_sum("pic50").alias("_sum"), F.count("pic50").alias("_n"), F.avg("pic50").alias("_mean"))


def potency_ranks(df: DataFrame) -> DataFrame:
    """(target, pic50, potency_rank) for each distinct pair."""
    return rank_desc(df, ["target"], "pic50", "potency_rank")


def target_comparison(cleaned: DataFrame) -> DataFrame:
    """Each validated compound against its target's mean potency, with its rank.

    The mean, the deviation from it and the rank depend only on (target, pic50),
    so they are computed once per distinct pair (exact decimal rounding is the
    costly part) and joined back to the rows.
    """
    rows = validated(cleaned).select("name", "target", "pic50", "logp")
    stats = target_potency_stats(rows)
    pairs = join_lookup(potency_ranks(rows), stats, ["target"])
    deviation = as_decimal("pic50") * F.col("_n").cast("decimal(12,0)") - F.col("_sum")
    per_pair = pairs.select(
        "target",
        "pic50",
        F.coalesce(round_ratio_half_up(F.col("_sum"), F.col("_n"), 3), F.round("_mean", 3)).alias("target_avg_potency"),
        F.coalesce(round_ratio_half_up(deviation, F.col("_n"), 3), F.round(F.col("pic50") - F.col("_mean"), 3)).alias("potency_vs_target_avg"),
        "potency_rank",
    )
    out = join_lookup(rows, per_pair, ["target", "pic50"]).select(
        "name", "target", "pic50", "logp", "target_avg_potency", "potency_vs_target_avg", "potency_rank"
    )
    return out.orderBy(F.asc_nulls_last("target"), "potency_rank", F.asc_nulls_last("name"))


def solubility_profile(cleaned: DataFrame) -> DataFrame:
    """Solubility classes compared by lipophilicity, potency, weight and rule-of-five passes."""
    out = cleaned.groupBy("solubility_class").agg(
        F.count(F.lit(1)).alias("n_compounds"),
        rounded_mean("logp", 3).alias("avg_logp"),
        rounded_mean("pic50", 3).alias("avg_potency"),
        rounded_mean("mw", 1).alias("avg_mw"),
        F.sum("lipinski_compliant").cast("long").alias("n_lipinski_pass"),
    )
    return out.orderBy(F.asc_nulls_last("avg_logp"), F.asc_nulls_last("solubility_class"))


def any_outlier(measures=OUTLIER_MEASURES):
    cond = None
    for c in measures:
        term = F.col(f"{c}_outlier") == 1
        cond = term if cond is None else cond | term
    return cond


def outlier_listing(cleaned: DataFrame) -> DataFrame:
    """Compounds with at least one outlier flag; each flag shown as 'YES' or ''."""
    flags = [
        F.when(F.col(f"{c}_outlier") == 1, F.lit("YES")).otherwise(F.lit("")).alias(f"{c}_flag")
        for c in OUTLIER_MEASURES
    ]
    return (
        cleaned.where(any_outlier())
        .select("name", "target", "pic50", "logp", "logs", "mw", *flags)
        .orderBy(F.asc_nulls_last("name"), "target")
    )


def _metrics(cleaned: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Headline figures in one aggregate (one scan), reshaped to (metric, value) text rows."""
    flagged = sum((F.col(f"{c}_outlier") for c in OUTLIER_MEASURES[1:]), F.col(f"{OUTLIER_MEASURES[0]}_outlier"))
    figures = {
        "Total Compounds": F.count(F.lit(1)),
        "Validated Records": F.sum(flag(F.col("data_quality") == F.lit(VALIDATED))),
        "Lipinski Compliant": F.sum("lipinski_compliant"),
        "High Potency (>8.0)": F.sum(flag(F.col("pic50") > F.lit(HIGH_POTENCY))),
        "Outliers Flagged": F.sum(flagged),
        "Unique Targets": F.count_distinct("target"),
    }
    one = cleaned.agg(*[figures[n].cast("long").cast("string").alias(f"m{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"m{i}").alias("value")) for i, n in enumerate(names)])
    return one.select(F.inline(pairs))


def quality_metrics(cleaned: DataFrame) -> DataFrame:
    """Six headline figures as (metric, value) text pairs."""
    return _metrics(
        cleaned,
        (
            "Total Compounds",
            "Validated Records",
            "Lipinski Compliant",
            "High Potency (>8.0)",
            "Outliers Flagged",
            "Unique Targets",
        ),
    )


def quality_metrics_short(cleaned: DataFrame) -> DataFrame:
    """Four headline figures: total, compliant, high potency, unique targets."""
    return _metrics(cleaned, ("Total Compounds", "Lipinski Compliant", "High Potency (>8.0)", "Unique Targets"))


def compound_summary(table: DataFrame) -> DataFrame:
    """Per-target counts, rounded mean properties and rule-of-five pass rate, all rows."""
    agg = table.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_compounds"),
        rounded_mean("pic50", 3).alias("avg_pic50"),
        rounded_mean("logp", 3).alias("avg_logp"),
        rounded_mean("logs", 3).alias("avg_logs"),
        rounded_mean("mw", 1).alias("avg_mw"),
        F.sum("lipinski_compliant").cast("long").alias("n_lipinski_compliant"),
    )
    return agg.withColumn(
        "pct_lipinski", round_ratio_half_up(F.col("n_lipinski_compliant") * 100, F.col("n_compounds"), 1)
    )


def potency_ranking(table: DataFrame) -> DataFrame:
    """Validated compounds with their potency rank within the target (ties share a rank)."""
    rows = validated(table).select("record_id", "name", "target", "pic50", "logp", "logs", "lipinski_compliant")
    return join_lookup(rows, potency_ranks(rows), ["target", "pic50"])


def targets_by_size(table: DataFrame) -> DataFrame:
    return compound_summary(table).orderBy(F.desc_nulls_last("n_compounds"), F.asc_nulls_last("target"))


def targets_by_potency(table: DataFrame) -> DataFrame:
    return compound_summary(table).orderBy(F.desc_nulls_last("avg_pic50"), F.asc_nulls_last("target"))


def top_per_target(table: DataFrame, k: int = 3) -> DataFrame:
    """The k most potent validated compounds per target, every row tied at rank k or better kept."""
    rows = validated(table).select("name", "target", "pic50")
    top = potency_ranks(rows).where(F.col("potency_rank") <= k)
    out = join_lookup(rows, top, ["target", "pic50"], how="inner")
    return out.select("name", "target", "pic50", "potency_rank").orderBy(
        F.asc_nulls_last("target"), "potency_rank", F.asc_nulls_last("name")
    )


def load_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("n_rows"))


def chart_target_potency(table: DataFrame) -> DataFrame:
    """Bars of average potency per target, ascending, with a two-decimal label."""
    s = compound_summary(table).select("target", "avg_pic50")
    return s.withColumn("label", fixed_two_decimals("avg_pic50")).orderBy(
        F.asc_nulls_last("avg_pic50"), F.asc_nulls_last("target")
    )


def chart_property_space(validated_rows: DataFrame) -> DataFrame:
    """logP and weight against potency, two rows per compound, with the rule cut-offs."""
    pairs = F.array(
        F.struct(F.lit("logp").alias("property"), F.col("logp").alias("x"), F.lit(5.0).alias("cutoff")),
        F.struct(F.lit("mw").alias("property"), F.col("mw").alias("x"), F.lit(500.0).alias("cutoff")),
    )
    return validated_rows.select("record_id", "pic50", "lipinski_compliant", F.inline(pairs)).select(
        "record_id", "property", "x", "pic50", "lipinski_compliant", "cutoff"
    )


def chart_solubility(validated_rows: DataFrame) -> DataFrame:
    """Number of validated compounds per observed solubility class, largest first."""
    return (
        validated_rows.where(F.col("solubility_class").isNotNull())
        .groupBy("solubility_class")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "solubility_class")
    )
