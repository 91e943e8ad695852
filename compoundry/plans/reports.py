"""Quality reports and statistical summaries of the cleaned table.

All statistics are Spark aggregates. Exact quantiles use the distributed
value-count operator (``operators.quantiles``); the approximate variants use
Spark's sketches for inputs too large to rank exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.functions.rounding import decimal_sum, round_half_even, round_ratio_half_up
from compoundry.operators.grouping import join_lookup
from compoundry.operators.quantiles import exact_quantiles, long_values, quantiles_from_counts, value_counts
from compoundry.plans.analytics import any_outlier
from compoundry.plans.cleaning import Cleaning
from compoundry.schemas import (
    CLEANED_COLUMNS,
    CSV_COLUMNS,
    IQR_MULTIPLIER,
    OUTLIER_MEASURES,
    POTENCY_LABELS,
    SOLUBILITY_LABELS,
    SUMMARY_MEASURES,
)

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def _stack(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, object]], key: str, value: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias(key), F.col(c).alias(value)) for k, c in pairs])
    return df.select(*keep, F.inline(arr))


def cleaning_audit(spark: SparkSession, run: Cleaning) -> DataFrame:
    """(step, column, metric, value) rows describing one cleaning run."""
    stages = run.stages()
    nulls = run.null_counts
    medians = run.medians
    flagged = run.table.agg(
        F.coalesce(F.sum(sum((F.col(f"{c}_outlier") for c in OUTLIER_MEASURES[1:]), F.col(f"{OUTLIER_MEASURES[0]}_outlier"))), F.lit(0))
    ).first()[0]
    rows = [
        ("input", "*", "rows", float(stages["input"])),
        ("input", "*", "columns", float(len(CSV_COLUMNS))),
        ("dedup", "name", "removed", float(stages["input"] - stages["after_dedup"])),
        ("validate", "smiles", "dropped", float(stages["after_dedup"] - stages["output"])),
    ]
    for raw in run.measures:
        col = raw.lower()
        rows.append(("impute", col, "filled", float(nulls[raw] if medians[raw] is not None else 0)))
        rows.append(("impute", col, "median", None if medians[raw] is None else float(medians[raw])))
    rows += [
        ("flag", "*", "cells_flagged", float(flagged)),
        ("output", "*", "rows", float(stages["output"])),
        ("output", "*", "columns", float(len(CLEANED_COLUMNS))),
    ]
    return spark.createDataFrame(rows, "step string, column string, metric string, value double")


def quality_totals(cleaned: DataFrame) -> DataFrame:
    """Five (metric, value) totals: records, features, missing cells, compliant rows, flagged cells."""
    missing = sum((F.col(c).isNull().cast("long") for c in cleaned.columns[1:]), F.col(cleaned.columns[0]).isNull().cast("long"))
    flagged = sum((F.col(f"{c}_outlier") for c in OUTLIER_MEASURES[1:]), F.col(f"{OUTLIER_MEASURES[0]}_outlier"))
    one = cleaned.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.lit(len(cleaned.columns)).cast("long").alias("total_features"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("missing_values"),
        F.coalesce(F.sum("lipinski_compliant"), F.lit(0)).cast("long").alias("lipinski_compliant"),
        F.coalesce(F.sum(flagged), F.lit(0)).cast("long").alias("outliers_flagged"),
    )
    names = ["total_records", "total_features", "missing_values", "lipinski_compliant", "outliers_flagged"]
    return _stack(one, [], [(n, n) for n in names], "metric", "value")


def class_distributions(cleaned: DataFrame) -> DataFrame:
    """Count of every solubility and potency label, empty labels included, largest first."""
    dims = [("solubility_class", SOLUBILITY_LABELS), ("potency_class", POTENCY_LABELS)]
    aggs, entries = [], []
    for di, (dim, labels) in enumerate(dims):
        for li, label in enumerate(labels):
            alias = f"c{di}_{li}"
            aggs.append(F.count_if(F.col(dim) == F.lit(label)).cast("long").alias(alias))
            entries.append(
                F.struct(
                    F.lit(dim).alias("dimension"), F.lit(label).alias("label"), F.col(alias).alias("n"),
                    F.lit(di).alias("_d"), F.lit(li).alias("_l"),
                )
            )
    one = cleaned.agg(*aggs)
    return (
        one.select(F.inline(F.array(*entries)))
        .orderBy("_d", F.desc("n"), "_l")
        .select("dimension", "label", "n")
    )


def describe_long(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column, count, mean, std, min, 25%, 50%, 75%, max) per non-empty column."""
    keys = [*group_cols, "column"]
    long = long_values(df, columns, group_cols)
    stats = long.groupBy(*keys).agg(
        F.count("value").cast("double").alias("count"),
        # The mean of the exact decimal values, so a tie such as 470.4775 does not depend
        # on the order floating-point sums were added in.
        F.coalesce((decimal_sum("value") / F.count("value")).cast("double"), F.avg("value")).alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantiles_from_counts(value_counts(long, keys), keys, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    joined = stats.join(q, [stats[k].eqNullSafe(q[k]) for k in keys], "left").select(
        *[stats[k] for k in keys], "count", "mean", "std", "min",
        F.col("q25").alias("25%"), F.col("q50").alias("50%"), F.col("q75").alias("75%"), "max",
    )
    return joined


def _summary_wide(long: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    stacked = _stack(long, [*group_cols, "column"], [(s, f"`{s}`") for s in STATISTICS], "statistic", "value")
    wide = stacked.groupBy(*group_cols, "statistic").pivot("column", list(columns)).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in STATISTICS]), F.col("statistic"))
    cols = [
        round_half_even(
            F.when(F.col("statistic") == "count", F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)), 3
        ).alias(c)
        for c in columns
    ]
    return wide.select(*group_cols, "statistic", *cols, order.alias("_o"))


def numeric_summary(cleaned: DataFrame, columns: Sequence[str] = SUMMARY_MEASURES) -> DataFrame:
    """Eight statistics of each measure, rounded to 3 decimals half to even."""
    spark = cleaned.sparkSession
    long = describe_long(cleaned, columns)
    wide = _summary_wide(long, columns, [])
    skeleton = spark.createDataFrame([(s, i + 1) for i, s in enumerate(STATISTICS)], "statistic string, _o int")
    out = skeleton.join(wide.drop("_o"), "statistic", "left")
    fixed = [
        F.when(F.col("statistic") == "count", F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c)
        for c in columns
    ]
    return out.orderBy("_o").select("statistic", *fixed)


def numeric_summary_by_target(cleaned: DataFrame, columns: Sequence[str] = SUMMARY_MEASURES) -> DataFrame:
    """The eight-statistic summary computed separately for every target."""
    long = describe_long(cleaned, columns, ["target"])
    wide = _summary_wide(long, columns, ["target"])
    return wide.orderBy(F.asc_nulls_last("target"), "_o").drop("_o")


def outlier_fences(
    cleaned: DataFrame,
    columns: Sequence[str] = OUTLIER_MEASURES,
    k: float = IQR_MULTIPLIER,
    quartiles: dict[str, tuple[int, float | None, float | None]] | None = None,
) -> DataFrame:
    """Quartiles, IQR fences and counts strictly below and above, per flagged measure.

    ``quartiles`` ((n, q1, q3) per column) may come from the cleaning run that
    made the table, whose imputed values are the table's values; otherwise they
    are computed exactly here.
    """
    if quartiles is None:
        q = exact_quantiles(cleaned, columns, [0.25, 0.75], ["q1", "q3"])
    else:
        rows = [(c, *quartiles[c]) for c in columns if quartiles[c][0]]
        q = cleaned.sparkSession.createDataFrame(rows, "column string, n long, q1 double, q3 double")
    fences = q.select(
        "column", "n", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    long = long_values(cleaned, columns)
    # One row per measure: a fixed-size lookup, safe to broadcast.
    counted = long.join(F.broadcast(fences.select("column", "lower_fence", "upper_fence")), "column").groupBy("column").agg(
        F.count_if(F.col("value") < F.col("lower_fence")).cast("long").alias("n_below"),
        F.count_if(F.col("value") > F.col("upper_fence")).cast("long").alias("n_above"),
    )
    out = fences.join(counted, "column", "left").select(
        "column", F.col("n").cast("long").alias("n"), "q1", "q3", "iqr", "lower_fence", "upper_fence",
        F.coalesce("n_below", F.lit(0)).cast("long").alias("n_below"),
        F.coalesce("n_above", F.lit(0)).cast("long").alias("n_above"),
    )
    return out.orderBy(F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column")))


def target_quartiles(cleaned: DataFrame) -> DataFrame:
    """Exact pic50 quartiles and median per target."""
    q = exact_quantiles(cleaned, ["pic50"], [0.25, 0.5, 0.75], ["p25", "median", "p75"], group_cols=["target"]).drop("column")
    targets = cleaned.select("target").distinct()
    out = join_lookup(targets, q, ["target"])
    return out.select(
        "target", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "p25", "median", "p75"
    ).orderBy(F.asc_nulls_last("target"))


def lipinski_rule_breakdown(cleaned: DataFrame) -> DataFrame:
    """Per target: compounds breaking each rule-of-five limit, and by number of violations."""
    v = F.col("lipinski_violations")
    return (
        cleaned.groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("n_compounds"),
            F.count_if(F.col("mw") > 500).cast("long").alias("n_mw_over_500"),
            F.count_if(F.col("logp") > 5).cast("long").alias("n_logp_over_5"),
            F.count_if(F.col("hba") > 10).cast("long").alias("n_hba_over_10"),
            F.count_if(F.col("hbd") > 5).cast("long").alias("n_hbd_over_5"),
            F.count_if(v == 0).cast("long").alias("n_zero"),
            F.count_if(v == 1).cast("long").alias("n_one"),
            F.count_if(v >= 2).cast("long").alias("n_two_plus"),
        )
        .orderBy(F.asc_nulls_last("target"))
    )


def class_crosstab(cleaned: DataFrame) -> DataFrame:
    """Counts for all twelve (solubility, potency) label pairs, empty pairs included."""
    aggs, entries = [], []
    for si, s in enumerate(SOLUBILITY_LABELS):
        for pi, p in enumerate(POTENCY_LABELS):
            both = (F.col("solubility_class") == s) & (F.col("potency_class") == p)
            aggs.append(F.count_if(both).cast("long").alias(f"n{si}{pi}"))
            aggs.append(F.count_if(both & (F.col("lipinski_compliant") == 1)).cast("long").alias(f"c{si}{pi}"))
            entries.append(
                F.struct(
                    F.lit(s).alias("solubility_class"), F.lit(p).alias("potency_class"),
                    F.col(f"n{si}{pi}").alias("n"), F.col(f"c{si}{pi}").alias("n_compliant"),
                )
            )
    return cleaned.agg(*aggs).select(F.inline(F.array(*entries)))


def outlier_counts_by_target(cleaned: DataFrame) -> DataFrame:
    """Per target: flagged values per measure, compounds with any flag and their share."""
    aggs = [F.count(F.lit(1)).alias("n_compounds")]
    aggs += [F.sum(f"{c}_outlier").cast("long").alias(f"n_{c}") for c in OUTLIER_MEASURES]
    aggs.append(F.count_if(any_outlier()).cast("long").alias("n_any"))
    out = cleaned.groupBy("target").agg(*aggs)
    out = out.withColumn("pct_any", round_ratio_half_up(F.col("n_any") * 100, F.col("n_compounds"), 1))
    return out.orderBy(F.desc("n_any"), F.asc_nulls_last("target"))


def property_correlations(cleaned: DataFrame, columns: Sequence[str] = SUMMARY_MEASURES) -> DataFrame:
    """Pearson r for each pair of properties over rows where both are present."""
    aggs, entries = [], []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            tag = f"{a}__{b}"
            aggs += [
                F.count_if(both).cast("long").alias(f"n_{tag}"),
                F.corr(xa, xb).alias(f"r_{tag}"),
                F.var_pop(xa).alias(f"va_{tag}"),
                F.var_pop(xb).alias(f"vb_{tag}"),
            ]
            r = F.col(f"r_{tag}")
            valid = (F.col(f"n_{tag}") >= 2) & (F.col(f"va_{tag}") > 0) & (F.col(f"vb_{tag}") > 0) & ~F.isnan(r)
            entries.append(
                F.struct(
                    F.lit(a).alias("property_a"), F.lit(b).alias("property_b"), F.col(f"n_{tag}").alias("n"),
                    F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("pearson_r"),
                )
            )
    return cleaned.agg(*aggs).select(F.inline(F.array(*entries)))


def ligand_efficiency_by_target(cleaned: DataFrame) -> DataFrame:
    """Per target: count, mean and median ligand efficiency, and the most efficient compound."""
    num = F.substring(F.col("record_id"), 5, 1 << 20).cast("long")
    le = F.col("ligand_efficiency")
    stats = cleaned.groupBy("target").agg(
        F.count(le).cast("long").alias("n"),
        F.avg(le).alias("mean_le"),
        F.max(F.when(le.isNotNull(), F.struct(le.alias("le"), (-num).alias("neg"), F.col("name").alias("name")))).alias("_best"),
    )
    med = exact_quantiles(cleaned, ["ligand_efficiency"], [0.5], ["median_le"], group_cols=["target"]).select("target", "median_le")
    out = join_lookup(stats, med, ["target"])
    return out.select(
        "target", "n", "mean_le", "median_le", F.col("_best.name").alias("best_name"), F.col("_best.le").alias("best_le")
    ).orderBy(F.asc_nulls_last("target"))


def approx_property_quantiles(cleaned: DataFrame, columns: Sequence[str] = SUMMARY_MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate p01, p25, p50, p75, p99 per measure (rank error about 1/accuracy).

    Each value is interpolated between its two neighbouring ranks, which matters when a
    measure has few values. The ranks follow from the counts, so those come first.
    """
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    counts = cleaned.agg(*[F.count(c).alias(c) for c in columns]).first()
    aggs, entries = [], []
    for c in columns:
        n = counts[c]
        places = [p * max(n - 1, 0) for p in probs.values()]
        # The sketch answers share s with the value of rank ceil(s * n), counted from 1.
        shares = [(rank + 0.5) / max(n, 1) for at in places for rank in (math.floor(at), math.ceil(at))]
        aggs.append(F.percentile_approx(F.col(c).cast("double"), shares, accuracy).alias(f"q_{c}"))
        q = F.col(f"q_{c}")
        values = [
            (q[2 * i] + (q[2 * i + 1] - q[2 * i]) * F.lit(at - math.floor(at))).alias(name)
            for i, (name, at) in enumerate(zip(probs, places))
        ]
        entries.append(F.struct(F.lit(c).alias("property"), F.lit(n).cast("long").alias("n"), *values))
    return cleaned.agg(*aggs).select(F.inline(F.array(*entries)))


def approx_outlier_fences(cleaned: DataFrame, columns: Sequence[str] = OUTLIER_MEASURES, k: float = IQR_MULTIPLIER, accuracy: int = 100_000) -> DataFrame:
    """Interquartile fences from approximate quartiles (rank error about 1/accuracy), interpolated like exact ones."""
    q = approx_property_quantiles(cleaned, columns, accuracy).select(F.col("property").alias("column"), F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column", "q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"), (F.col("q3") + F.lit(k) * iqr).alias("upper_fence")
    )


def approx_distinct_names(parsed: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per target: exact row count and an estimate of the distinct non-null names.

    One HyperLogLog sketch of 2^``log2_buckets`` buckets per target, whatever its size;
    the relative standard error is below 1% with the default.
    """
    names = F.hll_sketch_estimate(F.hll_sketch_agg("name", log2_buckets))
    return (
        parsed.groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(names, F.lit(0)).cast("long").alias("approx_names"))
        .orderBy(F.asc_nulls_last("target"))
    )
