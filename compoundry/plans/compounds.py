"""Jobs about single compounds: one record from many measurements, dated versions, best leads, shared structures."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compoundry.functions.parsing import is_blank, strip_ws
from compoundry.functions.rounding import rounded_mean
from compoundry.operators.quantiles import exact_quantiles
from compoundry.plans.cleaning import parse_raw
from compoundry.plans.data_quality import distinct_lines
from compoundry.schemas import ORDER_COLUMNS, OUTLIER_MEASURES, RAW_MEASURES
from compoundry.session import materialize


#: A compound with more landed lines than this is not put together by one task.
LINES_AT_ONCE = 10_000


def compound_master(raw: DataFrame, lines_at_once: int = LINES_AT_ONCE) -> DataFrame:
    """One record per compound, its name taken without regard to case and surrounding white space.

    Structure and target are the most frequent texts (the smaller text wins a tie), measures
    are exact medians of what was measured; nothing is filled in from other compounds.

    The lines of a compound meet in one place, so each line moves once. Those of the few
    compounds with more than ``lines_at_once`` are counted by text and value instead.
    """
    canonical = F.lower(strip_ws("name")).alias("canonical")
    named = parse_raw(raw).select(*ORDER_COLUMNS, canonical, "name", "smiles", "target", *RAW_MEASURES).where("canonical <> ''")
    large = materialize(named.groupBy("canonical").count().where(F.col("count") > lines_at_once).select("canonical"), "large-compounds")
    few = named.join(F.broadcast(large), "canonical", "left_anti").repartition("canonical")
    many = distinct_lines(named.join(F.broadcast(large), "canonical", "left_semi"))
    return _gathered(few.dropDuplicates(["canonical", *ORDER_COLUMNS])).unionByName(_counted(many))


def _structure() -> Column:
    return F.when(~is_blank("smiles"), F.col("smiles"))


def _gathered(lines: DataFrame) -> DataFrame:
    """The records of compounds whose values fit in an array each."""

    def median(values: Column) -> Column:
        low, high = (F.get(values, F.floor((F.size(values) - k) / 2).cast("int")) for k in (1, 0))
        return low + (high - low) * 0.5

    records = lines.groupBy("canonical").agg(
        F.count("*").alias("n_lines"),
        F.size(F.collect_set("name")).cast("long").alias("n_names"),
        F.mode(_structure(), True).alias("smiles"),
        F.mode("target", True).alias("target"),
        *[F.sort_array(F.collect_list(m)).alias(f"_{m}") for m in RAW_MEASURES],
    )
    spread = F.get("_pIC50", F.size("_pIC50") - 1) - F.get("_pIC50", F.lit(0))
    return records.select(
        "canonical", "n_lines", "n_names", "smiles", "target", *[median(F.col(f"_{m}")).alias(m.lower()) for m in RAW_MEASURES], spread.alias("pic50_spread")
    )


def _counted(lines: DataFrame) -> DataFrame:
    """The same records for compounds of any size."""
    texts = {"name": F.col("name"), "smiles": _structure(), "target": F.col("target")}
    cells = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("text")) for k, v in texts.items()])
    counts = lines.select("canonical", F.inline(cells)).where("text is not null").groupBy("canonical", "kind", "text").agg(F.count("*").alias("n"))
    is_name = F.col("kind") == "name"

    def most_frequent(kind: str):
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), F.col("text")))).getField("text").alias(kind)

    named = counts.groupBy("canonical").agg(
        F.sum(F.when(is_name, F.col("n"))).alias("n_lines"), F.count_if(is_name).alias("n_names"), most_frequent("smiles"), most_frequent("target")
    )
    spread = exact_quantiles(lines, RAW_MEASURES, [0.0, 0.5, 1.0], ["low", "median", "high"], ["canonical"])
    measured = spread.groupBy("canonical").agg(
        *[F.max(F.when(F.col("column") == m, F.col("median"))).alias(m.lower()) for m in RAW_MEASURES],
        F.max(F.when(F.col("column") == "pIC50", F.col("high") - F.col("low"))).alias("pic50_spread"),
    )
    return named.join(measured, "canonical", "left")


def compound_history(raw: DataFrame) -> DataFrame:
    """Every compound's measurements as dated versions; a version begins where a later line says something new.

    Lines are compared within a name and day; each day's first line is compared with the
    last one of the day before, so a name that recurs throughout is split by days. The lines
    of a name and day meet once; between days only digests of their content and dates move.
    """
    content = ["smiles", "target", *RAW_MEASURES]
    lines = parse_raw(raw).withColumn("day", F.floor(F.unix_seconds("landed_at") / 86400)).where("name is not null and day is not null")
    # Copies of a line are equal, so the last line of an instant is the same with and without them.
    states = lines.repartition("name", "day").groupBy("name", "day", "landed_at").agg(F.max_by(F.struct(*content), F.struct(*ORDER_COLUMNS)).alias("now"))
    values = [F.col(f"now.{c}") for c in content]
    missing = [v.isNull() for v in values]  # hashes pass over nulls
    states = states.withColumn("digest", F.struct(F.xxhash64(*values, *missing), F.xxhash64(F.lit("second"), *missing, *values)))
    by_day, in_day = Window.partitionBy("name").orderBy("day"), Window.partitionBy("name", "day").orderBy("landed_at")

    ends = states.groupBy("name", "day").agg(F.max_by("digest", "landed_at").alias("last"))
    ends = ends.select("name", "day", F.lag("last").over(by_day).alias("day_before"))
    previous = F.when(F.row_number().over(in_day) == 1, F.col("day_before")).otherwise(F.lag("digest").over(in_day))
    begun = states.join(ends, ["name", "day"], "left").withColumn("previous", previous)
    begun = begun.where(~F.col("digest").eqNullSafe(F.col("previous"))).select("name", "day", "landed_at", "now")

    days = begun.groupBy("name", "day").agg(F.count("*").alias("n"), F.min("landed_at").alias("first"))
    earlier = F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("name", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.lead("first").over(by_day).alias("next_day"))
    return begun.join(days, ["name", "day"], "left").select(
        "name",
        (F.col("earlier") + F.row_number().over(in_day)).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.coalesce(F.lead("landed_at").over(in_day), F.col("next_day")).alias("valid_to"),
        *[F.col(f"now.{c}").alias(c.lower()) for c in content],
    )


GOALS = ["pic50", "logs", "ligand_efficiency"]


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Which of the distinct ``points`` (three columns) no other one matches or exceeds in all columns.

    Points are taken from the largest first column down. Those kept so far form a staircase
    in the other two columns, which shows at once whether one of them beats the next point.
    """
    keep, second, third = np.zeros(len(points), bool), [], []
    for k in np.lexsort(-points.T[::-1]):
        _, y, z = points[k]
        at = bisect_left(second, y)
        if at < len(second) and third[at] >= z:
            continue
        keep[k] = True
        end = at + (at < len(second) and second[at] == y)
        while at and third[at - 1] <= z:
            at -= 1
        second[at:end], third[at:end] = [y], [z]
    return keep


def _frontiers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The unbeaten points of each group among all rows of a partition; only these are held."""
    best = None
    for batch in batches:
        both = (batch if best is None else pd.concat([best, batch])).drop_duplicates(ignore_index=True)
        groups = both.groupby("group").indices.values()
        best = both.iloc[np.sort(np.concatenate([rows[unbeaten(both[GOALS].to_numpy()[rows])] for rows in groups]))] if len(both) else both
    if best is not None:
        yield best


def lead_frontier(cleaned: DataFrame) -> DataFrame:
    """Drug-like compounds that no other one of their target beats on potency, solubility and efficiency together.

    Beaten points are dropped where they lie, then in parts of each target, then in each
    target, so only the few candidates of a part ever meet.
    """
    fit = (F.col("lipinski_compliant") == 1) & F.greatest(*[F.col(f"{m}_outlier") for m in OUTLIER_MEASURES]).eqNullSafe(0)
    group = F.coalesce(F.concat(F.lit("="), "target"), F.lit("")).alias("group")  # a missing target is a group too
    rows = cleaned.where(fit).dropna(subset=GOALS).select("record_id", "name", "target", *GOALS, group)
    schema = "group string, pic50 double, logs double, ligand_efficiency double"
    found = rows.select("group", *GOALS).mapInPandas(_frontiers, schema)
    found = found.repartition("group", F.pmod(F.xxhash64(*GOALS), F.lit(64))).mapInPandas(_frontiers, schema)
    found = found.repartition("group").mapInPandas(_frontiers, schema)
    return rows.join(found, ["group", *GOALS], "left_semi").select("record_id", "name", "target", *GOALS)


def shared_structures(cleaned: DataFrame) -> DataFrame:
    """Structures registered under two or more compound names (case and surrounding white space aside).

    Structures and names alone tell which ones are shared; only the rows of those are summed up.
    """
    number = F.regexp_extract("record_id", "([0-9]+)$", 1).cast("long")
    rows = cleaned.withColumns({"smiles": strip_ws("smiles"), "canonical": F.lower(strip_ws("name"))})
    names = rows.where("canonical is not null").select("smiles", "canonical").distinct().groupBy("smiles").agg(F.count("*").alias("n_names")).where("n_names >= 2")
    return (
        rows.join(names, rows["smiles"].eqNullSafe(names["smiles"])).drop(names["smiles"])
        .groupBy("smiles", "n_names")
        .agg(
            F.count("*").alias("n_compounds"),
            F.count_distinct("target").alias("n_targets"),
            F.min(F.struct(number, F.col("record_id"))).getField("record_id").alias("first_record_id"),
            F.min("pic50").alias("min_pic50"),
            F.max("pic50").alias("max_pic50"),
        )
        .select("smiles", "n_compounds", "n_names", "n_targets", "first_record_id", "min_pic50", "max_pic50")
    )


def potency_by_protein(validated: DataFrame) -> DataFrame:
    """Potency per single protein; a compound with a combined target label counts under each protein it names.

    A slash separates proteins unless a digit follows: CDK4/6 is one.
    """
    named = F.transform(F.split("target", "/(?![0-9])"), lambda p: F.upper(strip_ws(p)))
    proteins = F.array_distinct(F.filter(named, lambda p: p != ""))
    each = validated.withColumn("proteins", proteins).withColumn("protein", F.explode("proteins"))
    return each.groupBy("protein").agg(
        F.count("*").alias("n_compounds"),
        F.count_if(F.size("proteins") >= 2).alias("n_shared"),
        rounded_mean("pic50", 3).alias("avg_pic50"),
        F.max("pic50").alias("max_pic50"),
        F.count_if(F.col("lipinski_compliant") == 1).alias("n_lipinski_compliant"),
    )
