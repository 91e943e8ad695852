"""The cleaning job: landed compound rows in, the 21-column cleaned table out.

Order of steps (the order is part of the result): type the text, keep the first
row of each name in file order, drop blank structures, fill missing measures
with exact medians of the surviving rows, normalise column names, score and
classify, flag values outside the interquartile fences of the imputed values,
number the rows gap-free in file order, stamp the status.

Physical plan: one shuffle by name (map-side reduced), one range shuffle by
file order whose output is written once; every statistic is a small aggregate
of that written table, collected as literals. No row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compoundry.functions.parsing import NUMBER_PATTERN, is_blank, parse_text, strip_ws
from compoundry.functions.properties import (
    compliant,
    flag,
    ligand_efficiency,
    potency_class,
    rule_violations,
    solubility_class,
)
from compoundry.operators.dedup import keep_first
from compoundry.session import materialize, small_splits
from compoundry.sources.tables import spread
from compoundry.operators.quantiles import quantiles_from_counts
from compoundry.operators.sequence import number_with_sizes, partition_sizes, sort_and_tag
from compoundry.schemas import (
    CLEANED_COLUMNS,
    CSV_COLUMNS,
    IQR_MULTIPLIER,
    ORDER_COLUMNS,
    OUTLIER_MEASURES,
    RAW_MEASURES,
    RAW_TEXT_COLUMNS,
    RECORD_ID_FORMAT,
    VALIDATED,
)


def parse_raw(raw: DataFrame) -> DataFrame:
    """Type landed text: tokens become null, numeric text becomes double, strictly.

    Text columns keep any other text unchanged; other columns pass through.
    The numeric parse runs in stages (strip, then test and cast, then pick) so
    each expression is evaluated once per cell.
    """
    measures = [c for c in raw.columns if c in RAW_MEASURES]
    stripped = raw.withColumns({f"_s_{c}": strip_ws(c) for c in measures})
    tested = stripped.withColumns(
        {
            **{f"_d_{c}": F.col(f"_s_{c}").try_cast("double") for c in measures},
            **{f"_ok_{c}": F.col(f"_s_{c}").rlike(NUMBER_PATTERN) for c in measures},
        }
    )
    out = []
    for c in raw.columns:
        if c in RAW_TEXT_COLUMNS:
            out.append(parse_text(c).alias(c))
        elif c in RAW_MEASURES:
            d = F.col(f"_d_{c}")
            out.append(F.when(F.col(f"_ok_{c}") & (F.abs(d) < F.lit(float("inf"))), d).alias(c))
        else:
            out.append(F.col(c))
    return tested.select(*out)


def dedup_keep_first(parsed: DataFrame, key: str = "name") -> DataFrame:
    """The first row of each name in file order; all null names form one key."""
    return keep_first(parsed, [key], list(ORDER_COLUMNS))


def drop_blank_structures(df: DataFrame, col: str = "smiles") -> DataFrame:
    """Drop rows whose structure is null or only white space; kept values are untouched."""
    return df.where(~is_blank(col))


def normalized_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and replace spaces by underscores; fail on a collision."""
    new = [normalized_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dup}")
    return df.toDF(*new)


def fill_nulls(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each column by its value (a None value leaves the column as it is)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items() if v is not None}
    )


def add_scores(df: DataFrame) -> DataFrame:
    """Rule-of-five count and flag, ligand efficiency, solubility and potency classes."""
    v = rule_violations()
    return df.withColumns(
        {
            "lipinski_violations": v,
            "lipinski_compliant": compliant(v),
            "ligand_efficiency": ligand_efficiency(),
            "solubility_class": solubility_class(),
            "potency_class": potency_class(),
        }
    )


def outlier_flags(fences: dict[str, tuple[float, float] | None]) -> dict:
    """``<col>_outlier`` = 1 strictly outside [lower, upper]; 0 inside, for nulls, or without fences."""
    out = {}
    for c, f in fences.items():
        if f is None:
            out[f"{c}_outlier"] = F.lit(0)
        else:
            lo, hi = f
            out[f"{c}_outlier"] = flag((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).cast("int")
    return out


def iqr_fences(q1: float | None, q3: float | None, k: float = IQR_MULTIPLIER) -> tuple[float, float] | None:
    if q1 is None or q3 is None:
        return None
    iqr = q3 - q1
    return (q1 - k * iqr, q3 + k * iqr)


STATISTICS_DDL = "kind string, key string, n long, a double, b double"


def measure_counts(rows: DataFrame, measures: Sequence[str], weight: str = "1") -> DataFrame:
    """(column, value, weight): how often each measure has each value, null included; a row counts ``weight`` times."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"), F.expr(weight).cast("long").alias("weight")) for c in measures])
    return rows.select(F.inline(pairs)).groupBy("column", "value").agg(F.sum("weight").alias("weight"))


def measure_statistics(counts: DataFrame, flagged: Sequence[str]) -> DataFrame:
    """Median, null count and, for the ``flagged`` measures, quartiles after imputation, from ``measure_counts``; a few rows."""
    present = counts.where(F.col("value").isNotNull())
    nulls = counts.where(F.col("value").isNull()).select("column", F.col("weight").alias("nulls"))
    med = quantiles_from_counts(present, ["column"], [0.5], ["median"])
    # Imputed values = the present values plus one copy of the median per null.
    fills = med.join(nulls, "column").where(F.col("median").isNotNull()).select(
        "column", F.col("median").alias("value"), F.col("nulls").alias("weight")
    )
    imputed = (
        present.unionByName(fills)
        .where(F.col("column").isin(*flagged))
        .groupBy("column", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    quart = quantiles_from_counts(imputed, ["column"], [0.25, 0.75], ["q1", "q3"])
    none = F.lit(None).cast("double")
    rows = (
        med.select(F.lit("median"), "column", "n", "median", none)
        .unionAll(nulls.select(F.lit("nulls"), "column", "nulls", none, none))
        .unionAll(quart.select(F.lit("quartiles"), "column", "n", "q1", "q3"))
    )
    return rows.toDF(*[f.split()[0] for f in STATISTICS_DDL.split(", ")])


@dataclass
class MeasureStatistics:
    """Medians, quartiles and fences, looked up in collected rows of ``measure_statistics``."""

    _statistics: list
    measures: Sequence[str] = RAW_MEASURES
    flagged: Sequence[str] = OUTLIER_MEASURES

    def _of(self, kind: str) -> list:
        return [r for r in self._statistics if r["kind"] == kind]

    @cached_property
    def medians(self) -> dict[str, float | None]:
        """Exact median of each raw measure over the survivors (None for an all-null column)."""
        got = {r["key"]: r["a"] for r in self._of("median")}
        return {c: got.get(c) for c in self.measures}

    @cached_property
    def imputed_quartiles(self) -> dict[str, tuple[int, float | None, float | None]]:
        """(n, q1, q3) of each flagged measure after imputation."""
        got = {normalized_name(r["key"]): (r["n"], r["a"], r["b"]) for r in self._of("quartiles")}
        return {c: got.get(c, (0, None, None)) for c in self.flagged}

    @cached_property
    def fences(self) -> dict[str, tuple[float, float] | None]:
        return {c: iqr_fences(q1, q3) for c, (_, q1, q3) in self.imputed_quartiles.items()}

    def completed(self, survivors: DataFrame) -> DataFrame:
        """The surviving rows with missing measures filled, names normalised, scores, classes and outlier flags."""
        filled = fill_nulls(survivors, self.medians)
        return add_scores(normalize_names(filled)).withColumns(outlier_flags(self.fences))


def stamped(numbered: DataFrame, number: str, *keep: str) -> DataFrame:
    """The cleaned columns, with the record id made from the column ``number``, and the columns ``keep``."""
    out = numbered.withColumns({"record_id": F.format_string(RECORD_ID_FORMAT, F.col(number)), "data_quality": F.lit(VALIDATED)})
    return out.select(*CLEANED_COLUMNS, *keep)


class Cleaning(MeasureStatistics):
    """One cleaning run over landed rows, with the statistics it used.

    ``table`` is the cleaned DataFrame. The statistics are computed on first
    use, all in one Spark job over the written intermediate table: null counts,
    exact medians, exact quartiles of the imputed values and the row count of
    each sort partition (for the record numbers). Each comes back as a handful
    of rows, whatever the data size.
    """

    def __init__(self, raw: DataFrame, measures: Sequence[str] = RAW_MEASURES, flagged: Sequence[str] = OUTLIER_MEASURES):
        self.raw, self.measures, self.flagged = raw, measures, flagged

    @cached_property
    def parsed(self) -> DataFrame:
        # Parsing runs before the first shuffle, so an under-split input is spread first. The survivors
        # are written from small parts, so those are what counts.
        with small_splits(self.raw.sparkSession):
            return parse_raw(spread(self.raw))

    @cached_property
    def survivors(self) -> DataFrame:
        """First copies with a structure, sorted by file order and written once."""
        kept = drop_blank_structures(dedup_keep_first(self.parsed))
        return sort_and_tag(kept, ORDER_COLUMNS, "survivors")

    @cached_property
    def _statistics(self) -> list:
        surv = self.survivors
        # One row per distinct (measure, value): small, written once and read by every statistic below.
        counts = materialize(measure_counts(surv, self.measures), "value-counts")
        none = F.lit(None).cast("double")
        sizes = partition_sizes(surv).select(F.lit("part"), F.col("part").cast("string"), "size", none, none)
        return measure_statistics(counts, [c for c in self.measures if normalized_name(c) in self.flagged]).unionAll(sizes).collect()

    @cached_property
    def partition_sizes(self) -> dict[int, int]:
        return {int(r["key"]): r["n"] for r in self._of("part")}

    @cached_property
    def null_counts(self) -> dict[str, int]:
        got = {r["key"]: r["n"] for r in self._of("nulls")}
        return {"_rows": sum(self.partition_sizes.values()), **{c: got.get(c, 0) for c in self.measures}}

    @cached_property
    def table(self) -> DataFrame:
        """The 21-column cleaned table."""
        return self.cleaned(self.survivors)

    def cleaned(self, survivors: DataFrame, *keep: str) -> DataFrame:
        """The cleaned rows of some of the survivors, with the columns ``keep`` as they are."""
        return stamped(number_with_sizes(self.completed(survivors), self.partition_sizes, "_n"), "_n", *keep)

    def stages(self) -> dict[str, int]:
        """Row counts of each stage: input lines, after dedup, after validation."""
        lines = self.parsed.select(*ORDER_COLUMNS, "name")
        agg = lines.agg(
            F.count_distinct(*ORDER_COLUMNS).alias("input"),
            F.count_distinct("name").alias("names"),
            F.max(F.col("name").isNull().cast("int")).alias("has_null"),
        ).first()
        after_dedup = (agg["names"] or 0) + (agg["has_null"] or 0)
        return {"input": agg["input"], "after_dedup": after_dedup, "output": self.null_counts["_rows"]}


def clean_compounds(raw: DataFrame) -> DataFrame:
    """Landed compound rows (text, with src_file/src_line order keys) -> cleaned table."""
    missing = [c for c in (*ORDER_COLUMNS, *CSV_COLUMNS) if c not in raw.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return Cleaning(raw).table
