"""The end-to-end refresh (land, clean, publish, verify) and the analysis stage.

Each stage reads what the previous stage wrote, so a run stopped at any stage
can be rerun from the start with the same input and ends with the same
published rows: landing and the cleaned zone are replaced, and publishing
replaces the table content in one statement after the constraint check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.plans import analytics as A
from compoundry.plans import reports as R
from compoundry.plans.cleaning import Cleaning
from compoundry.plans.data_quality import quarantine_bad_rows
from compoundry.plans.publish import compound_summary_view_sql, potency_ranking_view_sql, publish_valid
from compoundry.schemas import CLEANED_SCHEMA
from compoundry.sources.csv_files import land_raw_files, read_csv, write_csv


@dataclass(frozen=True)
class Zones:
    """Folders of one deployment: raw zone, cleaned zone, local copy, reports, quarantine."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def local_copy(self) -> str:
        return f"{self.root}/local/cleaned"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/cleaned_quarantine"


def clean_stage(spark: SparkSession, run: Cleaning, zones: Zones) -> DataFrame:
    """Write what a cleaning run leaves behind: the cleaned zone, the local copy, the quality report and the quarantine.

    Returns the cleaned table read back from the cleaned zone.
    """
    cleaned = run.table
    write_csv(cleaned, zones.cleaned)
    # The local copy is taken from the written zone, not recomputed.
    write_csv(read_csv(spark, zones.cleaned, CLEANED_SCHEMA), zones.local_copy)
    reports = {
        "cleaning_audit": R.cleaning_audit(spark, run),
        "quality_totals": R.quality_totals(cleaned),
        "class_distributions": R.class_distributions(cleaned),
        "numeric_summary": R.numeric_summary(cleaned),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{zones.reports}/{name}")
    quarantine_bad_rows(run.raw).write.mode("overwrite").parquet(zones.quarantine)
    return read_csv(spark, zones.cleaned, CLEANED_SCHEMA)


def refresh(
    spark: SparkSession,
    input_root: str,
    zones: Zones,
    database: str = "compoundry",
    location: str | None = None,
) -> DataFrame:
    """Land the raw files, clean them, publish the table and views, and verify the load.

    Rows that break a table rule go to the rejects folder. Stops with ``MissingInput``
    when there is no input; later stages' outputs are then left as they were. Returns
    the published table.
    """
    land_raw_files(spark, input_root, zones.raw)
    cleaned = clean_stage(spark, Cleaning(spark.read.parquet(zones.raw)), zones)
    return publish_valid(spark, cleaned, f"{zones.root}/rejects", database, "compounds", location, database_location=f"{zones.root}/warehouse")


def register_temp_views(spark: SparkSession, published: DataFrame) -> None:
    """Session views ``compounds``, ``compound_summary`` and ``potency_ranking`` over published rows."""
    published.createOrReplaceTempView("compounds")
    spark.sql(compound_summary_view_sql("compounds")).createOrReplaceTempView("compound_summary")
    spark.sql(potency_ranking_view_sql("compounds")).createOrReplaceTempView("potency_ranking")


ANALYSIS_DATASETS = (
    "chart_target_potency",
    "chart_property_space",
    "chart_solubility",
    "candidate_shortlist",
    "quality_metrics_short",
)


def analysis_datasets(table: DataFrame) -> dict[str, DataFrame]:
    """The analysis stage's outputs over the published rows."""
    valid = A.validated(table)
    return {
        "chart_target_potency": A.chart_target_potency(table),
        "chart_property_space": A.chart_property_space(valid),
        "chart_solubility": A.chart_solubility(valid),
        "candidate_shortlist": A.candidate_shortlist(table),
        "quality_metrics_short": A.quality_metrics_short(table),
    }


def analysis_run(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """Write each analysis dataset as Parquet under ``out_dir``; return (dataset, path, n_rows)."""
    rows = []
    for name, df in analysis_datasets(table).items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "dataset string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "dataset").orderBy(F.array_position(F.array(*[F.lit(n) for n in ANALYSIS_DATASETS]), F.col("dataset")))
