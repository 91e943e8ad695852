"""Job entry points: each takes a SparkSession and the folder holding the landed tables.

``root`` holds ``compound_rows``, ``landed_objects`` and ``load_log`` as Parquet.
Every job reads whole tables and returns a lazy DataFrame (the cleaning steps
run their small statistics passes eagerly and write one intermediate table
under the checkpoint folder).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from compoundry.plans import analytics as A
from compoundry.plans import compounds as C
from compoundry.plans import data_quality as Q
from compoundry.plans import loading as L
from compoundry.plans import reports as R
from compoundry.plans.cleaning import (
    Cleaning,
    dedup_keep_first as _dedup,
    drop_blank_structures as _drop_blank,
    fill_nulls,
    normalize_names as _normalize,
    parse_raw,
)
from compoundry.plans.publish import constraint_violations as _constraints
from compoundry.plans.publish import published_rows
from compoundry.plans.successive import SuccessiveCleanings
from compoundry.schemas import OUTLIER_MEASURES, PARSED_SCHEMA
from compoundry.session import small_splits
from compoundry.sources.tables import compound_rows, landed_objects, load_log


# Cleaning runs already made in this process, keyed by session and input signature.
_RUNS: dict[tuple, Cleaning | SuccessiveCleanings] = {}
_MAX_RUNS = 4


def input_signature(*tables: DataFrame) -> tuple | None:
    """The files of each table with their sizes and modification times: changes whenever the input changes.

    None when the files cannot be examined (for example a scheme the filesystem
    layer does not know); the run is then not shared.
    """
    from compoundry.sources.listing import file_versions

    try:
        versions = tuple(file_versions(t.inputFiles()) for t in tables)
    except (OSError, ValueError):
        return None
    return None if None in versions else versions


def _shared_run(spark: SparkSession, make: Callable[[], Cleaning | SuccessiveCleanings], *tables: DataFrame):
    """What ``make`` returns, made once per session and state of the ``tables`` that it reads."""
    signature = input_signature(*tables)
    if signature is None:
        return make()
    key = (spark.sparkContext.applicationId, signature)
    run = _RUNS.get(key)
    if run is None:
        if len(_RUNS) >= _MAX_RUNS:
            _RUNS.pop(next(iter(_RUNS)))
        run = _RUNS[key] = make()
    return run


def cleaning(spark: SparkSession, root: str) -> Cleaning:
    """The cleaning run over ``root``'s landed rows, made once per session and input.

    Reports and queries over the cleaned table share one run, as they would
    share one published table: its intermediate table is written once and its
    statistics collected once. A change to any input file (path, size or
    modification time) gives a new run.
    """
    raw = compound_rows(spark, root)
    return _shared_run(spark, lambda: Cleaning(raw), raw)


def loaded_and_landed(spark: SparkSession, root: str) -> SuccessiveCleanings:
    """The cleaning runs over the files that the attempt log has seen finish and over all landed files; shared like ``cleaning``."""
    raw, log = compound_rows(spark, root), load_log(spark, root)
    files = L.done_files(log).withColumnRenamed("object_key", "src_file")
    return _shared_run(spark, lambda: SuccessiveCleanings(raw, files), raw, log)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaning(spark, root).table


# Cleaning steps -----------------------------------------------------------


def raw_value_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Landed text typed: missing tokens to null, numeric text to double (strict)."""
    return parse_raw(compound_rows(spark, root))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first parsed row of each compound name in file order."""
    return _dedup(parse_raw(compound_rows(spark, root)))


def drop_blank_structures(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows with a present, non-blank structure string."""
    return _drop_blank(parse_raw(compound_rows(spark, root)))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """First copies with a structure, missing measures filled with exact column medians."""
    run = cleaning(spark, root)
    return fill_nulls(run.survivors, run.medians).select(*[f.name for f in PARSED_SCHEMA.fields])


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """The landed table with lower-cased, underscore-separated column names."""
    return _normalize(compound_rows(spark, root))


def lipinski_rules(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", "lipinski_violations", "lipinski_compliant")


def ligand_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", "ligand_efficiency")


def solubility_class(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", "solubility_class")


def potency_class(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", "potency_class")


def iqr_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", *[f"{c}_outlier" for c in OUTLIER_MEASURES])


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root).select("name", "record_id")


def clean_compounds(spark: SparkSession, root: str) -> DataFrame:
    """The 21-column cleaned table, read back from the cleaned zone, where a local copy, the audit and the quality report are written too."""
    from compoundry.plans.refresh import Zones, clean_stage

    return clean_stage(spark, cleaning(spark, root), Zones(L.scratch_dir(spark, "cleaned-zone")))


# Reports over the cleaned table --------------------------------------------


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.cleaning_audit(spark, cleaning(spark, root))


def quality_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.quality_totals(cleaned(spark, root))


def class_distributions(spark: SparkSession, root: str) -> DataFrame:
    return R.class_distributions(cleaned(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.numeric_summary(cleaned(spark, root))


def numeric_summary_by_target(spark: SparkSession, root: str) -> DataFrame:
    return R.numeric_summary_by_target(cleaned(spark, root))


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    run = cleaning(spark, root)
    return R.outlier_fences(run.table, quartiles=run.imputed_quartiles)


def target_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return R.target_quartiles(cleaned(spark, root))


def lipinski_rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.lipinski_rule_breakdown(cleaned(spark, root))


def class_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return R.class_crosstab(cleaned(spark, root))


def outlier_counts_by_target(spark: SparkSession, root: str) -> DataFrame:
    return R.outlier_counts_by_target(cleaned(spark, root))


def property_correlations(spark: SparkSession, root: str) -> DataFrame:
    return R.property_correlations(cleaned(spark, root))


def ligand_efficiency_by_target(spark: SparkSession, root: str) -> DataFrame:
    return R.ligand_efficiency_by_target(cleaned(spark, root))


def approx_property_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_property_quantiles(cleaned(spark, root))


def approx_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_outlier_fences(cleaned(spark, root))


def approx_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_names(parse_raw(compound_rows(spark, root)))


# Named queries, views and chart data -----------------------------------------


def target_statistics(spark: SparkSession, root: str) -> DataFrame:
    return A.target_statistics(cleaned(spark, root))


def drug_like_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.drug_like_candidates(cleaned(spark, root))


def target_comparison(spark: SparkSession, root: str) -> DataFrame:
    return A.target_comparison(cleaned(spark, root))


def solubility_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.solubility_profile(cleaned(spark, root))


def outlier_listing(spark: SparkSession, root: str) -> DataFrame:
    return A.outlier_listing(cleaned(spark, root))


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    return A.quality_metrics(cleaned(spark, root))


def quality_metrics_short(spark: SparkSession, root: str) -> DataFrame:
    return A.quality_metrics_short(cleaned(spark, root))


def compound_summary(spark: SparkSession, root: str) -> DataFrame:
    """The view ``compound_summary`` over the published rows, registered anew."""
    return _view(spark, root, "compound_summary")


def potency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The view ``potency_ranking`` over the published rows, registered anew."""
    return _view(spark, root, "potency_ranking")


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    from compoundry.plans.refresh import register_temp_views

    register_temp_views(spark, published_rows(cleaned(spark, root)))
    return spark.table(name)


def targets_by_size(spark: SparkSession, root: str) -> DataFrame:
    return A.targets_by_size(cleaned(spark, root))


def targets_by_potency(spark: SparkSession, root: str) -> DataFrame:
    return A.targets_by_potency(cleaned(spark, root))


def top_per_target(spark: SparkSession, root: str) -> DataFrame:
    return A.top_per_target(cleaned(spark, root))


def load_count(spark: SparkSession, root: str) -> DataFrame:
    return A.load_count(cleaned(spark, root))


def validated_compounds(spark: SparkSession, root: str) -> DataFrame:
    return A.validated(published_rows(cleaned(spark, root)))


def candidate_shortlist(spark: SparkSession, root: str) -> DataFrame:
    return A.candidate_shortlist(cleaned(spark, root))


def chart_target_potency(spark: SparkSession, root: str) -> DataFrame:
    return A.chart_target_potency(cleaned(spark, root))


def chart_property_space(spark: SparkSession, root: str) -> DataFrame:
    return A.chart_property_space(A.validated(published_rows(cleaned(spark, root))))


def chart_solubility(spark: SparkSession, root: str) -> DataFrame:
    return A.chart_solubility(A.validated(published_rows(cleaned(spark, root))))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return _constraints(cleaned(spark, root))


# Checks of the landed rows ------------------------------------------------------


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return Q.conflicting_duplicates(compound_rows(spark, root))


def lost_compounds(spark: SparkSession, root: str) -> DataFrame:
    return Q.lost_compounds(compound_rows(spark, root))


def target_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.target_spelling_variants(cleaned(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.name_variants(cleaned(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row that cleaning removes, with the reason, written to a table of its own."""
    path = L.scratch_dir(spark, "cleaned-quarantine")
    Q.quarantine_bad_rows(compound_rows(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.unparseable_values(compound_rows(spark, root))


def missing_cells_by_column(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_cells_by_column(compound_rows(spark, root))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.file_row_counts(compound_rows(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return Q.repeated_deliveries(compound_rows(spark, root))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_files(compound_rows(spark, root))


# Load bookkeeping -------------------------------------------------------------


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_reconciliation(landed_objects(spark, root), compound_rows(spark, root))


def file_load_status(spark: SparkSession, root: str) -> DataFrame:
    return L.file_load_status(load_log(spark, root))


def files_pending_load(spark: SparkSession, root: str) -> DataFrame:
    return L.files_pending_load(landed_objects(spark, root), load_log(spark, root))


def publish_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned table over files already loaded vs over all landed files."""
    runs = loaded_and_landed(spark, root)
    return L.publish_diff(*runs.replaced(), runs.shared())


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the files that the attempt log has not seen finish, in a fresh zone and log copy."""
    log_dir = L.scratch_dir(spark, "load-log")
    load_log(spark, root).write.parquet(log_dir)
    zone = L.scratch_dir(spark, "raw-zone")
    return L.incremental_load(spark, compound_rows(spark, root), log_dir, zone)


def merge_new_batches(spark: SparkSession, root: str) -> DataFrame:
    """Publish the loaded files' valid rows, then merge in those of all files; rule-breaking rows go to a rejects table."""
    from compoundry.plans import change_sets
    from compoundry.plans.publish import without_rejects

    db, rejects = f"compoundry_merge_{uuid.uuid4().hex[:12]}", L.scratch_dir(spark, "publish-rejects")
    change_sets.create(spark, db, "compounds", L.scratch_dir(spark, "warehouse"))
    runs = loaded_and_landed(spark, root)
    change_sets.merge(spark, without_rejects(runs.old.table, rejects), db, "compounds")
    return change_sets.merge(spark, without_rejects(runs.new.table, rejects), db, "compounds")


# Publishing, CSV round trip, SQL over the views, analysis stage ----------------


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table written as CSV with a header and read back with the cleaned schema."""
    from compoundry.schemas import CLEANED_SCHEMA
    from compoundry.sources.csv_files import read_csv, write_csv

    path = L.scratch_dir(spark, "cleaned-csv")
    write_csv(cleaned(spark, root), path)
    return read_csv(spark, path, CLEANED_SCHEMA)


def publish_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned rows as ``compounds`` with its views; rows that break a table rule go to a rejects table."""
    return publish_valid_compounds(spark, root)


DEFAULT_VIEW_SQL = "SELECT * FROM compound_summary ORDER BY avg_pic50 DESC"


def sql_over_views(spark: SparkSession, root: str, sql: str = DEFAULT_VIEW_SQL) -> DataFrame:
    """Caller SQL over ``compounds``, ``compound_summary`` and ``potency_ranking``; lower-cased columns."""
    from compoundry.plans.publish import run_sql
    from compoundry.plans.refresh import register_temp_views

    register_temp_views(spark, published_rows(cleaned(spark, root)))
    return run_sql(spark, sql)


def analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the chart datasets, the shortlist and the short metrics; list what was written."""
    from compoundry.plans.refresh import analysis_run as _analysis

    return _analysis(spark, published_rows(cleaned(spark, root)), L.scratch_dir(spark, "analysis"))


# Models -----------------------------------------------------------------------------


def potency_regression(spark: SparkSession, root: str) -> DataFrame:
    from compoundry.plans.models import potency_regression as _fit

    return _fit(cleaned(spark, root))


def potency_class_model(spark: SparkSession, root: str) -> DataFrame:
    from compoundry.plans.models import potency_class_model as _fit

    return _fit(cleaned(spark, root))


def publish_valid_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned rows that keep the table rules, quarantining the rest with the rules they break."""
    from compoundry.plans.publish import publish_valid

    db = f"compoundry_{uuid.uuid4().hex[:12]}"
    return publish_valid(
        spark, cleaned(spark, root), L.scratch_dir(spark, "publish-quarantine"), db, "compounds",
        L.scratch_dir(spark, "published"), database_location=L.scratch_dir(spark, "warehouse"),
    )


def lab_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per lab: files, lines, repeated deliveries, blank structures, missing potencies, unreadable cells, late files."""
    return Q.lab_quality(compound_rows(spark, root))


# Single compounds -------------------------------------------------------------------


def compound_master(spark: SparkSession, root: str) -> DataFrame:
    return C.compound_master(compound_rows(spark, root))


def compound_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every compound's measurements, written to a table of their own."""
    path = L.scratch_dir(spark, "compound-history")
    with small_splits(spark):
        C.compound_history(compound_rows(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def lead_frontier(spark: SparkSession, root: str) -> DataFrame:
    return C.lead_frontier(cleaned(spark, root))


def shared_structures(spark: SparkSession, root: str) -> DataFrame:
    return C.shared_structures(cleaned(spark, root))


def potency_by_protein(spark: SparkSession, root: str) -> DataFrame:
    return C.potency_by_protein(A.validated(cleaned(spark, root)))


def plate_control_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.plate_control_check(compound_rows(spark, root))


def load_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    return L.load_delay_by_day(compound_rows(spark, root), load_log(spark, root))
