"""Each job against its DuckDB reference SQL on the small data set and the odd-rows data set."""

import pytest

from comparison import diff, duck, run_sql
from compoundry import jobs
from compoundry.plans import reference_sql as S

PAIRS = {
    "raw_value_parsing": S.RAW_VALUE_PARSING_SQL,
    "dedup_keep_first": S.FIRST_ROW_PER_NAME_SQL,
    "drop_blank_structures": S.NON_BLANK_STRUCTURES_SQL,
    "impute_median": S.MEDIAN_IMPUTED_SQL,
    "normalize_names": S.NORMALIZED_NAMES_SQL,
    "lipinski_rules": S.LIPINSKI_RULES_SQL,
    "ligand_efficiency": S.LIGAND_EFFICIENCY_SQL,
    "solubility_class": S.SOLUBILITY_CLASS_SQL,
    "potency_class": S.POTENCY_CLASS_SQL,
    "iqr_outlier_flags": S.OUTLIER_FLAGS_SQL,
    "record_ids": S.RECORD_IDS_SQL,
    "clean_compounds": S.CLEANED_COMPOUNDS_SQL,
    "quality_totals": S.QUALITY_TOTALS_SQL,
    "class_distributions": S.CLASS_DISTRIBUTIONS_SQL,
    "outlier_fences": S.OUTLIER_FENCES_SQL,
    "target_quartiles": S.TARGET_QUARTILES_SQL,
    "lipinski_rule_breakdown": S.LIPINSKI_RULE_BREAKDOWN_SQL,
    "class_crosstab": S.CLASS_CROSSTAB_SQL,
    "outlier_counts_by_target": S.OUTLIER_COUNTS_BY_TARGET_SQL,
    "target_statistics": S.TARGET_STATISTICS_SQL,
    "drug_like_candidates": S.DRUG_LIKE_CANDIDATES_SQL,
    "target_comparison": S.TARGET_COMPARISON_SQL,
    "solubility_profile": S.SOLUBILITY_PROFILE_SQL,
    "outlier_listing": S.OUTLIER_LISTING_SQL,
    "quality_metrics": S.QUALITY_METRICS_SQL,
    "quality_metrics_short": S.QUALITY_METRICS_SHORT_SQL,
    "compound_summary": S.COMPOUND_SUMMARY_SQL,
    "potency_ranking": S.POTENCY_RANKING_SQL,
    "top_per_target": S.TOP_PER_TARGET_SQL,
    "load_count": S.LOAD_COUNT_SQL,
    "candidate_shortlist": S.CANDIDATE_SHORTLIST_SQL,
    "chart_property_space": S.CHART_PROPERTY_SPACE_SQL,
    "chart_solubility": S.CHART_SOLUBILITY_SQL,
    "constraint_violations": S.CONSTRAINT_VIOLATIONS_SQL,
    "conflicting_duplicates": S.CONFLICTING_DUPLICATES_SQL,
    "lost_compounds": S.LOST_COMPOUNDS_SQL,
    "target_spelling_variants": S.TARGET_SPELLING_VARIANTS_SQL,
    "name_variants": S.NAME_VARIANTS_SQL,
    "quarantine_bad_rows": S.QUARANTINED_ROWS_SQL,
    "unparseable_values": S.UNPARSEABLE_VALUES_SQL,
    "missing_cells_by_column": S.MISSING_CELLS_BY_COLUMN_SQL,
    "file_row_counts": S.FILE_ROW_COUNTS_SQL,
    "repeated_deliveries": S.REPEATED_DELIVERIES_SQL,
    "late_files": S.LATE_FILES_SQL,
    "landing_reconciliation": S.LANDING_RECONCILIATION_SQL,
    "file_load_status": S.FILE_LOAD_STATUS_SQL,
    "files_pending_load": S.FILES_PENDING_LOAD_SQL,
    "publish_diff": S.CLEANED_TABLE_DIFF_SQL,
    "incremental_load": S.PENDING_FILE_ROWS_SQL,
    "numeric_summary": S.NUMERIC_SUMMARY_SQL,
    "numeric_summary_by_target": S.NUMERIC_SUMMARY_BY_TARGET_SQL,
    "chart_target_potency": S.CHART_TARGET_POTENCY_SQL,
    "lab_quality": S.LAB_QUALITY_SQL,
}

# Unrounded floating results: the engines add in different orders, so these
# agree to about 15 significant digits, not bit for bit.
CLOSE_PAIRS = {
    "property_correlations": S.PROPERTY_CORRELATIONS_SQL,
    "ligand_efficiency_by_target": S.LIGAND_EFFICIENCY_BY_TARGET_SQL,
}

ODD_CASES = [
    "clean_compounds", "quarantine_bad_rows", "conflicting_duplicates", "lost_compounds", "missing_cells_by_column",
    "file_row_counts", "repeated_deliveries", "file_load_status", "files_pending_load", "landing_reconciliation",
    "target_comparison", "compound_summary", "lab_quality",
]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_small(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    got = getattr(jobs, name)(spark, root).toPandas()
    exp = run_sql(duck(root), PAIRS[name])
    assert diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("name", [n for n in ODD_CASES if n in PAIRS])
def test_matches_reference_sql_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    got = getattr(jobs, name)(spark, root).toPandas()
    exp = run_sql(duck(root), PAIRS[name])
    assert diff(got, exp) is None, diff(got, exp)


@pytest.mark.parametrize("name", sorted(CLOSE_PAIRS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_close_to_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, root).toPandas()
    exp = run_sql(duck(root), CLOSE_PAIRS[name])
    assert diff(got, exp, digits=9) is None, diff(got, exp, digits=9)


def test_cleaning_audit_adds_up_and_matches_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    audit = {(r["step"], r["column"], r["metric"]): r["value"] for r in jobs.cleaning_audit(spark, root).collect()}
    con = duck(root)
    lines = con.sql(f"WITH {S.parsed_ctes()} SELECT count(*) FROM parsed").fetchall()[0][0]
    firsts, kept = con.sql(
        f"WITH {S.cleaned_ctes()} SELECT (SELECT count(*) FROM firsts), (SELECT count(*) FROM cleaned)"
    ).fetchall()[0]
    assert audit[("input", "*", "rows")] == lines and audit[("output", "*", "rows")] == kept
    assert audit[("dedup", "name", "removed")] == lines - firsts
    assert audit[("validate", "smiles", "dropped")] == firsts - kept
    assert audit[("input", "*", "rows")] == audit[("dedup", "name", "removed")] + audit[("validate", "smiles", "dropped")] + kept
    flagged = con.sql(f"WITH {S.cleaned_ctes()} SELECT sum(pic50_outlier + logp_outlier + logs_outlier + mw_outlier) FROM cleaned").fetchall()[0][0]
    assert audit[("flag", "*", "cells_flagged")] == flagged
    nulls = con.sql(f"WITH {S.cleaned_ctes()} SELECT count(*) - count(pIC50) FROM survivors").fetchall()[0][0]
    assert audit[("impute", "pic50", "filled")] == nulls and len(audit) == 21


def test_validated_compounds_are_the_published_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.validated_compounds(spark, root).drop("load_timestamp").toPandas()
    exp = run_sql(
        duck(root),
        S.CLEANED_COMPOUNDS_SQL.replace("SELECT * FROM cleaned", "")
        + """SELECT record_id, name, smiles, target, pic50, logp, logs, mw, tpsa,
             CAST(round(hba) AS INTEGER) AS hba, CAST(round(hbd) AS INTEGER) AS hbd, lipinski_violations, lipinski_compliant,
             ligand_efficiency, solubility_class, potency_class, pic50_outlier, logp_outlier, logs_outlier, mw_outlier,
             data_quality FROM cleaned WHERE data_quality = 'validated'""",
    )
    assert diff(got, exp) is None, diff(got, exp)
