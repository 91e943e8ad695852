"""The cleaning job and its rules on small tables built here (all values are made up for the tests)."""

import pytest
from pyspark.sql import Row

from compoundry.plans import analytics as A
from compoundry.plans.cleaning import Cleaning, normalize_names
from compoundry.schemas import CLEANED_COLUMNS

COLS = ["src_file", "src_line", "name", "smiles", "pIC50", "logP", "logS", "MW", "TPSA", "HBA", "HBD", "target"]

# An edge table: duplicates, a blank structure (a tab), a missing structure, missing
# measures, values exactly on the rule limits and the class edges.
EDGE = [
    ("f.csv", 1, "a", "CO", "7.0", "5.0", "-6.0", "500.0", "60", "10", "5", "KA"),
    ("f.csv", 2, "b", "C\\C#N", "8.0", "5.1", "-4.0", "500.5", "70", "11", "6", "KA"),
    ("f.csv", 3, "a", "CCO", "9.9", "1.0", "-1.0", "100.0", "10", "1", "1", "KB"),
    ("f.csv", 4, "c", "\t", "9.9", "1.0", "-1.0", "100.0", "10", "1", "1", "KB"),
    ("f.csv", 5, "c", "CCN", "9.9", "1.0", "-1.0", "100.0", "10", "1", "1", "KB"),
    ("f.csv", 6, "d", "CN", None, "2.0", "-2.0", "450.0", "80", None, "1", "KA"),
    ("f.csv", 7, "e", "CF", "8.0", "3.0", "-1.9", "480.0", "90", "3", "2", "KA"),
    ("f.csv", 8, "f", "CCl", "8.5", "4.0", "-3.0", "1500.0", "100", "5", "0", "KB"),
    ("f.csv", 9, "g", None, "9.9", "1.0", "-1.0", "100.0", "10", "1", "1", "KB"),
]


@pytest.fixture(scope="module")
def edge(spark):
    raw = spark.createDataFrame(EDGE, ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS))
    return Cleaning(raw).table.cache()


def test_edge_table_rows(edge):
    got = {r["record_id"]: r for r in edge.collect()}
    assert sorted(got) == ["MOL_0001", "MOL_0002", "MOL_0003", "MOL_0004", "MOL_0005"]
    expect = {
        "MOL_0001": ("a", 7.0, 10.0, 0, "Insoluble", "Low", (1, 0, 0, 0)),
        "MOL_0002": ("b", 8.0, 11.0, 4, "Poorly Soluble", "Moderate", (0, 0, 0, 0)),
        "MOL_0003": ("d", 8.0, 7.5, 0, "Moderately Soluble", "Moderate", (0, 0, 0, 0)),
        "MOL_0004": ("e", 8.0, 3.0, 0, "Soluble", "Moderate", (0, 0, 0, 0)),
        "MOL_0005": ("f", 8.5, 5.0, 1, "Moderately Soluble", "High", (1, 0, 0, 1)),
    }
    for rid, (name, pic50, hba, viol, sol, pot, flags) in expect.items():
        r = got[rid]
        assert (r["name"], r["pic50"], r["hba"], r["lipinski_violations"]) == (name, pic50, hba, viol)
        assert (r["solubility_class"], r["potency_class"]) == (sol, pot)
        assert (r["pic50_outlier"], r["logp_outlier"], r["logs_outlier"], r["mw_outlier"]) == flags
        assert r["data_quality"] == "validated"
    assert got["MOL_0001"]["lipinski_compliant"] == 1
    assert got["MOL_0001"]["ligand_efficiency"] == 7.0 * 1.37 / 500.0 * 1000


def test_edge_table_queries(edge):
    assert A.drug_like_candidates(edge).count() == 0  # 8.0 is not above 8.0
    assert A.top_per_target(edge).count() == 4
    metrics = {r["metric"]: r["value"] for r in A.quality_metrics(edge).collect()}
    assert metrics == {
        "Total Compounds": "5",
        "Validated Records": "5",
        "Lipinski Compliant": "3",
        "High Potency (>8.0)": "1",
        "Outliers Flagged": "3",
        "Unique Targets": "2",
    }


def test_validated_filter_is_applied(edge):
    from pyspark.sql import functions as F

    mixed = edge.withColumn("data_quality", F.when(F.col("name") == "f", "review").otherwise(F.col("data_quality")))
    assert A.target_statistics(mixed).where("target = 'KB'").count() == 0
    assert "f" not in [r["name"] for r in A.potency_ranking(mixed).collect()]
    assert "f" in [r["name"] for r in A.compound_summary(mixed).join(mixed, "target").select("name").collect()]


def test_dedup_keeps_first_in_file_order_across_files(spark):
    rows = [
        ("b.csv", 1, "x", "C1", "6", "1", "-1", "100", "1", "1", "1", "T"),
        ("a.csv", 9, "x", "C2", "7", "1", "-1", "100", "1", "1", "1", "T"),
        ("a.csv", 10, "X", "C3", "8", "1", "-1", "100", "1", "1", "1", "T"),
        ("a.csv", 2, None, "C4", "9", "1", "-1", "100", "1", "1", "1", "T"),
        ("a.csv", 3, None, "C5", "9", "1", "-1", "100", "1", "1", "1", "T"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS))
    out = {r["name"]: r["smiles"] for r in Cleaning(raw.repartition(3)).table.collect()}
    assert out == {"x": "C2", "X": "C3", None: "C4"}


def test_record_ids_grow_past_four_digits(spark):
    n = 10_050
    rows = [("f.csv", i, f"c{i}", "C", "7", "1", "-1", "100", "1", "1", "1", "T") for i in range(1, n + 1)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS))
    ids = Cleaning(raw.repartition(7)).table.select("name", "record_id").collect()
    by_name = {r["name"]: r["record_id"] for r in ids}
    assert by_name["c1"] == "MOL_0001" and by_name["c9999"] == "MOL_9999" and by_name["c10000"] == "MOL_10000"
    assert sorted(int(r["record_id"][4:]) for r in ids) == list(range(1, n + 1))


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([Row(**{"A b": 1, "a_b": 2})])
    with pytest.raises(ValueError):
        normalize_names(df)
    assert normalize_names(spark.createDataFrame([Row(**{"Mw Da": 1})])).columns == ["mw_da"]


def test_empty_input_gives_empty_tables_and_zero_reports(spark):
    from compoundry.plans import reports as R

    raw = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS))
    run = Cleaning(raw)
    table = run.table
    assert table.count() == 0 and table.columns == list(CLEANED_COLUMNS)
    metrics = {r["metric"]: r["value"] for r in A.quality_metrics(table).collect()}
    assert metrics["Total Compounds"] == "0" and metrics["Unique Targets"] == "0"
    assert metrics["Lipinski Compliant"] is None and metrics["Outliers Flagged"] is None
    totals = {r["metric"]: r["value"] for r in R.quality_totals(table).collect()}
    assert totals == {"total_records": 0, "total_features": 21, "missing_values": 0, "lipinski_compliant": 0, "outliers_flagged": 0}
    assert {r["n"] for r in R.class_distributions(table).collect()} == {0}
    summary = {r["statistic"]: r for r in R.numeric_summary(table).collect()}
    assert summary["count"]["pic50"] == 0.0 and summary["mean"]["pic50"] is None
    audit = {(r["step"], r["column"], r["metric"]): r["value"] for r in R.cleaning_audit(spark, run).collect()}
    assert audit[("input", "*", "rows")] == 0 and audit[("impute", "pic50", "median")] is None


def test_fences_from_the_run_equal_fences_computed_from_the_table(spark):
    from compoundry.plans import reports as R

    raw = spark.createDataFrame(EDGE, ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS))
    run = Cleaning(raw)
    computed = R.outlier_fences(run.table).collect()
    reused = R.outlier_fences(run.table, quartiles=run.imputed_quartiles).collect()
    assert computed == reused
    assert {r["column"]: (r["q1"], r["q3"]) for r in computed}["pic50"] == (8.0, 8.0)


def test_cleaned_table_does_not_depend_on_partitioning(spark, data_dir):
    from compoundry.sources.tables import compound_rows

    raw = compound_rows(spark, f"{data_dir}/odd")
    one = Cleaning(raw.repartition(1)).table.orderBy("record_id").collect()
    many = Cleaning(raw.repartition(13, "name")).table.orderBy("record_id").collect()
    shuffled = Cleaning(raw.orderBy("smiles")).table.orderBy("record_id").collect()
    assert one == many == shuffled
