"""The cleaned table before and after new files, made together (all values are made up for the tests)."""

from datetime import datetime
from pathlib import Path

import pytest

from compoundry import jobs
from compoundry.plans.cleaning import Cleaning
from compoundry.plans.loading import LOG_SCHEMA
from compoundry.plans.successive import SuccessiveCleanings
from compoundry.schemas import CSV_COLUMNS
from compoundry.session import checkpoint_root

COLS = ["src_file", "src_line", "name", "smiles", "pIC50", "target"]
T = datetime(2026, 1, 1)

# b.csv and d.csv are loaded. The new a.csv sorts before them, so it takes over "x", "lost" and the null name.
LINES = [
    ("a.csv", 1, "x", "CO", "5.0", "KA"), ("a.csv", 2, "lost", " ", "5.5", "KA"), ("a.csv", 3, None, "CN", None, "KA"),
    ("b.csv", 1, "x", "CC", "6.0", "KA"), ("b.csv", 1, "x", "CC", "6.0", "KA"), ("b.csv", 2, "lost", "CF", "7.0", "KB"),
    ("b.csv", 3, "same", "CCl", None, "KB"), ("b.csv", 4, "blank", "\t", "1.0", "KB"), ("b.csv", 5, None, "CCN", "8.0", "KB"),
    ("c.csv", 1, "same", "CBr", "9.0", "KB"), ("c.csv", 2, "added", "CI", "40.0", "KC"), ("c.csv", 3, "blank", "CS", "2.0", "KC"),
    ("d.csv", 1, "late", "COC", "6.5", "KC"), ("d.csv", 2, "x", "CCO", "6.6", "KC"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    schema = ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in COLS)
    rows = spark.createDataFrame(LINES, schema)
    others = [f"'{len(c)}.5' AS {c}" for c in CSV_COLUMNS if c not in COLS]
    rows.selectExpr(*COLS, *others, "timestamp'2026-01-01' AS landed_at").repartition(3).write.parquet(f"{folder}/compound_rows.parquet")
    log = [(1, "b.csv", T, T, "done"), (2, "b.csv", T, T, "done"), (3, "d.csv", T, T, "done"), (4, "c.csv", T, T, "failed")]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{folder}/load_log.parquet")
    return str(folder)


def test_both_states_equal_cleanings_of_their_own(spark, root):
    raw = spark.read.parquet(f"{root}/compound_rows.parquet")
    runs = SuccessiveCleanings(raw, spark.createDataFrame([("b.csv",), ("d.csv",)], "src_file string"))
    for run, rows in ((runs.old, raw.where("src_file IN ('b.csv', 'd.csv')")), (runs.new, raw)):
        alone = Cleaning(rows)
        assert run.table.orderBy("record_id").collect() == alone.table.orderBy("record_id").collect()
        assert (run.null_counts, run.stages()) == (alone.null_counts, alone.stages())
    old, new = runs.replaced()
    assert {r["name"] for r in old.collect()} == {"x", "lost", None}
    assert {r["name"] for r in new.collect()} == {"x", None, "added"}
    assert {(r["old"]["name"], r["new"]["name"]) for r in runs.shared().collect()} == {("same", "same"), ("late", "late")}


def test_comparing_both_states_sorts_and_writes_the_lines_once(spark, root):
    def written():
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("survivors-*"))

    before = written()
    got = {r["name"]: (r["change"], r["old_record_id"], r["new_record_id"]) for r in jobs.publish_diff(spark, root).collect()}
    assert got == {
        "x": ("changed", "MOL_0001", "MOL_0001"),
        "lost": ("removed", "MOL_0002", None),
        "same": ("changed", "MOL_0003", "MOL_0003"),
        None: ("changed", "MOL_0004", "MOL_0002"),
        "added": ("added", None, "MOL_0004"),
    }
    assert len(written() - before) == 1
