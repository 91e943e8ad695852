"""Jobs about single compounds, on small made-up rows with results worked out by hand."""

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from compoundry.plans.compounds import compound_history, compound_master, lead_frontier, potency_by_protein, shared_structures, unbeaten
from compoundry.plans.data_quality import plate_control_check
from compoundry.plans.loading import load_delay_by_day
from compoundry.session import checkpoint_root

RAW = "src_file string, src_line long, landed_at timestamp, name string, smiles string, pIC50 string, logP string, logS string, MW string, TPSA string, HBA string, HBD string, target string"
START = datetime(2026, 3, 1, 12)


def landed(spark, rows):
    """Lines given as (file, line, days after the start, name, structure, pIC50, target)."""
    full = [(f, n, START + timedelta(days=d), name, smiles, p, "1", None, "300", None, None, None, t) for f, n, d, name, smiles, p, t in rows]
    return spark.createDataFrame(full, RAW)


def test_one_record_for_all_spellings(spark):
    rows = [
        ("a", 1, 0, "Ab", "CC", "5", "T2"),
        ("a", 1, 0, "Ab", "CC", "5", "T2"),  # delivered twice
        ("a", 2, 0, " ab ", "CO", "7", "T1"),
        ("a", 3, 0, "AB", " ", "8", None),
        ("a", 4, 0, None, "CC", "5", "T1"),
        ("a", 5, 0, "  ", "CC", "5", "T1"),
        ("b", 1, 0, "x", None, "?", None),
    ]
    got = {r["canonical"]: r for r in compound_master(landed(spark, rows)).collect()}
    assert set(got) == {"ab", "x"}
    assert got["ab"].asDict() == {
        "canonical": "ab", "n_lines": 3, "n_names": 3, "smiles": "CC", "target": "T1", "pic50": 7.0, "logp": 1.0, "logs": None,
        "mw": 300.0, "tpsa": None, "hba": None, "hbd": None, "pic50_spread": 3.0,
    }
    assert (got["x"]["smiles"], got["x"]["target"], got["x"]["pic50"], got["x"]["pic50_spread"]) == (None, None, None, None)


def test_large_compounds_give_the_same_records(spark):
    rows = [(f, n, n, f"{'cC'[n % 2]}{n % 3}", "C" * (n % 4), str(n * n % 7), f"T{n % 5}") for f in "ab" for n in range(40)]
    raw = landed(spark, rows)
    expected = compound_master(raw).orderBy("canonical").collect()
    assert len(expected) == 3
    for limit in (0, 26):  # all, or some of them
        assert compound_master(raw, limit).orderBy("canonical").collect() == expected


def test_versions_follow_changes_over_days(spark):
    rows = [
        ("a", 1, 0, "x", "CC", "5", "T"),
        ("a", 2, 0, "x", "CC", "6", "T"),  # the last line of an instant counts
        ("b", 1, 0.1, "x", "CC", "6", "T"),  # nothing new
        ("c", 1, 1, "x", "CC", "6", "T"),
        ("d", 1, 2, "x", "CC", None, "T"),
        ("e", 1, 2.1, "x", "CC", "6", "T"),
        ("e", 2, 2.1, None, "CC", "6", "T"),
    ]
    got = compound_history(landed(spark, rows)).orderBy("version").select("version", "valid_from", "valid_to", "pic50").collect()
    at = [START + timedelta(days=d) for d in (0, 2, 2.1)]
    assert [tuple(r) for r in got] == [(1, at[0], at[1], 6.0), (2, at[1], at[2], None), (3, at[2], None, 6.0)]


def test_history_writes_no_copy_of_the_lines(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert compound_history(landed(spark, [("a", 1, 0, "x", "CC", "5", "T"), ("a", 2, 3, "x", "CC", None, "T")])).count() == 2
    assert set(os.listdir(folder) if os.path.isdir(folder) else ()) == before


def test_unbeaten_points_match_brute_force():
    rng = np.random.default_rng(3)
    for size in (1, 2, 40, 200):
        points = np.unique(rng.integers(0, 8, (size, 3)).astype(float), axis=0)
        beaten = [any((q >= p).all() and (q > p).any() for q in points) for p in points]
        assert (unbeaten(points) == ~np.array(beaten)).all()


def test_lead_frontier_keeps_ties_and_missing_targets(spark):
    rows = [
        ("1", "T", 8.0, -2.0, 0.3, 1, 0), ("2", "T", 8.0, -2.0, 0.3, 1, 0), ("3", "T", 7.0, -2.0, 0.3, 1, 0),
        ("4", "T", 7.0, -1.0, 0.1, 1, 0), ("5", None, 1.0, -9.0, 0.1, 1, 0), ("6", "", 0.5, -9.0, 0.1, 1, 0),
        ("7", "T", 9.0, 0.0, 0.9, 0, 0), ("8", "T", 9.0, 0.0, 0.9, 1, 1), ("9", "T", 9.0, None, 0.9, 1, 0),
    ]
    df = spark.createDataFrame(
        [(i, i, *r, o, 0, 0, 0) for i, *r, o in rows],
        "record_id string, name string, target string, pic50 double, logs double, ligand_efficiency double, lipinski_compliant int, "
        "pic50_outlier int, logp_outlier int, logs_outlier int, mw_outlier int",
    )
    assert sorted(r["record_id"] for r in lead_frontier(df).collect()) == ["1", "2", "4", "5", "6"]


def test_structures_under_several_names(spark):
    rows = [("MOL_10000", "b", "CC", "T", 5.0), ("MOL_9999", "A", " CC ", "t", None), ("MOL_0001", None, "CC", None, 7.0), ("MOL_0002", "c", "CO", "T", 1.0), ("MOL_0003", " C", "CO", "T", 1.0)]
    df = spark.createDataFrame(rows, "record_id string, name string, smiles string, target string, pic50 double")
    assert [tuple(r) for r in shared_structures(df).collect()] == [("CC", 3, 2, 2, "MOL_0001", 5.0, 7.0)]


def test_combined_targets_count_under_each_protein(spark):
    rows = [("CDK4/6", 5.0, 1), ("a/B /a", 6.0, 0), ("A", 7.0005, 1), (" / ", 1.0, 1), (None, 1.0, 1)]
    df = spark.createDataFrame(rows, "target string, pic50 double, lipinski_compliant int")
    got = {tuple(r) for r in potency_by_protein(df).collect()}
    assert got == {("CDK4/6", 1, 0, 5.0, 5.0, 1), ("A", 2, 1, 6.5, 7.0005, 1), ("B", 1, 1, 6.0, 6.0, 0)}


def test_plates_whose_controls_read_off(spark):
    rows = [(f"f{k}", 1, 0, "CTRL-1", "C", str(5 + shift), "T") for k, shift in enumerate([0, 0, 0.1, -0.1, 0, 3])]
    rows += [("f0", 2, 0, "other", "C", "9", "T"), ("none", 1, 0, "ctrl-1", "C", "9", "T"), ("none", 2, 0, "CTRL-1", "C", None, "T")]
    got = {r["src_file"]: (r["n_lines"], r["n_controls"], r["deviation"], r["off"]) for r in plate_control_check(landed(spark, rows)).collect()}
    assert got["f0"] == (2, 1, 0.0, 0) and got["none"] == (2, 0, None, None)
    assert got["f5"][2:] == (pytest.approx(3), 1) and got["f3"][3] == 0


def test_load_delay_counts_waiting_files(spark):
    raw = landed(spark, [("a", 1, 0, "x", "C", "1", "T"), ("a", 2, 0, "x", "C", "1", "T"), ("b", 1, 0.1, "x", "C", "1", "T"), ("c", 1, 1, "x", "C", "1", "T")])
    later = lambda s: START + timedelta(seconds=s)
    log = [(1, "a", START, None, "started"), (2, "a", START, later(10.5), "done"), (2, "a", START, later(10.5), "done"), (3, "b", START, later(8740), "done"), (4, "c", START, later(9), "failed"), (5, "gone", START, later(1), "done")]
    df = spark.createDataFrame(log, "run_id long, object_key string, started_at timestamp, ended_at timestamp, status string")
    got = [tuple(r) for r in load_delay_by_day(raw, df).orderBy("landing_day").collect()]
    assert got == [(date(2026, 3, 1), 2, 2, 1, 55.25, 100.0), (date(2026, 3, 2), 1, 0, 0, None, None)]


def test_shared_structures_are_found_without_repeating_rows(spark):
    rows = [("MOL_0001", "a", "CC", "T", 5.0), ("MOL_0002", " A", " CC", "U", 6.0), ("MOL_0003", "b", "CC ", None, None), ("MOL_0004", "c", "CO", "T", 1.0)]
    shared = shared_structures(spark.createDataFrame(rows, "record_id string, name string, smiles string, target string, pic50 double"))
    assert [tuple(r) for r in shared.collect()] == [("CC", 3, 2, 2, "MOL_0001", 5.0, 6.0)]
    assert "Expand" not in shared._jdf.queryExecution().executedPlan().toString()
