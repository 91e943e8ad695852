"""Generic operators against brute-force answers on rows built here."""

import numpy as np
import pandas as pd
import pytest

from compoundry.operators.dedup import keep_first
from compoundry.operators.grouping import rank_desc
from compoundry.operators.quantiles import exact_quantiles
from compoundry.operators.sequence import number_rows


def _lerp_quantile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    f = pos - lo
    return s[lo] if f == 0 else s[lo] + (s[hi] - s[lo]) * f


@pytest.mark.parametrize("partitions", [1, 5])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rng = np.random.default_rng(7)
    n = 3000
    groups = rng.choice(["hot", "b", "c", None], size=n, p=[0.7, 0.15, 0.1, 0.05])
    values = np.round(rng.normal(5, 2, size=n), 2)
    values[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": groups, "v": values})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double").repartition(partitions)
    got = exact_quantiles(
        df, ["v"], [0.25, 0.5, 0.75, 0.01], ["q1", "med", "q3", "p01"], group_cols=["g"]
    ).collect()
    assert len(got) == 4
    for r in got:
        sel = pdf[(pdf.g == r["g"]) if r["g"] is not None else pdf.g.isna()]["v"].dropna().tolist()
        assert r["n"] == len(sel)
        for name, p in [("q1", 0.25), ("med", 0.5), ("q3", 0.75), ("p01", 0.01)]:
            assert r[name] == pytest.approx(_lerp_quantile(sel, p), rel=1e-12, abs=1e-12)


def test_keep_first_with_a_hot_key(spark):
    rows = [("hot", f"f{i % 7}", i, i * 10) for i in range(2000)] + [(None, "a", 5, 1), (None, "a", 4, 2), ("x", "z", 1, 3)]
    df = spark.createDataFrame(rows, "k string, f string, line long, payload long").repartition(6)
    got = {r["k"]: r["payload"] for r in keep_first(df, ["k"], ["f", "line"]).collect()}
    assert got == {"hot": 0, None: 2, "x": 3}


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_number_rows_is_gap_free_and_ordered(spark, partitions):
    rows = [(f"file{i % 13:02d}", i) for i in range(1500)]
    df = spark.createDataFrame(rows, "f string, line long").repartition(partitions)
    got = number_rows(df, ["f", "line"], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 1501))
    assert [(r["f"], r["line"]) for r in got] == sorted(rows)


def test_rank_desc_shares_ranks_and_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [("t", 9.0), ("t", 9.0), ("t", 8.0), ("t", None), (None, 1.0), (None, 2.0)], "g string, v double"
    )
    got = {(r["g"], r["v"]): r["rank"] for r in rank_desc(df, ["g"], "v").collect()}
    assert got == {("t", 9.0): 1, ("t", 8.0): 3, ("t", None): 4, (None, 2.0): 1, (None, 1.0): 2}
