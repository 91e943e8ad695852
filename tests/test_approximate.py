"""Approximate queries against exact brute-force answers and their stated error bounds."""

import numpy as np
import pytest

from compoundry import jobs
from compoundry.plans.reports import approx_distinct_names, approx_property_quantiles


def _exact(values, p):
    s = np.sort(np.asarray(values, dtype=float))
    pos = min(max(p, 0.0), 1.0) * (len(s) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    table = jobs.cleaned(spark, root).select("pic50", "logp", "logs", "mw", "tpsa").toPandas()
    for r in jobs.approx_property_quantiles(spark, root).collect():
        vals = table[r["property"]].dropna().to_numpy()
        assert r["n"] == len(vals)
        for name, p in [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
            assert _exact(vals, p - 0.01) <= r[name] <= _exact(vals, p + 0.01)
    for r in jobs.approx_outlier_fences(spark, root).collect():
        vals = table[r["column"]].dropna().to_numpy()
        assert _exact(vals, 0.249) <= r["q1"] <= _exact(vals, 0.251)
        assert _exact(vals, 0.749) <= r["q3"] <= _exact(vals, 0.751)
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_approx_distinct_names_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    parsed = jobs.raw_value_parsing(spark, root).select("target", "name").toPandas()
    exact = parsed.groupby("target", dropna=False)["name"].nunique()
    rows = {r["target"]: r for r in jobs.approx_distinct_names(spark, root).collect()}
    assert len(rows) == len(exact)
    for target, k in exact.items():
        key = None if isinstance(target, float) else target
        got = rows[key]["approx_names"]
        assert (got == 0) == (k == 0)
        assert abs(got - k) <= 0.05 * k


def test_approx_quantiles_of_few_values_are_interpolated(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (10.0, None), (20.0, 3.0)], "a double, b double")
    got = {r["property"]: r for r in approx_property_quantiles(df, ["a", "b"]).collect()}
    assert (got["a"]["n"], got["a"]["p25"], got["a"]["p50"], got["a"]["p75"]) == (4, 1.75, 6.0, 12.5)
    assert (got["b"]["n"], got["b"]["p01"], got["b"]["p99"]) == (1, 3.0, 3.0)
    none = approx_property_quantiles(df.where("a > 99"), ["a"]).first()
    assert none["n"] == 0 and none["p50"] is None


def test_approx_distinct_names_of_few_and_no_names(spark):
    df = spark.createDataFrame([("t", "a"), ("t", "a"), ("t", "b"), ("u", None), (None, "c")], "target string, name string")
    got = {r["target"]: (r["n_rows"], r["approx_names"]) for r in approx_distinct_names(df).collect()}
    assert got == {"t": (3, 2), "u": (1, 0), None: (1, 1)}
