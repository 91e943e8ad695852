"""Shape of the physical plans: no Python in the hot path, no single-task windows over rows, pushed-down scans."""

from compoundry import jobs
from compoundry.sources.tables import load_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_udf_and_no_global_window(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = _plan(jobs.clean_compounds(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for name in ("target_comparison", "potency_ranking", "top_per_target", "numeric_summary", "target_quartiles"):
        p = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        # a window over rows without a partition key would read "Window [...], [], ["
        assert "], [], [" not in p.split("Window")[1] if "Window" in p else True


def test_quality_metrics_scan_once(spark, data_dir):
    plan = _plan(jobs.quality_metrics(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") <= 2  # the cleaned rows and the numbering offsets


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    log = load_log(spark, f"{data_dir}/sf0.001").where("status = 'done'").select("object_key")
    plan = _plan(log)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,done)]" in plan
    assert "ReadSchema: struct<object_key:string,status:string>" in plan
