"""Written files stay few and small enough for one task each, and rows are not shuffled without need."""

from datetime import datetime
from pathlib import Path

from compoundry import session
from compoundry.plans.cleaning import Cleaning
from compoundry.plans.loading import LOG_SCHEMA, incremental_load
from compoundry.schemas import CSV_COLUMNS


def test_a_landed_file_is_written_as_one_part(spark, tmp_path):
    lines = [(f"{f}.csv", n, datetime(2026, 1, 1), *[str(n)] * len(CSV_COLUMNS)) for f in "ab" for n in range(1, 41)]
    raw = spark.createDataFrame(lines + lines[:5], "src_file string, src_line long, landed_at timestamp, " + ", ".join(f"{c} string" for c in CSV_COLUMNS))
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert incremental_load(spark, raw, str(tmp_path / "log"), str(tmp_path / "zone")).count() == 80
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(tmp_path / "zone").rglob("*.parquet"))) == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_input_that_small_parts_split_well_enough_is_not_shuffled_before_parsing(spark, tmp_path, monkeypatch):
    lines = spark.range(0, 60, 1, 6).selectExpr("'a.csv' AS src_file", "id AS src_line", *[f"string(id) AS {c}" for c in CSV_COLUMNS])
    lines.write.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(session, "SPLIT_BYTES", 1 << 20)
    assert "Exchange" not in _plan(Cleaning(spark.read.parquet(str(tmp_path / "rows"))).parsed)
