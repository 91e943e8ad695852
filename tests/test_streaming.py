"""Streaming jobs: stopped and restarted midway they end where one batch run over all rows ends."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F


def _landed(spark, n_files=6, lines=40):
    rows = []
    for f in range(n_files):
        for i in range(1, lines + 1):
            name = f"c{(f * lines + i) % 150}" if i % 9 else None
            smiles = "　" if i % 11 == 0 else "CC"
            rows.append((f"raw/2026/0{1 + f % 3}/1{f}/p{f}.csv", i, f"2026-0{1 + f // 2}-1{f} 10:00:00", name, smiles,
                         str(5 + (i % 7) / 3), "2.5", "-3", "<5" if i == 5 else "400", "80", "4", "1", f"T{i % 4}"))
    rows += rows[:3]  # repeated deliveries
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("src_file", "string"), ("src_line", "bigint"), ("landed_at", "string"), ("name", "string"), ("smiles", "string"),
        ("pIC50", "string"), ("logP", "string"), ("logS", "string"), ("MW", "string"), ("TPSA", "string"),
        ("HBA", "string"), ("HBD", "string"), ("target", "string")])
    return spark.createDataFrame(rows, schema).withColumn("landed_at", F.to_timestamp("landed_at"))


def _write_arrivals(df, folder, files):
    for f in files:
        df.where(F.col("src_file").endswith(f"p{f}.csv")).coalesce(1).write.parquet(os.path.join(folder, f"part-{f:03d}"))


def _csv(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("name,smiles,pIC50,logP,logS,MW,TPSA,HBA,HBD,target\r\n")
        for line in lines:
            fh.write(line + "\r\n")


def test_incremental_load_lands_each_pending_line_once(spark):
    from compoundry.plans.loading import incremental_load

    rows = _landed(spark, n_files=4, lines=10)
    log_dir = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    zone = os.path.join(tempfile.mkdtemp(prefix="zone-"), "raw")
    done = [(1, "raw/2026/01/10/p0.csv", "2026-01-10 12:00:00", "2026-01-10 12:05:00", "done")]
    spark.createDataFrame(done, "run_id long, object_key string, started_at string, ended_at string, status string").select(
        "run_id", "object_key", F.to_timestamp("started_at").alias("started_at"), F.to_timestamp("ended_at").alias("ended_at"), "status"
    ).write.parquet(log_dir)
    landed = incremental_load(spark, rows, log_dir, zone)
    assert landed.count() == 30 and landed.where(F.col("src_file").endswith("p0.csv")).count() == 0
    assert incremental_load(spark, rows, log_dir, zone).count() == 0  # nothing left pending
    log = spark.read.parquet(log_dir)
    assert log.where("status = 'done'").count() == 4 and log.where("status = 'started'").count() == 3
    assert spark.read.parquet(zone).count() == 30


def test_a_load_is_one_attempt_and_a_failed_write_is_logged(spark):
    from compoundry.plans.loading import file_load_status, incremental_load

    rows = _landed(spark, n_files=2, lines=3)
    folder = tempfile.mkdtemp(prefix="load-")
    log_dir, blocked = os.path.join(folder, "log"), os.path.join(folder, "blocked")
    with open(blocked, "w") as f:  # a file where the zone's parent folder should be
        f.write("x")
    with pytest.raises(Exception):
        incremental_load(spark, rows, log_dir, os.path.join(blocked, "raw"))
    status = file_load_status(spark.read.parquet(log_dir)).collect()
    assert [(r["n_attempts"], r["n_failed"], r["n_unfinished"], r["loaded"]) for r in status] == [(1, 1, 0, False)] * 2
    assert incremental_load(spark, rows, log_dir, os.path.join(folder, "raw")).count() == 6
    status = file_load_status(spark.read.parquet(log_dir)).collect()
    assert [(r["n_attempts"], r["n_done"], r["n_failed"], r["n_unfinished"], r["last_status"]) for r in status] == [(2, 1, 1, 0, "done")] * 2
