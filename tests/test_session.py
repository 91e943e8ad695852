"""Intermediate tables are made in small parts."""

from compoundry import session


def test_large_inputs_are_read_in_small_parts(spark, tmp_path, monkeypatch):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.range(0, 16_000, 1, 16).write.parquet(str(tmp_path / "in"))
    monkeypatch.setattr(session, "SPLIT_BYTES", 2000)
    table = session.materialize(spark.read.parquet(str(tmp_path / "in")))
    assert len(table.inputFiles()) >= 16 and table.count() == 16_000
    assert spark.conf.get(key) == before
