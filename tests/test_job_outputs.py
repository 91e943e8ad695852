"""What jobs leave behind besides their result: files of the cleaned zone, views; and loads that must stop."""

import os
import tempfile

import pytest

from compoundry import jobs
from compoundry.plans import reports
from compoundry.session import checkpoint_root


def _new_folders(spark, before: set[str], label: str) -> list[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return [os.path.join(root, f) for f in set(os.listdir(root)) - before if f.startswith(label)]


def test_cleaning_writes_its_zone_copy_and_reports(spark, data_dir):
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    table = jobs.clean_compounds(spark, f"{data_dir}/sf0.001")
    (zone,) = _new_folders(spark, before, "cleaned-zone")
    assert sorted(os.listdir(f"{zone}/reports")) == ["class_distributions", "cleaning_audit", "numeric_summary", "quality_totals"]
    for folder in ("cleaned", "local/cleaned"):
        lines = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{zone}/{folder}")
        assert lines.count() == table.count() and lines.columns == table.columns
    jobs.quarantine_bad_rows(spark, f"{data_dir}/sf0.001")
    assert len(_new_folders(spark, before, "cleaned-quarantine")) == 1


def test_summary_and_ranking_are_views(spark, data_dir):
    for name, job in (("compound_summary", jobs.compound_summary), ("potency_ranking", jobs.potency_ranking)):
        spark.catalog.dropTempView(name)
        n = job(spark, f"{data_dir}/sf0.001").count()
        assert spark.sql(f"SELECT * FROM {name}").count() == n > 0


def test_approximate_fences_are_interpolated(spark):
    rows = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8, 16, 32, 64, 128, 256, 512)], "pic50 double")
    got = reports.approx_outlier_fences(rows, ["pic50"]).first()
    assert (got["q1"], got["q3"]) == (5.0, 112.0) and got["upper_fence"] == 112 + 1.5 * 107
