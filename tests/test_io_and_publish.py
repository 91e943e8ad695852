"""CSV round trip, landing, listing, publishing and merging on rows and files built here (made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from compoundry.schemas import CLEANED_COLUMNS, CLEANED_SCHEMA
from compoundry.sources.listing import file_manifest, file_versions

AWKWARD = [" lead", "trail ", "\ttab", "a,b", 'say "hi"', "back\\slash", "#hash", "Ωμέγα", "two\nlines", "", None]


def _cleaned_rows(spark, names):
    base = {c: None for c in CLEANED_COLUMNS}
    rows = []
    for i, name in enumerate(names, start=1):
        r = dict(base)
        r.update(
            name=name, smiles=name if name is not None else "C", pic50=0.1 + 0.2 * i, logp=1 / 3, logs=-4.0,
            mw=123.456789012345, tpsa=None, hba=6.5, hbd=2.0, target=name, lipinski_violations=0,
            lipinski_compliant=1, ligand_efficiency=1e-300 * i, solubility_class="Poorly Soluble",
            potency_class=None, pic50_outlier=0, logp_outlier=1, logs_outlier=0, mw_outlier=0,
            record_id=f"MOL_{i:04d}", data_quality="validated",
        )
        rows.append(tuple(r[c] for c in CLEANED_COLUMNS))
    return spark.createDataFrame(rows, CLEANED_SCHEMA)


def test_manifest_lists_hidden_and_empty_objects(spark):
    root = tempfile.mkdtemp(prefix="store-")
    objects = {"raw/a.csv": 10, "raw/_SUCCESS": 0, "raw/.p.csv.tmp": 3, "raw/inbox/Ä (1).CSV": 5, "top.txt": 1}
    for key, size in objects.items():
        os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
        with open(os.path.join(root, key), "wb") as fh:
            fh.write(b"x" * size)
    got = {r["object_key"]: r["size_bytes"] for r in file_manifest(spark, root).collect()}
    assert got == objects
    assert file_manifest(spark, tempfile.mkdtemp(prefix="none-")).count() == 0
    assert file_manifest(spark, os.path.join(root, "missing")).count() == 0


def test_manifest_lists_flat_and_deep_folders(spark):
    root = tempfile.mkdtemp(prefix="store-")
    keys = {f"flat/{i}.csv" for i in range(300)} | {"/".join("abcdef"[:n]) + "/x.csv" for n in range(1, 7)}
    for key in keys:
        os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
        open(os.path.join(root, key), "wb").close()
    assert sorted(r["object_key"] for r in file_manifest(spark, root).collect()) == sorted(keys)


def test_file_versions_change_with_any_file(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    spark.range(10).repartition(3).write.parquet(os.path.join(root, "a b"))
    files = spark.read.parquet(os.path.join(root, "a b")).inputFiles()
    before = file_versions(files)
    assert len(before) == len(files) == 3 and before == file_versions(files[::-1])
    assert file_versions(files[:1]) == tuple(v for v in before if v[0].endswith(os.path.basename(files[0])))
    os.utime(before[1][0], ns=(1, 1))
    assert file_versions(files) != before
    assert file_versions([*files, files[0] + ".gone"]) is None


def test_caller_sql_over_views_has_lower_case_columns(spark, data_dir):
    from compoundry import jobs

    df = jobs.sql_over_views(
        spark, f"{data_dir}/sf0.001", "SELECT target AS TARGET, count(*) AS N_Rows FROM potency_ranking GROUP BY target"
    )
    assert df.columns == ["target", "n_rows"]
    assert df.agg(F.sum("n_rows")).first()[0] == jobs.cleaned(spark, f"{data_dir}/sf0.001").count()


def test_analysis_run_lists_what_it_wrote(spark, data_dir):
    from compoundry import jobs

    out = {r["dataset"]: r for r in jobs.analysis_run(spark, f"{data_dir}/sf0.001").collect()}
    assert list(out) == ["chart_target_potency", "chart_property_space", "chart_solubility", "candidate_shortlist", "quality_metrics_short"]
    for name, r in out.items():
        assert spark.read.parquet(r["path"]).count() == r["n_rows"]
    assert out["quality_metrics_short"]["n_rows"] == 4
