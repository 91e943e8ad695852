"""Session helpers: building a session and cutting lineage on shared storage."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "compoundry", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC time, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses the cluster's checkpoint directory (``spark.checkpoint.dir`` or the one
    set on the context). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
            d = tempfile.mkdtemp(prefix="compoundry-ckpt-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir()
    return d


#: How much of a file one task reads while an intermediate table is made. Rows take
#: some ten times their file size in memory, and those of a larger part would be spilled.
SPLIT_BYTES = 16 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads files in parts of ``SPLIT_BYTES`` at most; the session's own setting holds again afterwards."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", before.lower()).groups()
    spark.conf.set(key, str(min(SPLIT_BYTES, int(number) << 10 * "bkmgtp".index(unit or "b"))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage so later passes (statistics, numbering, output) scan a
    column-pruned table instead of repeating the upstream shuffles, and the
    written files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
    with small_splits(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
