"""Load bookkeeping: store listing vs landed rows, the loader's attempt log, restarts and merges.

The attempt log holds one row per attempt to load one raw file (run_id,
object_key, started_at, ended_at, status). A file counts as loaded once any of
its attempts has status 'done'. Everything here is grouped per file, so the
work is spread over files; per-file tables are joined with a size check.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compoundry.operators.quantiles import exact_quantiles
from compoundry.schemas import CLEANED_COLUMNS, CSV_COLUMNS, ORDER_COLUMNS
from compoundry.session import checkpoint_root, materialize

DONE, FAILED, STARTED = "done", "failed", "started"
LOG_SCHEMA = "run_id bigint, object_key string, started_at timestamp, ended_at timestamp, status string"


def last_segment(key: str = "object_key"):
    return F.element_at(F.split(F.col(key), "/"), -1)


def is_data_file(key: str = "object_key"):
    """Keys ending in '.csv' in any case whose last path segment does not start with '.' or '_'."""
    seg = last_segment(key)
    return F.lower(F.col(key)).endswith(".csv") & ~seg.startswith(".") & ~seg.startswith("_")


def attempts(log: DataFrame) -> DataFrame:
    """One row per attempt (run_id): the one that tells how it ended, if there is one."""
    ended = F.col("status") != STARTED
    last = F.max(F.struct(ended.alias("ended"), "object_key", "started_at", "ended_at", "status")).alias("last")
    return log.groupBy("run_id").agg(last).select("run_id", "last.object_key", "last.started_at", "last.ended_at", "last.status")


def file_load_status(log: DataFrame) -> DataFrame:
    """Current load state of each file from its attempts."""
    a = attempts(log)
    status = F.col("status")
    return (
        a.groupBy("object_key")
        .agg(
            F.count_distinct("run_id").alias("n_attempts"),
            F.count_if(status == DONE).cast("long").alias("n_done"),
            F.count_if(status == FAILED).cast("long").alias("n_failed"),
            F.count_if(status == STARTED).cast("long").alias("n_unfinished"),
            F.max(F.struct("started_at", "run_id", "status")).alias("_last"),
            F.min("started_at").alias("first_started_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
        .select(
            "object_key", "n_attempts", "n_done", "n_failed", "n_unfinished",
            F.col("_last.status").alias("last_status"), "first_started_at", "last_ended_at",
            (F.col("n_done") > 0).alias("loaded"),
        )
        .orderBy("object_key")
    )


def done_files(log: DataFrame) -> DataFrame:
    """Keys with at least one attempt of status 'done'."""
    return log.where(F.col("status") == DONE).select("object_key").distinct()


def files_pending_load(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Non-empty data files in the store without a successful load, with their attempt history."""
    files = listing.where(is_data_file() & (F.col("size_bytes") > 0)).select("object_key")
    pending = files.join(done_files(log), "object_key", "left_anti")
    a = attempts(log)
    hist = a.groupBy("object_key").agg(
        F.count_distinct("run_id").alias("n_attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("_last"),
    )
    out = pending.join(hist, "object_key", "left")
    return out.select(
        "object_key",
        F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.started_at").alias("last_started_at"),
    ).orderBy("object_key")


def landing_reconciliation(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Data files listed without rows, and landed files no longer listed."""
    landed = raw.groupBy("src_file").agg(F.count_distinct("src_line").alias("n_rows")).withColumnRenamed("src_file", "object_key")
    data = listing.where(is_data_file()).select("object_key")
    keys = data.unionByName(landed.select("object_key")).distinct()
    sized = keys.join(listing.select("object_key", "size_bytes", F.lit(True).alias("_listed")), "object_key", "left")
    out = sized.join(landed, "object_key", "left")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("not_listed"))
        .when(F.col("n_rows").isNull(), F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "object_key", "size_bytes", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), status.alias("status")
    ).orderBy("object_key")


#: Lines of a file that one task lands; a longer file is shared by several.
LINES_PER_PART = 1_000_000


def pending_rows(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of files with no successful attempt, each line once, fields as landed text.

    The lines of a file lie together, so that landing writes it as one part, not one for each task.
    """
    pend = raw.join(done_files(log).withColumnRenamed("object_key", "src_file"), "src_file", "left_anti")
    parts = pend.withColumn("_part", F.floor(F.col("src_line") / LINES_PER_PART)).repartition("src_file", "_part")
    return parts.dropDuplicates([*ORDER_COLUMNS, "_part"]).select(*ORDER_COLUMNS, *CSV_COLUMNS)


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The attempt log folder; a folder that does not exist yet is an empty log."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(log_dir)
        log.inputFiles()
        return log
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _log_rows(keys: DataFrame, base: int, started: datetime, ended: datetime | None, status: str) -> DataFrame:
    """One row per key for the attempt base + key id, so the rows of one attempt share its run id."""
    return keys.select(
        (F.lit(base) + F.col("_key_id")).cast("long").alias("run_id"),
        F.col("src_file").alias("object_key"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(ended).cast("timestamp").alias("ended_at"),
        F.lit(status).alias("status"),
    )


def incremental_load(spark: SparkSession, raw: DataFrame, log_dir: str, zone_dir: str) -> DataFrame:
    """Land the rows of every file without a 'done' attempt, logging each attempt.

    For each pending file the log first gets a 'started' attempt; the file's
    rows are then written to ``zone_dir/src_file=<key>`` (replacing only that
    file's folder, so a rerun after a stop rewrites it instead of adding a
    second copy), and only then does the log say that the attempt is 'done'. If
    writing fails, it says 'failed' and the error goes on to the caller. A stop at
    any point leaves the file pending, so the next run lands it exactly once.
    Returns the rows landed by this run. The list of pending files stays a
    DataFrame; nothing per file passes through the driver.
    """
    log = _read_log(spark, log_dir)
    rows = pending_rows(raw, log)
    keys = materialize(
        rows.select("src_file").distinct().withColumn("_key_id", F.monotonically_increasing_id()), "pending-keys"
    )
    if keys.isEmpty():
        return rows
    base = log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    now = datetime.now(timezone.utc)
    _log_rows(keys, base, now, None, STARTED).write.mode("append").parquet(log_dir)
    try:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(zone_dir)
    except Exception:
        _log_rows(keys, base, now, datetime.now(timezone.utc), FAILED).write.mode("append").parquet(log_dir)
        raise
    _log_rows(keys, base, now, datetime.now(timezone.utc), DONE).write.mode("append").parquet(log_dir)
    landed = spark.read.parquet(zone_dir).join(keys.select("src_file"), "src_file", "left_semi")
    return landed.select(*ORDER_COLUMNS, *CSV_COLUMNS)


def _changed_count(cols: list[str]):
    total = None
    for c in cols:
        term = F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def publish_diff(old: DataFrame, new: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    """Compounds added, removed or changed between two cleaned tables, matched by exact name.

    ``matched`` may hold further rows of both tables that are side by side already, as structs ``old``
    and ``new``; their names must not occur in ``old`` or ``new``.
    """
    o, n = (t.select(F.struct(*CLEANED_COLUMNS).alias(side)) for t, side in ((old, "old"), (new, "new")))
    pairs = o.join(n, F.col("old.name").eqNullSafe(F.col("new.name")), "full_outer")
    if matched is not None:
        pairs = pairs.unionByName(matched)
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counted = pairs.withColumn("_changed", F.when(in_both, _changed_count([c for c in CLEANED_COLUMNS if c != "name"])).otherwise(F.lit(0)))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("_changed") > 0, F.lit("changed"))
    )
    out = counted.select(
        F.coalesce("new.name", "old.name").alias("name"),
        change.alias("change"),
        F.col("old.record_id").alias("old_record_id"),
        F.col("new.record_id").alias("new_record_id"),
        F.col("_changed").cast("int").alias("n_changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's side outputs."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def load_delay_by_day(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Per landing day (UTC): files landed, loaded and tried again, with the median and longest wait in seconds.

    A file waits from its first landed line to the end of its earliest finished attempt.
    """
    files = raw.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    attempts = log.groupBy(F.col("object_key").alias("src_file")).agg(
        F.min(F.when(F.col("status") == "done", F.col("ended_at"))).alias("loaded_at"), F.count_distinct("run_id").alias("runs")
    )
    waits = files.join(attempts, "src_file", "left").select(
        F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("landing_day"),
        ((F.unix_micros("loaded_at") - F.unix_micros("landed_at")) / F.lit(1e6)).alias("delay"),
        "runs",
    )
    days = waits.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("delay").alias("n_loaded"),
        F.count_if(F.col("runs") >= 2).alias("n_retried"),
        F.max("delay").alias("max_delay_s"),
    )
    median = exact_quantiles(waits, ["delay"], [0.5], ["median_delay_s"], ["landing_day"]).select("landing_day", "median_delay_s")
    return days.join(median, "landing_day", "left").select(
        "landing_day", "n_files", "n_loaded", "n_retried", "median_delay_s", "max_delay_s"
    )
