"""Readers for the landed tables of a data set folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: tuple[str, ...] = ("src_file", "src_line")) -> DataFrame:
    """Spread an input that scans into fewer partitions than there are cores.

    A table written as one large row group scans as one task, which would then
    parse and pre-aggregate every row alone. Only such under-split inputs are
    redistributed, hashed on the line key (unique per line, so evenly); a large,
    well-split input is left as it is, so no extra shuffle appears at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def compound_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV rows: src_file, src_line, landed_at and the ten CSV fields as text."""
    return read_table(spark, root, "compound_rows")


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """The object store listing of the raw zone: object_key, size_bytes, modified_at, etag."""
    return read_table(spark, root, "landed_objects")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The loader's attempt log: run_id, object_key, started_at, ended_at, status."""
    return read_table(spark, root, "load_log")
