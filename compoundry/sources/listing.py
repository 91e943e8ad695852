"""Listing every object under a storage prefix as a DataFrame.

Spark's file sources skip names starting with '_' or '.', and zero-length
files carry no rows, so tasks list the folders themselves, through pyarrow's
filesystem layer, which handles local paths, HDFS and object stores. Folders
are listed level by level: what a level holds is written to a table, and its
subfolders are spread over the tasks of the next level. No object passes
through Spark's driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from compoundry.session import materialize

MANIFEST_SCHEMA = "object_key string, size_bytes bigint"
ROWS_AT_ONCE = 100_000


# Hadoop's names for object-store schemes, as the pyarrow filesystem layer calls them.
_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def _arrow_uri(uri: str) -> str:
    for hadoop, arrow in _SCHEMES.items():
        if uri.startswith(hadoop):
            return arrow + uri[len(hadoop):]
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        return "file:///" + uri[len("file:/"):].lstrip("/")
    return uri


def filesystem_for(uri: str):
    """(pyarrow filesystem, path inside it) for a path or URI as Spark writes them."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(_arrow_uri(uri))


def file_versions(paths: list[str]) -> tuple | None:
    """(path, size, modification time) of each file, from one listing of the folder that holds them all.

    None when a time is unknown or a file is gone.
    """
    from pyarrow import fs

    if not paths:
        return ()
    filesystem, first = filesystem_for(paths[0])
    inner = [unquote(urlparse(_arrow_uri(p)).path) for p in paths]
    store = first[: len(first) - len(inner[0])]  # an object store's paths begin with the bucket
    files = [store + p for p in inner]
    wanted = files if len(files) == 1 else fs.FileSelector(posixpath.commonpath([posixpath.dirname(f) for f in files]), recursive=True)
    found = {i.path: (i.size, i.mtime_ns) for i in filesystem.get_file_info(wanted)}
    versions = tuple((f, *found.get(f, (None, None))) for f in sorted(files))
    return None if any(v[2] is None for v in versions) else versions


def _lister(uri: str, base: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task body: the objects and subfolders directly in each folder; a subfolder has no size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, _ = fs.FileSystem.from_uri(uri)  # already in pyarrow's form
        for batch in batches:
            for folder in batch.column("object_key").to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(posixpath.join(base, folder) if folder else base))
                for at in range(0, len(found), ROWS_AT_ONCE):
                    some = [i for i in found[at : at + ROWS_AT_ONCE] if i.type in (fs.FileType.File, fs.FileType.Directory)]
                    keys = pa.array([i.path[len(base) :].lstrip("/") for i in some], pa.string())
                    sizes = pa.array([i.size if i.type == fs.FileType.File else None for i in some], pa.int64())
                    yield pa.RecordBatch.from_arrays([keys, sizes], ["object_key", "size_bytes"])

    return run


def file_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """(object_key, size_bytes) for every object under ``prefix``; keys are relative to it.

    Zero-byte objects and names starting with '_' or '.' are listed too. A
    missing or empty prefix gives no rows.
    """
    from pyarrow import fs

    filesystem, base = filesystem_for(prefix)
    base = base.rstrip("/")
    objects = spark.createDataFrame([], MANIFEST_SCHEMA)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        return objects
    lister = _lister(_arrow_uri(prefix), base)
    folders, width = spark.createDataFrame([("",)], "object_key string"), 1
    while width:
        level = materialize(folders.repartition(width).mapInArrow(lister, MANIFEST_SCHEMA), "listing")
        objects = objects.unionByName(level.where("size_bytes is not null"))
        folders = level.where("size_bytes is null").select("object_key")
        width = min(folders.count(), 4 * spark.sparkContext.defaultParallelism)
    return objects
