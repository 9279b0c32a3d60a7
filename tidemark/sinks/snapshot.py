"""Snapshot tables replaced by writing a new version.

A snapshot lives in ``<path>/version=NNNNNNNNNN/``, and the small file
``<path>/_current`` names the version that readers see.  A new version is written
in full before the file is exchanged for one that names it, so readers see
either the old or the new snapshot, and a failed write leaves the old
one in place.  The next write takes a number above every folder there, finished or not.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX, _POINTER = "version=", "_current"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def written_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers that have a folder, in order, and whether their write finished."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return {}
    found = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            found[int(name[len(_PREFIX):])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return dict(sorted(found.items()))


def finished_at(spark: SparkSession, folder: str) -> int | None:
    """When the last write to a folder finished, in milliseconds by its file system's clock; None before the first."""
    fs, jpath, jvm = _fs(spark, folder)
    marker = jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def files_since(rows: DataFrame, millis: int | None) -> DataFrame:
    """The rows of those files of a table that were written at ``millis`` or later; other files are not opened."""
    return rows if millis is None else rows.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(millis)))


def current_version(spark: SparkSession, path: str) -> int | None:
    """The version that ``_current`` names, without that file the newest finished one; None for a table never written."""
    fs, jpath, jvm = _fs(spark, path)
    pointer = jvm.org.apache.hadoop.fs.Path(jpath, _POINTER)
    if fs.exists(pointer):
        with closing(fs.open(pointer)) as stream:
            return int(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finished = [v for v, done in written_versions(spark, path).items() if done]
    return finished[-1] if finished else None


def _point_to(spark: SparkSession, path: str, version: int) -> None:
    """Exchange ``_current`` in one step for a file that names ``version``."""
    fs, jpath, jvm = _fs(spark, path)
    new = jvm.org.apache.hadoop.fs.Path(jpath, f"{_POINTER}-{uuid.uuid4().hex}")
    with closing(fs.create(new)) as stream:
        stream.write(str(version).encode())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(jpath, _POINTER)), options)


def replaced_versions(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of versions that no reader needs: unfinished ones and all but the newest ``keep`` before the current one.

    The table's owner may delete them once jobs that began to read them have ended.
    Versions after the current one may still be in the making and are never listed.
    """
    current = current_version(spark, path)
    older = {v: done for v, done in written_versions(spark, path).items() if current is not None and v < current}
    kept = [v for v, done in older.items() if done][-keep:] if keep else []
    return [version_path(path, v) for v in older if v not in kept]


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:010d}"


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The rows of the current (or a given) version; None when there is none."""
    v = current_version(spark, path) if version is None else version
    if v is None:
        return None
    return spark.read.parquet(version_path(path, v))


def snapshot_replace(new: DataFrame, path: str, keep: str = "symbol", version: int | None = None) -> int:
    """Replace a snapshot with ``new`` rows, however few; return the version now current.

    ``keep='symbol'`` carries over old rows whose ``Symbol`` is '1' or null
    (quote and option tables); ``keep='all'`` keeps no old row (FX and
    predictions).  ``version`` pins the version number, which makes a
    replayed stream batch rewrite its own version instead of adding one.
    """
    spark = new.sparkSession
    written = written_versions(spark, path)
    finished = [v for v, done in written.items() if done and v < version] if version is not None else []
    base = current_version(spark, path) if version is None else finished[-1] if finished else None
    old = read_snapshot(spark, path, base) if base is not None else None
    rows = new
    if keep == "symbol" and old is not None:
        kept = old.where(F.col("Symbol").isNull() | (F.col("Symbol") == "1"))
        rows = kept.unionByName(new.select(*old.columns))
    elif keep not in ("symbol", "all"):
        raise ValueError(f"keep must be 'symbol' or 'all', not {keep!r}")
    # A replayed stream batch rewrites the version it wrote itself.
    target = max(written, default=0) + 1 if version is None else version
    rows.write.mode("errorifexists" if version is None else "overwrite").parquet(version_path(path, target))
    _point_to(spark, path, target)
    return target
