"""Whole-table snapshots: write a new version, then make it current.

A table lives under one root folder. Each write goes to a new ``version=<id>`` folder and,
only after Spark reports the write as committed, one record naming that version is
appended to ``<root>/_commits``. Readers take the newest committed version, so they see
either the whole old snapshot or the whole new one, and a failed write leaves the previous
snapshot current. Old versions are kept; removing them is left to storage retention.

Tables that only fit together are committed together: one record in the log of the folder above
them names all their versions, so a failure at any moment leaves all the old ones or all the new ones.

A growing table is kept the same way, but readers take the rows of all committed batches. A
batch has a name, so running it again after a failure adds its rows once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("batch", T.StringType()),
])


def new_version() -> str:
    """A sortable, unique version name: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``, not yet visible to readers.

    ``partition_by`` lays the files out by those columns, so a filter on them reads only the
    matching folders. Returns the version folder.
    """
    path = f"{root.rstrip('/')}/version={new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_version(spark: SparkSession, path: str, batch: str | None = None) -> None:
    """Make a written version the current one of its table, or the rows of a named batch part of it."""
    _record(spark, path.rsplit("/version=", 1)[0], [path], batch)


def commit_together(spark: SparkSession, root: str, paths: list[str]) -> None:
    """Make written versions of several tables directly below ``root`` current at the same moment."""
    _record(spark, root.rstrip("/"), paths)


def _record(spark: SparkSession, folder: str, paths: list[str], batch: str | None = None) -> None:
    """Append one file to a folder's log; it appears whole or not at all."""
    now = dt.datetime.now(dt.timezone.utc)
    records = spark.createDataFrame([(path.rsplit("/version=", 1)[1], path, now, batch) for path in paths], _COMMIT_SCHEMA)
    records.coalesce(1).write.mode("append").json(f"{folder}/_commits")


def publish_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version and make it current; returns the version folder."""
    path = write_version(df, root, partition_by)
    commit_version(df.sparkSession, path)
    return path


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of a table, or None when nothing was committed yet."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None when nothing was committed yet.

    Looks into the table's own log and that of the folder above, for tables committed together.
    """
    root = root.rstrip("/")
    found = [log.where(F.startswith("path", F.lit(f"{root}/version="))).orderBy(F.col("version").desc()).first()
             for log in (_commits(spark, root), _commits(spark, root.rsplit("/", 1)[0])) if log is not None]
    return max(((r.version, r.path) for r in found if r), default=(None, None))[1]


def _batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each committed batch; should one be committed twice, its first version counts."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    first = commits.groupBy("batch").agg(F.min_by("path", "version").alias("path"))
    return {r.batch: r.path for r in first.collect()}


def add_batch(df: DataFrame, root: str, batch: str, partition_by: list[str] | None = None) -> None:
    """Add the rows of ``df`` to the growing table at ``root``, unless ``batch`` was added before."""
    if batch not in _batches(df.sparkSession, root):
        commit_version(df.sparkSession, write_version(df, root, partition_by), batch)


def read_batches(spark: SparkSession, root: str, schema: str, batch: str | None = None) -> DataFrame:
    """The rows of all batches of a growing table, or of one batch; none before the first."""
    found = _batches(spark, root)
    paths = [path for name, path in found.items() if batch in (None, name)]
    none = spark.createDataFrame([], schema)
    if not paths:
        return none
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*none.columns)


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of the table at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
