"""Versioned Parquet tables with an atomic switch between versions.

Overwriting Parquet in place is not atomic, and a plan must never overwrite the
files it reads.  A table here is therefore a folder of immutable versions plus a
folder of commit records:

    <root>/<name>/data/version=<v>/<partition dirs>/part-*.parquet
    <root>/<name>/_commits/version=<v>/part-*.json

A version becomes visible only when its commit record exists, and readers take
the greatest committed version.  A commit record lists the data folders that
make up the version, so an incremental job may rewrite only the partitions it
touched and point at the earlier folders for the rest.  A job that dies before
committing leaves files that no reader ever sees.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("high_water_mark", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
])
#: Timestamps of commit records keep their microseconds.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: Description of the commit record that drops a table.
DROPPED = "dropped"

COMMIT_READ_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("version", T.StringType())])


@dataclass(frozen=True)
class Commit:
    version: str
    paths: list
    high_water_mark: object
    description: str | None
    schema: str | None = None
    partition_by: list | None = None


def new_version() -> str:
    """Sortable, unique version id: milliseconds since the epoch plus a random suffix."""
    return f"{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def _table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def latest_commit(spark: SparkSession, root: str, name: str, version: str | None = None) -> Commit | None:
    """The greatest committed version of a table, or None if it was never written or is dropped.

    `version` names an earlier version instead.
    """
    commits_dir = f"{_table_dir(root, name)}/_commits"
    try:
        commits = spark.read.schema(COMMIT_READ_SCHEMA).options(**_TIMES).json(commits_dir)
        if version is not None:
            commits = commits.where(F.col("version") == version)
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    except Exception as exc:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not row or row[0]["description"] == DROPPED:
        return None
    r = row[0]
    return Commit(r["version"], list(r["paths"]), r["high_water_mark"], r["description"], r["schema"],
                  r["partition_by"])


def commit(spark: SparkSession, root: str, name: str, version: str, paths: list,
           high_water_mark=None, description: str | None = None, schema: T.StructType | None = None,
           partition_by: list | None = None) -> None:
    """Publishes a version by writing its one-file commit record.

    With a schema the table reads back with the types it was written with, partition
    columns included, also while it is empty.
    """
    rec = spark.createDataFrame(
        [(paths, None, high_water_mark, description, schema.json() if schema else None, partition_by)], COMMIT_SCHEMA
    ).withColumn("committed_at", F.current_timestamp())
    rec.coalesce(1).write.mode("errorifexists").options(**_TIMES).json(
        f"{_table_dir(root, name)}/_commits/version={version}")


def write_data(df: DataFrame, root: str, name: str, version: str,
               partition_by: list | None = None, sort_by: list | None = None,
               num_partitions: int | None = None, dealt: bool = False) -> str:
    """Writes one version's data files (not yet visible) and returns their folder.

    With partition columns the rows are range-partitioned on the partition and
    sort keys, so each task writes a contiguous slice (few files per partition
    folder, balanced tasks even when one key holds many rows) and rows are
    clustered by the sort keys inside each file for row-group skipping.  `dealt` says
    that the tasks already hold such slices; they are only sorted then, if they aren't yet.
    """
    path = f"{_table_dir(root, name)}/data/version={version}"
    keys = list(partition_by or []) + list(sort_by or [])
    out = df
    if keys and not dealt:
        out = (out.repartitionByRange(num_partitions, *keys) if num_partitions
               else out.repartitionByRange(*keys))
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, root: str, name: str, partition_by: list | None = None,
                sort_by: list | None = None, description: str | None = None,
                num_partitions: int | None = None, high_water_mark=None, dealt: bool = False) -> str:
    """Creates or replaces a table atomically; returns the new version id."""
    spark = df.sparkSession
    version = new_version()
    path = write_data(df, root, name, version, partition_by, sort_by, num_partitions, dealt)
    commit(spark, root, name, version, [path], high_water_mark, description, df.schema, partition_by)
    return version


def append_version(df: DataFrame, root: str, name: str, description: str | None = None,
                   partition_by: list | None = None, sort_by: list | None = None) -> str:
    """Adds rows as a new version that keeps every earlier version's folders (an append).

    The rows are partitioned like those that are there; `partition_by` counts for a new table.
    """
    spark = df.sparkSession
    prev = latest_commit(spark, root, name)
    if prev is not None:
        partition_by = prev.partition_by
    version = new_version()
    path = write_data(df, root, name, version, partition_by, sort_by)
    commit(spark, root, name, version, (prev.paths if prev else []) + [path], None, description, df.schema, partition_by)
    return version


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Reads the greatest committed version of a table; an unknown table is an error."""
    c = latest_commit(spark, root, name)
    if c is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return read_commit(spark, root, name, c, schema)


def read_commit(spark: SparkSession, root: str, name: str, c: Commit, schema=None) -> DataFrame:
    base = f"{_table_dir(root, name)}/data"
    reader = spark.read.option("basePath", base)
    if schema is None and c.schema is not None:
        schema = T.StructType.fromJson(json.loads(c.schema))
    if not c.paths:
        return spark.createDataFrame([], schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*c.paths).drop("version")


def _compare_month(df: DataFrame, day: Column, compare) -> Column:
    """The comparison of a row's year, and month if there is one, with those of a day."""
    if {"sale_year", "sale_month"} <= set(df.columns):
        return compare(F.col("sale_year") * 12 + F.col("sale_month"), F.year(day) * 12 + F.month(day))
    return compare(F.col("sale_year"), F.year(day)) if "sale_year" in df.columns else F.lit(True)


def read_table_range(spark: SparkSession, root: str, name: str, date_col: str = "sale_date",
                     start=None, end=None) -> DataFrame:
    """Reads a date-partitioned table over an inclusive date range.

    Besides the date predicate it adds predicates on the derived year and month
    partition columns, so partition pruning skips folders outside the range.
    """
    df = read_table(spark, root, name)
    cond = F.lit(True)
    if start is not None:
        s = F.lit(start).cast("date")
        cond = cond & (F.col(date_col) >= s)
        cond = cond & _compare_month(df, s, lambda part, bound: part >= bound)
    if end is not None:
        e = F.lit(end).cast("date")
        cond = cond & (F.col(date_col) <= e)
        cond = cond & _compare_month(df, e, lambda part, bound: part <= bound)
    return df.where(cond)


def create_like(df: DataFrame, root: str, name: str, partition_by: list | None = None,
                description: str | None = None) -> str:
    """Creates an empty table with the schema (and partitioning) of `df`; rows are added later."""
    return write_table(df.limit(0), root, name, partition_by, None, description)


def drop_table(spark: SparkSession, root: str, name: str) -> bool:
    """Drops a table and returns whether there was one.

    Readers no longer find it, and the next write starts a new table.  The files of its
    versions stay, because a running job may still read them.
    """
    if latest_commit(spark, root, name) is None:
        return False
    commit(spark, root, name, new_version(), [], description=DROPPED)
    return True


# --- saved models ---------------------------------------------------------------------------


def save_parts(spark: SparkSession, path: str, write) -> None:
    """Saves a model of several parts: `write(folder)` fills a new folder, which then becomes the
    current one.  A stop in between leaves the earlier model current and a retry free to start again."""
    version = new_version()
    folder = f"{path.rstrip('/')}/parts/{version}"
    write(folder)
    commit(spark, path, "model", version, [folder])


def saved_parts(spark: SparkSession, path: str) -> str:
    """The folder of the current model under `path`; without one this is an error."""
    c = latest_commit(spark, path, "model")
    if c is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return c.paths[0]


# --- scoring runs ------------------------------------------------------------------------

PREDICTIONS_TABLE = "global_predictions"


def write_predictions(df: DataFrame, root: str, run_id: str, name: str = PREDICTIONS_TABLE) -> str:
    """Stores one scoring run next to the earlier ones, in a folder of its own."""
    return append_version(df.withColumn("run_id", F.lit(run_id)), root, name, description=f"scoring run {run_id}",
                          partition_by=["run_id"])


def latest_run(spark: SparkSession, root: str, name: str = PREDICTIONS_TABLE) -> str | None:
    """The greatest run id stored, or None."""
    if latest_commit(spark, root, name) is None:
        return None
    return read_table(spark, root, name).agg(F.max("run_id")).first()[0]


def read_predictions(spark: SparkSession, root: str, run_id: str | None = None,
                     name: str = PREDICTIONS_TABLE) -> DataFrame:
    """Rows of one scoring run, or of every run when run_id is None."""
    df = read_table(spark, root, name)
    return df if run_id is None else df.where(F.col("run_id") == run_id)
