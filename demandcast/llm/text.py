"""Shared pieces of the text operators: reading, words, row keys and shipping the package to workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: the blank and the control characters tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"

_shipped: set[str] = set()


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads `<data_dir>/<name>.parquet`, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words of a text: runs without white space; none for an empty or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def row_key(id_column: str = "doc_id", column: str = "text") -> Column:
    """16 bytes that stand for id and text.  Rows that share both are one document to the operators."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.lit("\n"),
                                  whole_text(column))))


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, which then import it and keep their caches between tasks."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        target = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / package.name
        context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
