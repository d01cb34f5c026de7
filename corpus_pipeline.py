"""Turns raw documents into token ids for training: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents.  All stages but the last keep the columns of the input.

The order of the mixture is that of its files and of the rows in them.  Spark deals files out by size
when it reads them, so whatever follows the mixture sorts them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bpe, line_dedup, quality_rules, simhash, source_mix
from demandcast.llm.text import read_corpus
from demandcast.session import checkpoint_root, run_folder


def in_file_order(docs: DataFrame) -> DataFrame:
    """Rows of a Parquet table in the order in which they were written."""
    file = F.col("_metadata.file_name")
    # Part numbers have five digits or more, so that names alone don't sort.
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    return docs.orderBy(part, file, F.col("_metadata.row_index"))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    checkpoint_root(spark)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "lang", "text")
    measured = quality_rules.measure(rows).drop("text").checkpoint()
    cutoffs = quality_rules.learn_cutoffs(measured, read_corpus(spark, data_dir, "labels"))
    return quality_rules.apply_cutoffs(measured, cutoffs).where("kept").select("row.*")


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes runs of 50 words or more that stood in an earlier place."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sorts the documents so that every stretch holds the sources in their target weights."""
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes every text in the order of the mixture; `ids` takes the place of the text."""
    return bpe.encode(in_file_order(docs), bpe.read_ranks())


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("source mixing", mixture),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the last one's table, in the order of the mixture."""
    folder = run_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return in_file_order(docs)
