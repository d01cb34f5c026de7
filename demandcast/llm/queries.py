"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, run_folder
from . import (bpe, contamination, exact_dedup, html_extract, line_dedup, lm_score, quality_model, quality_rules, simhash,
               source_mix, token_alignment, url_filter, whitening)
from .text import read_corpus


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    checkpoint_root(spark)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = quality_rules.measure(docs).drop("text").checkpoint()
    cutoffs = quality_rules.learn_cutoffs(measured, read_corpus(spark, data_dir, "labels"))
    return quality_rules.apply_cutoffs(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier, and how many lines it lost."""
    docs = read_corpus(spark, data_dir, "documents")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_removed", "text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir, "documents"))


def mixture_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    return source_mix.mix(read_corpus(spark, data_dir, "documents")).drop("_key")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded bytes."""
    return bpe.digest(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), bpe.read_ranks())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(read_corpus(spark, data_dir, "pages").select("page_id", "url"), model).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of the weakly supervised quality model for every document."""
    return quality_model.classify(read_corpus(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a bigram model of the documents that are not held out."""
    return lm_score.score_documents(read_corpus(spark, data_dir, "documents"), run_folder(spark, "katz"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return token_alignment.alignment_digests(read_corpus(spark, data_dir, "documents"), token_alignment.read_tokenizers())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whitened_components(read_corpus(spark, data_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    found = contamination.find_items(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                     read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
