"""Quality classifier trained without hand-made labels.

Several overlapping heuristics each call a document good, bad, or abstain.
Expectation-maximisation estimates from their overlaps how often each is right, which turns the
votes of a document into a probability of being good.  These probabilities train a linear model
on hashed words and word shapes, which then scores every document, also those on which the
heuristics abstain or disagree.

Estimation uses the votes of all documents, summed up by pattern of votes.  The linear model is
fitted on a sample of at most about `sample` documents.

Defined cases: null, empty and blank texts get no votes and the score 0 and are not kept; an empty table gives
an empty result.  Rows that repeat a doc_id are scored one by one.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import whole_text, words

#: Name, statistic, limits of good values, limits beyond which values are bad; in between it abstains.
LABELLERS = (
    ("symbols", "symbol_share", (0.0, 0.01), (0.0, 0.05)),
    ("capitals", "capital_share", (0.0, 0.12), (0.0, 0.2)),
    ("variety", "variety", (0.85, 1.0), (0.8, 1.0)),
    ("word_length", "word_length", (4.0, 6.2), (3.0, 7.0)),
    ("line_length", "line_words", (4.0, 400.0), (1.5, 2000.0)),
)
#: Shares mean little in texts shorter than this.
FEW_WORDS = 20
#: The largest share of good documents that a labeller may be estimated to call bad.
FALSE_ALARMS = 0.005
SAMPLE = 20_000
#: Partitions of the training rows, whose number is bounded: each of the solver's passes runs so many tasks.
TRAINING_PARTS = 8


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `_words`, `_key` and the statistics that the labellers look at."""
    body = whole_text(text)
    df = docs.withColumn("_words", words(body)).withColumn("_chars", F.length(F.array_join("_words", "")))
    n = F.size("_words")
    return (df.withColumn("symbol_share", F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")) / F.col("_chars"))
            .withColumn("capital_share", F.length(F.regexp_replace(body, r"\P{Lu}+", "")) / F.col("_chars"))
            # Distinct words grow with a power of all words; that power hardly depends on the length of a text.
            .withColumn("variety", F.when(n > 1, F.log(F.size(F.array_distinct("_words"))) / F.log(n)).otherwise(1.0))
            .withColumn("word_length", F.col("_chars") / n)
            .withColumn("line_words", n / (F.length(F.regexp_replace(body, r"[^\n]+", "")) + 1)))


def votes() -> Column:
    """One letter per labeller: + good, - bad, 0 no opinion.  Nobody has one on texts of a few words."""
    def vote(statistic: str, good: tuple, bad: tuple) -> Column:
        value = F.col(statistic)
        return (F.when(F.size("_words") < FEW_WORDS, "0").when(value.between(*good), "+")
                .when(~value.between(*bad), "-").otherwise("0"))
    return F.concat(*[vote(*rest) for _, *rest in LABELLERS])


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[float, list[tuple]]:
    """Share of good documents, and for each labeller how often it calls good ones and bad ones bad.

    `patterns` counts the documents by pattern of votes; there are at most three to the power of
    the number of labellers.  Abstentions say nothing about a document.  Most bad documents have one fault,
    which only one labeller sees; without the bound on false alarms, the estimate would take that
    labeller for the one that errs.
    """
    total = sum(patterns.values())
    prior, rates = 0.8, [(FALSE_ALARMS, 0.3)] * max(map(len, patterns), default=0)
    for _ in range(rounds):
        good = 0.0
        # Each class starts with ten documents that the labeller judged at its first rates, so that no rate is zero.
        bad_votes, all_votes = [[10 * FALSE_ALARMS, 3.0] for _ in rates], [[10.0, 10.0] for _ in rates]
        for pattern, n in patterns.items():
            p = posterior(pattern, prior, rates)
            good += n * p
            for i, vote in enumerate(pattern):
                for k, weight in enumerate((n * p, n * (1 - p))):
                    all_votes[i][k] += weight * (vote != "0")
                    bad_votes[i][k] += weight * (vote == "-")
        prior = min(0.999, max(0.001, good / max(1, total)))
        rates = [(min(FALSE_ALARMS, b[0] / a[0]), min(0.999, b[1] / a[1])) for b, a in zip(bad_votes, all_votes)]
    return prior, rates


def posterior(pattern: str, prior: float, rates: list[tuple]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(prior / (1 - prior))
    for vote, (good, bad) in zip(pattern, rates):
        odds += {"-": math.log(good / bad), "+": math.log((1 - good) / (1 - bad)), "0": 0.0}[vote]
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def add_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds `_terms`: the words, and their shapes with each run of capitals, letters or digits as one sign."""
    shape = whole_text(text)
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, pattern, sign)
    return df.withColumn("_terms", F.concat("_words", words(shape)))


def train(measured: DataFrame, patterns: dict[str, int], text: str = "text", sample: int = SAMPLE,
          features: int = 1 << 16) -> PipelineModel:
    """Fits the linear model on about `sample` documents with the probabilities of their votes."""
    prior, rates = estimate(patterns)
    known = F.create_map(*[F.lit(x) for p in patterns for x in (p, posterior(p, prior, rates))])
    share = min(1.0, sample / max(1, sum(patterns.values())))
    chosen = measured.where(F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = add_features(chosen, text).withColumn("_good", known[votes()])
    hashing = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=features)
    scaling = Normalizer(inputCol="_counts", outputCol="_features")
    rows = scaling.transform(hashing.transform(chosen)).select("_features", "_good").checkpoint()
    # A document counts as good with its probability and as bad with the rest.
    rows = rows.coalesce(TRAINING_PARTS).select("_features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("_good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("_good")).alias("weight")))).alias("c")).select("_features", "c.*")
    linear = LogisticRegression(featuresCol="_features", weightCol="weight", regParam=1e-4, maxIter=30)
    return PipelineModel([hashing, scaling, linear.fit(rows.where("weight > 0"))])


def classify(docs: DataFrame, text: str = "text", sample: int = SAMPLE, least: float = 0.6) -> DataFrame:
    """doc_id, quality_score (probability of being good) and kept (`least` or more) of every row."""
    checkpoint_root(docs.sparkSession)
    measured = add_statistics(docs.select("doc_id", text), text)
    counted = measured.where(F.size("_words") > 0).groupBy(votes().alias("votes")).count().collect()
    patterns = {r["votes"]: r["count"] for r in counted}
    if not patterns:
        return docs.select("doc_id", F.lit(0.0).alias("quality_score"), F.lit(False).alias("kept"))
    model = train(measured.where(F.size("_words") > 0), patterns, text, sample)
    worded = docs.select("doc_id", text, words(whole_text(text)).alias("_words"))
    scored = model.transform(add_features(worded, text))
    score = F.when(F.size("_words") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return scored.select("doc_id", score.alias("quality_score"), (score >= least).alias("kept"))
