"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule rejects a document whose statistic (share of symbols, of repeated lines, of
repeated word windows) lies above a cutoff.  The cutoffs of all rules are learned together, per
stratum, from labelled documents: a combination may be used if an exact binomial test shows
that its rules together reject less than the allowed share of good documents.  Of these, the one
that rejects most labelled bad documents is taken, then the tightest.

What a combination rejects, all tighter ones reject too.  Along one fixed path of ever tighter
combinations, only the first that rejects too much can thus be the first to pass wrongly, and the
path needs no correction for its length.  It gets most of a stratum's error level, so that few
labels suffice, and tightens the symbols first, which running text hardly has.  Off the path, the
loosest combinations that reject too much are at most as many as can lie side by side without
one being tighter than another; the rest of the level is divided by that number.  With
probability 1 - `error` every stratum loses at most `max_false_rejection` of its good documents
to the learned rules.

Defined cases: a null or empty text has no words and fails the base rule; a stratum with
too few labelled documents gets no cutoffs and rejects nothing beyond the base rule; an
empty label table does the same for all strata.  Labels that contradict each other for one
document count as good, which can only loosen a cutoff.  Other columns pass through.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import whole_text, words

STRATA = ("en", "de", "fr", "es")
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)
RULES = ("symbol_share", "dup_line_share", "repeat_share")
#: Part of the error level for the path of combinations that is tested first.
PATH_LEVEL = 0.9


def _lines_with_a_word(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")


def _repeated_window_words(df: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`, the words covered by three-word windows that occur twice or more.

    Windows are hashed, and each hash is packed with its position into one long, so that one
    sort of longs brings equal windows together.
    """
    bits = F.ceil(F.log2(F.col("n_words") + 2)).cast("int")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    window = F.transform(F.slice("_words", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
                         lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    df = df.withColumn("_bits", bits).withColumn("_place", place).withColumn("_windows", window)
    df = df.withColumn("_sorted", F.sort_array(F.transform(
        "_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))))

    def same_window(x: Column, other: Column) -> Column:
        """Compares what the sort compared, then, if that is equal, the whole hashes."""
        hashes = [F.get("_windows", v.bitwiseAND(F.col("_place")).cast("int")) for v in (x, other)]
        return F.coalesce((x.bitwiseOR(F.col("_place")) == other.bitwiseOR(F.col("_place")))
                          & (hashes[0] == hashes[1]), F.lit(False))

    repeated = F.filter("_sorted", lambda x, i: same_window(x, F.get("_sorted", i - 1))
                        | same_window(x, F.get("_sorted", i + 1)))
    df = df.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_place")))))
    covered = F.transform("_starts", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3).cast("long"))))
    return (df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
              .drop("_bits", "_place", "_windows", "_sorted", "_starts"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts and shares that the rules use, and `base_failed`.

    Checkpoint the result before filtering by it: Spark would move such a filter below the steps
    here and compute them again for every word.
    """
    df = docs.withColumn("_words", words(whole_text(text))).withColumn("_lines", _lines_with_a_word(whole_text(text)))
    df = (df.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(whole_text(text), r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("_n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", F.col("_n_lines") - F.size(F.array_distinct("_lines"))))
    df = _repeated_window_words(df)

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return (df.withColumn("symbol_share", share("n_symbols", "word_chars"))
              .withColumn("dup_line_share", share("n_dup_lines", "_n_lines"))
              .withColumn("repeat_share", share("n_repeat_words", "n_words"))
              .withColumn("base_failed", (F.col("n_words") < 50)
                          | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
              .drop("_words", "_lines", "_n_lines"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] + F.log((n - j + 1) / j) + odds
        return F.struct(term.alias("term"), (acc["total"] + F.log1p(F.exp(term - acc["total"]))).alias("total"))

    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add,
                       lambda acc: F.exp(acc["total"]))


def stratum_of(column: str, strata: tuple = STRATA) -> Column:
    """The stratum of a row; values outside `strata`, and nulls, share the stratum `other`."""
    return F.when(F.col(column).isin(*strata), F.col(column)).otherwise("other")


def cutoff_path() -> tuple:
    """Indices of ever tighter combinations: the first rule step by step, then the others in turn."""
    steps = [0] * len(CUTOFFS) + [rule for _ in CUTOFFS for rule in range(1, len(RULES))]
    return tuple(np.cumsum(np.eye(len(RULES), dtype=int)[steps], axis=0).T)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", strata: tuple = STRATA,
                  max_false_rejection: float = 0.03, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule (null: the rule stays off).

    `measured` has doc_id, the stratum column and the shares; `labels` has doc_id and quality
    (1 good).  The result has at most len(strata) + 1 rows.  Documents that the base rule
    rejects anyway don't count, since the learned rules never judge them.
    """
    spark = measured.sparkSession
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    # For each rule, how many of the cutoffs, from the loosest on, a document stays below.
    passed = [reduce(lambda a, b: a + b, [(F.col(rule) <= c).cast("int") for c in CUTOFFS]).alias(rule) for rule in RULES]
    found = (measured.where(~F.col("base_failed")).select("doc_id", stratum_of(stratum, strata).alias("stratum"), *passed)
             .join(labelled.where("good is not null"), "doc_id")
             .groupBy("stratum", "good", *RULES).count().collect())  # bounded by the numbers of strata and cutoffs
    shape = (len(CUTOFFS) + 1,) * len(RULES)  # index 0: the rule is off
    lost: dict = {}  # by stratum: bad and good documents, and how many of each every combination rejects
    for row in found:
        lost.setdefault(row["stratum"], np.zeros((2, *shape), np.int64))[(int(row["good"]), *[row[r] for r in RULES])] += row["count"]
    for name, kept in lost.items():
        for axis in range(1, kept.ndim):
            kept = np.flip(np.cumsum(np.flip(kept, axis), axis), axis)
        lost[name] = kept[(slice(None), *[slice(1)] * len(RULES))] - kept, int(kept[(1, *[0] * len(RULES))])

    tests = {(n, int(k)) for rejected, n in lost.values() for k in np.unique(rejected[1]) if k < max_false_rejection * n}
    tails = {(r["n"], r["k"]): r["tail"] for r in spark.createDataFrame(sorted(tests), "n bigint, k bigint").select(
        "n", "k", binomial_tail(F.col("n"), F.col("k"), max_false_rejection).alias("tail")).collect()}
    tightness = np.indices(shape).sum(axis=0)
    level = error / (len(strata) + 1)
    levels = np.full(shape, (1 - PATH_LEVEL) * level / np.bincount(tightness.ravel()).max())
    levels[cutoff_path()] = PATH_LEVEL * level
    rows = []
    for name, (rejected, n) in lost.items():
        tail = np.vectorize(lambda k: tails.get((n, k), 1.0), otypes=[float])(rejected[1])
        allowed = np.argwhere(tail <= levels).tolist()
        if allowed:
            best = max(allowed, key=lambda at: (rejected[(0, *at)], tightness[tuple(at)], -rejected[(1, *at)], at))
            rows.append((name, *[CUTOFFS[i - 1] if i else None for i in best]))
    return spark.createDataFrame(rows, "stratum string, " + ", ".join(f"max_{rule} double" for rule in RULES))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang",
                  strata: tuple = STRATA) -> DataFrame:
    """Adds `kept`: false if the base rule or a learned rule rejects the document."""
    above = reduce(lambda a, b: a | b, [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RULES])
    return (measured.withColumn("stratum", stratum_of(stratum, strata))
            .join(F.broadcast(cutoffs), "stratum", "left")  # a row per stratum
            .withColumn("kept", ~F.col("base_failed") & ~above)
            .drop("stratum", *[f"max_{r}" for r in RULES]))
