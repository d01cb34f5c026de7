"""Compares the covariates of two tables, to catch drift before a model scores the second one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_running_sum


def _counts(rows: DataFrame, numeric: list, categorical: list, side: str) -> DataFrame:
    """Rows of each distinct value of each feature; a task counts its own rows first."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                               F.lit(None).cast("string").alias("label")) for c in numeric],
                    *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                               F.col(c).cast("string").alias("label")) for c in categorical])
    other = "request" if side == "train" else "train"
    return rows.select(F.inline(cells)).groupBy("feature", "number", "label").agg(F.count(F.lit(1)).alias(side)) \
        .withColumn(other, F.lit(0).cast("long"))


def feature_drift(train: DataFrame, request: DataFrame, numeric: list, categorical: list) -> DataFrame:
    """Per feature: shares of NULLs, distance of both distributions, and share of values never seen in training.

    The distance of numeric features is the greatest gap between the cumulative distributions; that of categorical
    ones is half the sum of the differences in share.  A side without values has no distance.
    """
    values = (_counts(train, numeric, categorical, "train").unionByName(_counts(request, numeric, categorical, "request"))
              .groupBy("feature", "number", "label").agg(F.sum("train").alias("train"), F.sum("request").alias("request")))
    known = F.col("number").isNotNull() | F.col("label").isNotNull()
    totals = values.groupBy("feature").agg(
        F.sum("train").alias("rows_train"), F.sum("request").alias("rows_request"),
        F.coalesce(F.sum(F.when(known, F.col("train"))), F.lit(0)).alias("n_train"),
        F.coalesce(F.sum(F.when(known, F.col("request"))), F.lit(0)).alias("n_request"))
    # Whole numbers in place of shares: a feature's gaps sum to 0, so one running sum serves all features in turn.
    exact = "decimal(38,0)"
    gaps = values.where(known).join(F.broadcast(totals), "feature").withColumn(  # one row per feature
        "gap", (F.col("train").cast(exact) * F.col("n_request") - F.col("request").cast(exact) * F.col("n_train")).cast(exact))
    running = global_running_sum(gaps.where(F.col("number").isNotNull()).select("feature", "number", "gap"),
                                 ["feature", "number"], "gap")
    numbers = running.groupBy("feature").agg(F.max(F.abs(F.col("sum_before") + F.col("gap"))).alias("gap"),
                                             F.lit(None).cast("long").alias("unseen"))
    labels = gaps.where(F.col("label").isNotNull()).groupBy("feature").agg(
        (F.sum(F.abs("gap")) / 2).alias("gap"), F.coalesce(F.sum(F.when(F.col("train") == 0, F.col("request"))), F.lit(0)).alias("unseen"))
    scale = F.col("n_train").cast("double") * F.col("n_request")
    found = totals.join(numbers.unionByName(labels), "feature", "left")
    kinds = F.create_map(*[x for c in numeric + categorical for x in
                           (F.lit(c), F.lit("numeric" if c in numeric else "categorical"))])
    features = train.sparkSession.createDataFrame([(c,) for c in numeric + categorical], "feature string")
    return features.join(found, "feature", "left").select(
        "feature", kinds[F.col("feature")].alias("kind"),
        F.try_divide(F.col("rows_train") - F.col("n_train"), F.col("rows_train")).alias("null_share_train"),
        F.try_divide(F.col("rows_request") - F.col("n_request"), F.col("rows_request")).alias("null_share_request"),
        F.try_divide(F.col("gap").cast("double"), scale).alias("distance"),
        F.try_divide(F.col("unseen"), F.col("n_request")).alias("unseen_share"))
