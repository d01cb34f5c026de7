"""Global running positions and sums without funnelling all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def global_running_sum(df: DataFrame, order: list, value: str, num_partitions: int | None = None
                       ) -> DataFrame:
    """Adds `pos` (1..N in `order`), `sum_before` (sum of `value` over strictly earlier rows)
    and `sum_total` (sum over all rows).

    `order` must be a total order.  Rows are range-partitioned on it, each
    partition computes its local running sums, and the per-partition totals
    (one row per partition) are turned into offsets with a tiny window and
    broadcast back.  No task ever holds more than one range partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input feeds the range sampling, the local sums and the partition totals:
    # checkpoint it so that its upstream runs once.
    checkpoint_root(spark)
    ranged = df.checkpoint().repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid").orderBy(*order)
    local = (ranged
             .withColumn("_lpos", F.row_number().over(local_w))
             .withColumn("_lsum", F.coalesce(F.sum(value).over(
                 local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(df.schema[value].dataType))))
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_tot"))
    off_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    all_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid", F.sum("_tot").over(all_w).alias("sum_total"),
        F.coalesce(F.sum("_cnt").over(off_w), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_tot").over(off_w), F.lit(0).cast(df.schema[value].dataType)).alias("_sum_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn("pos", (F.col("_pos_off") + F.col("_lpos")).cast("long"))
                 .withColumn("sum_before", F.col("_sum_off") + F.col("_lsum"))
                 .drop("_pid", "_lpos", "_lsum", "_pos_off", "_sum_off"))


def sorted_median(s: Column) -> Column:
    """Median of a sorted numeric array (mean of the two middle values for even sizes); NULL if empty.

    The array is read several times, so sort it in a column of its own.
    """
    n = F.size(s)
    mid_hi = F.try_element_at(s, (F.floor(n / 2) + 1).cast("int"))
    mid_lo = F.try_element_at(s, F.floor((n + 1) / 2).cast("int"))
    return F.when(n > 0, (mid_lo.cast("double") + mid_hi.cast("double")) / 2)


def array_median(arr: Column) -> Column:
    return sorted_median(F.array_sort(arr))
