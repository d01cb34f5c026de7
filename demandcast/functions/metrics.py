"""Accuracy metric expressions.  WAPE is a ratio of sums, never a mean of ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct_ratio(num: Column, den: Column, digits: int | None = 2) -> Column:
    """round(100 * num / den, digits); NULL when den is 0 or NULL."""
    v = F.try_divide(F.lit(100.0) * num, den.cast("double"))
    return F.round(v, digits) if digits is not None else v


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def pinball(q: Column, actual: Column, pred: Column) -> Column:
    """Quantile (pinball) loss of one prediction at level q."""
    e = actual - pred
    return F.greatest(q * e, (q - F.lit(1.0)) * e)


def add_overall(per: DataFrame, by: str, sums: list, label: str = "OVERALL", keys: list | None = None
                ) -> DataFrame:
    """Per-group rows of additive totals plus one `label` row (per `keys` combination) with their sums.

    The groups of each key are gathered into one small array (one entry per group,
    never per input row), the summed row is appended and the array is exploded
    again, so the input is aggregated once.  Without keys, empty input still gives
    one `label` row whose sums are NULL; with keys, it gives no rows.
    """
    keys = list(keys or [])
    fields = [by] + list(sums)
    packed_col = F.collect_list(F.struct(*[F.col(c) for c in fields])).alias("_rows")
    packed = per.groupBy(*keys).agg(packed_col) if keys else per.agg(packed_col)

    def total(c):
        present = F.filter("_rows", lambda x: x[c].isNotNull())
        zero = F.lit(0).cast(per.schema[c].dataType)
        return F.when(F.size(present) > 0, F.aggregate(present, zero, lambda acc, x: acc + x[c]))

    overall = F.struct(F.lit(label).cast(per.schema[by].dataType).alias(by), *[total(c).alias(c) for c in sums])
    rows = packed.select(*keys, F.explode(F.concat(F.col("_rows"), F.array(overall))).alias("_r"))
    return rows.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in fields])
