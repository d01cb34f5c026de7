"""Joins against dimension-sized inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only while it stays below this many rows; beyond it the
# planner's own size-based choice (sort-merge or shuffled hash) is left in place.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks `df` for broadcast only after checking that its row count is bounded.

    The count runs one small job on the (dimension-sized) input; when it is over
    the limit the frame is returned unhinted so that Spark shuffles instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= row_limit else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list, how: str = "inner") -> DataFrame:
    """Equi-join in which NULL keys match each other; the keys are taken from the left side."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, condition, how).drop(*[f"_right_{k}" for k in keys])
