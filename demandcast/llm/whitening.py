"""Whitening of embeddings: uncorrelated components of variance one.

Entries are rounded down to 1/256, so that sums are exact and don't depend on the order of rows.  The model
is fitted on every distinct vector once.  Each partition reduces its centred vectors to a triangle by
QR, triangles are merged until one is left, and its singular vectors are the components.

Defined cases: vectors that are null or hold null or non-finite entries are left out, as are those whose
length is not the commonest one among the distinct vectors.  Components without variance don't exist: equal
vectors, or a single one, have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .bidiagonal import leading_directions
from .text import ship_package

#: Steps per unit to which entries are rounded down.
STEPS = 256
#: Triangles that one task or the driver merges.
MERGED = 64


def is_usable(vector: str) -> Column:
    """Whether a vector and all its entries are known and finite."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double"))
                               & (F.abs(v.cast("double")) < F.lit(float("inf")))), F.lit(False))


def in_steps(vector: str) -> Column:
    return F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS).cast("long"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass(frozen=True)
class Whitening:
    n: int  # distinct vectors
    sums: np.ndarray  # of their entries, in steps
    variances: np.ndarray  # of the components, in steps
    directions: np.ndarray  # one component per row
    explained: np.ndarray  # share of each component in the whole variance
    identity_error: float = float("nan")

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of (n · x - sums)² per vector, an exact measure of its distance from the mean."""
        return ((self.n * x - self.sums) ** 2).sum(axis=1)


def _triangle(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred vectors."""
    width = len(mean)

    def reduce(offset: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.empty((0, width))
            for batch in batches:
                r = np.linalg.qr(np.vstack([r, _matrix(batch.column(0), width) - offset]), mode="r")
            if len(r):
                yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])
        return run

    parts = vectors.rdd.getNumPartitions()
    triangles = vectors.mapInArrow(reduce(mean), "r array<double>")
    while parts > MERGED:
        parts = -(-parts // MERGED)
        triangles = triangles.repartition(parts).mapInArrow(reduce(np.zeros(width)), "r array<double>")
    rows = [np.reshape(row["r"], (-1, width)) for row in triangles.collect()]
    return np.linalg.qr(np.vstack([np.zeros((width, width)), *rows]), mode="r")


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Whitening of the distinct vectors of a table; None if it has no usable one."""
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    distinct = vectors.where(is_usable(column)).select(in_steps(column).alias("x")).distinct().checkpoint()
    length = distinct.groupBy(F.size("x").alias("d")).count().where("d > 0").orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return None
    distinct = distinct.where(F.size("x") == length["d"])
    sums = np.array([r["s"] for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"))
                    .orderBy("pos").collect()])
    n = length["count"]
    r = _triangle(distinct, sums / n)
    values, directions = leading_directions(r, components)
    model = Whitening(n, sums, values / n, directions, values / max((r ** 2).sum(), 1e-300))
    return Whitening(n, sums, model.variances, directions, model.explained, _identity_error(distinct, model))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    width, size = len(model.sums), len(model.variances)
    if not size:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = model.transform(_matrix(batch.column(0), width))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["c"])

    products = (distinct.mapInArrow(run, "c array<double>").select(F.posexplode("c")).groupBy("pos")
                .agg(F.sum("col").alias("s")).orderBy("pos").collect())
    return float(np.abs(np.reshape([r["s"] for r in products], (size, size)) / model.n - np.eye(size)).max())


def apply(model: Whitening, vectors: DataFrame, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """key, deviation and the whitened components (an array) of every usable vector."""
    ship_package(vectors.sparkSession)
    width = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            z = model.transform(x)
            starts = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviation(x)),
                                              pa.ListArray.from_arrays(starts, z.ravel())],
                                             [key, "deviation", "whitened"])

    usable = vectors.where(is_usable(column)).select(key, in_steps(column).alias("x")).where(F.size("x") == width)
    return usable.mapInArrow(run, T.StructType([vectors.schema[key], T.StructField("deviation", T.LongType()),
                                                T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def whitened_components(vectors: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """One row per usable vector and component, with the figures of the fitted model."""
    model = fit(vectors, column, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], T.StructType([vectors.schema["vec_id"]] + T._parse_datatype_string(
            "component int, n long, deviation long, whitened double, explained double, identity_error double").fields))
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return apply(model, vectors, column).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
