"""Exact duplicates by an exchange of compressed fingerprints.

Every partition (sender) sorts the 64-bit hashes of its texts and sends each owner, who is in
charge of a range of hashes, its share as Golomb-Rice coded gaps.  The owner decodes the lists,
finds the hashes that came more than once, and answers each sender with a bitmap over its
list.  Only texts whose bit is set are then shuffled and compared byte by byte; all other
texts never leave their partition for it.

Texts are equal when they are identical after each run of white space became one blank.

Defined cases: a null text is an empty one.  Of equal texts the row with the smallest doc_id
stays, rows without a doc_id come last, and of rows that repeat the smallest id one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import SPACES, ship_package, whole_text

#: Hashes that one owner gets, on average.
OWNED = 2_000_000


def normalised(column: str = "text") -> Column:
    return F.regexp_replace(whole_text(column), SPACES, " ")


def rice_encode(numbers: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit numbers as Golomb-Rice coded gaps; the first byte is the parameter.

    The high part of each gap is written in unary, the low `k` bits as they are.
    """
    if not len(numbers):
        return b""
    gaps = np.diff(numbers, prepend=np.uint64(0))
    k = min(63, max(0, int(np.log2(float(gaps.astype(np.float64).mean()) + 1))))
    high = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)[None, :]).astype(np.uint8) & 1
    return bytes([k]) + len(gaps).to_bytes(8, "little") + np.packbits(np.concatenate((unary, low.ravel()))).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    """The numbers that rice_encode wrote."""
    if not code:
        return np.empty(0, np.uint64)
    k, n = code[0], int.from_bytes(code[1:9], "little")
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=9))
    ends = np.flatnonzero(bits)[:n]
    high = np.diff(ends, prepend=-1) - 1
    low = bits[ends[-1] + 1:ends[-1] + 1 + n * k].reshape(n, k).astype(np.uint64)
    gaps = (high.astype(np.uint64) << np.uint64(k)) | (low << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def suspects(hashed: DataFrame) -> DataFrame:
    """Distinct values of `_hash` that more than one row of `hashed` has.

    `hashed` must be checkpointed: a sender is one of its partitions, and it is read twice.
    """
    ship_package(hashed.sparkSession)
    owners = max(1, hashed.count() // OWNED)
    width = (1 << 64) // owners + 1

    def lists(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each owner its range of the sorted hashes, and which of them this sender has twice."""
        values, counts = np.unique(hashes.view(np.uint64), return_counts=True)
        cuts = np.searchsorted(values, np.array([o * width for o in range(1, owners)], dtype=np.uint64))
        yield from zip(range(owners), np.split(values, cuts), np.split(counts > 1, cuts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("sender")[0].as_py(), b.column("_hash").to_numpy()) for b in batches if b.num_rows]
        if parts:
            for owner, values, twice in lists(np.concatenate([p[1] for p in parts])):
                yield pa.RecordBatch.from_pydict({"owner": [owner], "sender": [parts[0][0]],
                                                  "code": [rice_encode(values)], "twice": [np.packbits(twice).tobytes()]},
                                                 pa.schema([("owner", pa.int64()), ("sender", pa.int32()),
                                                            ("code", pa.binary()), ("twice", pa.binary())]))

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        """A bitmap for each sender: which hashes of its list occur anywhere else, or twice with it."""
        decoded = [rice_decode(code) for code in asked["code"]]
        values, counts = np.unique(np.concatenate(decoded), return_counts=True)
        shared = values[counts > 1]
        asked["bitmap"] = [(np.packbits(np.isin(own, shared)) | np.frombuffer(twice, np.uint8)).tobytes()
                           for own, twice in zip(decoded, asked["twice"])]
        return asked[["sender", "owner", "bitmap"]]

    def mark(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        bitmaps = dict(zip(answers["owner"], answers["bitmap"]))
        hit = [values[np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8), count=len(values)).astype(bool)]
               for owner, values, _ in lists(own["_hash"].to_numpy())]
        return pd.DataFrame({"_hash": np.concatenate(hit).view(np.int64)})

    sent = hashed.select("_hash", F.spark_partition_id().alias("sender"))
    answers = (sent.mapInArrow(send, "owner bigint, sender int, code binary, twice binary")
               .groupBy("owner").applyInPandas(answer, "sender int, owner bigint, bitmap binary"))
    return (sent.groupBy("sender").cogroup(answers.groupBy("sender"))
            .applyInPandas(mark, "_hash bigint").distinct())


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, keep_id (doc_id of the row that stays), group_size, kept and text_sha256 of every row."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", normalised(text).alias("_normal")).withColumn("_hash", F.xxhash64("_normal"))
    hashed = texts.select("doc_id", "_hash", F.sha2("_normal", 256).alias("text_sha256"),
                          F.monotonically_increasing_id().alias("_row")).checkpoint()
    # Byte verification: the group key is the text itself.
    equal = (texts.join(suspects(hashed), "_hash", "left_semi").groupBy("_normal").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.sha2("_normal", 256).alias("text_sha256")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first")
    groups = (hashed.join(equal, "text_sha256", "left_semi").groupBy("text_sha256")
              .agg(first, F.count(F.lit(1)).alias("group_size")))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("first._row") == F.col("_row"), F.lit(True)).alias("kept"), "text_sha256")
