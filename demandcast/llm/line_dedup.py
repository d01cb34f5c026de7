"""Removes runs of lines that occurred before, in the same document or an earlier one.

Winnowing: each window is the shortest run of lines from a line on that has `min_words`
words.  Its smallest line hash is its fingerprint, so that two equal windows always select
the same line.  The first place of each fingerprint and window in a document is joined with the earliest one
of all documents; later places in the same document are compared with the one just before.  Each match is extended both ways, line by line, along the two documents; and the
matched runs of `min_words` words or more are deleted from the later place.

Documents are ordered by doc_id.  Every window that occurred earlier is deleted, and every
deleted line lies in a run of `min_words` words or more that also stands, whole, at an
earlier place.  The earliest copy of a run always stays.

Defined cases: null texts are empty; empty lines stay unless they lie inside a deleted run;
rows without a doc_id come last; rows that share doc_id and text are one document, and all
of them lose the same lines.  A document may end up empty; its row stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .text import row_key, ship_package, whole_text

MIN_WORDS = 50


def line_table(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of words of each line."""
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    return (np.array([xxhash.xxh64_intdigest(line) for line in lines], np.uint64).view(np.int64),
            np.array([len(line.split()) for line in lines], np.int32))


def winnow(hashes: np.ndarray, counts: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(fingerprint, hash of the window, position of the fingerprint) of each window."""
    total = np.concatenate(([0], np.cumsum(counts)))
    starts = np.flatnonzero(counts)
    ends = np.searchsorted(total, total[starts] + min_words)
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end >= len(total):
            break
        window = hashes[start:end]
        at = start + int(window.argmin())
        yield int(hashes[at]), xxhash.xxh64_intdigest(window.tobytes()) - (1 << 63), at


def matched_runs(own: np.ndarray, counts: np.ndarray, earlier: np.ndarray, shift: int, min_words: int) -> np.ndarray:
    """Lines of `own` in runs of enough words that equal `earlier`, `shift` lines before."""
    low, high = max(0, shift), min(len(own), len(earlier) + shift)
    equal = np.zeros(len(own) + 2, dtype=np.int8)
    equal[low + 1:high + 1] = own[low:high] == earlier[low - shift:high - shift]
    edges = np.diff(equal)
    total = np.concatenate(([0], np.cumsum(counts)))
    runs = [(a, b) for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))
            if total[b] - total[a] >= min_words]
    return np.concatenate([np.arange(a, b) for a, b in runs]) if runs else np.empty(0, np.int64)


def repeated_lines(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(_key, lines): for each document with repeated runs, the positions of the lines to delete."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [line_table(t) for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_key"), pa.array([t[0] for t in tables], pa.list_(pa.int64())),
                 pa.array([t[1] for t in tables], pa.list_(pa.int32()))], ["doc_id", "_key", "hashes", "counts"])

    def select_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, (hashes, counts) in enumerate(zip(batch.column("hashes"), batch.column("counts"))):
                last, firsts, backs = {}, [], set()
                for fingerprint, window, at in winnow(hashes.values.to_numpy(), counts.values.to_numpy(), min_words):
                    previous = last.get((fingerprint, window))
                    if previous is None:
                        firsts.append((fingerprint, window, at, 0))
                    elif previous < at:
                        backs.add(at - previous)
                    last[fingerprint, window] = at
                rows += [i] * (len(firsts) + len(backs))
                found += firsts + [(0, 0, 0, back) for back in backs]
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "_key")]
                + [pa.array(c, pa.int64()) for c in columns], ["doc_id", "_key", "fingerprint", "window", "at", "back"])

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["lines"] = [matched_runs(*row, min_words) for row in zip(
                batch["hashes"], batch["counts"], batch["earlier"], batch["shift"])]
            yield batch[["_key", "lines"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = (docs.select("doc_id", row_key("doc_id", text).alias("_key"), whole_text(text).alias("_text"))
             .mapInArrow(hash_lines, f"doc_id {id_type}, _key binary, hashes array<bigint>, counts array<int>")
             .dropDuplicates(["_key"]).checkpoint())
    selected = lines.mapInArrow(select_minima, f"doc_id {id_type}, _key binary, fingerprint bigint, window bigint, "
                                               "at bigint, back bigint")
    windows = selected.where("back = 0")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_key", "at")
    earliest = windows.groupBy("fingerprint", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    matches = (windows.join(earliest.where("n > 1"), ["fingerprint", "window"])
               .select("_key", F.col("first._key").alias("earlier_key"), (F.col("at") - F.col("first.at")).alias("shift"))
               .where("_key != earlier_key").distinct()
               .unionByName(selected.where("back > 0").select("_key", F.col("_key").alias("earlier_key"), F.col("back").alias("shift"))))
    runs = (matches.join(lines.select("_key", "hashes", "counts"), "_key")
            .join(lines.select(F.col("_key").alias("earlier_key"), F.col("hashes").alias("earlier")), "earlier_key")
            .select("_key", "hashes", "counts", "earlier", "shift")
            .mapInPandas(extend, "_key binary, lines array<bigint>"))
    return runs.groupBy("_key").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def cut(value, gone):
        if value is None:
            return None
        gone = set(gone)
        return "\n".join([line for i, line in enumerate(value.split("\n")) if i not in gone])
    return pd.Series([cut(t, g) for t, g in zip(text, lines)], dtype=object)


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated runs, and `n_removed`, the number of lines deleted."""
    gone = repeated_lines(docs, text, min_words)
    joined = docs.select(F.struct("*").alias("row"), row_key("doc_id", text).alias("_key")).join(gone, "_key", "left")
    touched, old = F.col("lines").isNotNull(), F.col("row")[text]
    new = F.when(touched, _without(F.when(touched, old), "lines")).otherwise(old)
    return joined.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"],
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"))
