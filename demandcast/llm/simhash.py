"""Near-duplicate documents by SimHash, with an exact search of all fingerprint pairs.

A fingerprint has 64 bits; a bit is set if more than half of the document's word shingles
set it in their XXH64 hash.  Documents are linked when their fingerprints differ in at most
`radius` bits, and groups are the connected components of the links.

Search: distinct fingerprints are cut into tiles of equal bit counts in each half of the
fingerprint (in smaller parts when there are millions).  Two fingerprints within the radius can't differ by more than the radius in
those counts, summed over the parts, so only tiles that near meet.  Within a pair of
tiles every pair of fingerprints is compared with exclusive-or and bit counts, and only a
spanning forest of the links found is passed on, so that a large group of similar texts
gives as many links as it has members and not their square.

Defined cases: a null, empty or blank text has the fingerprint zero, which links like any
other.  Fewer words than a shingle make one shingle of all words.  Rows that repeat a doc_id
are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .components import connected_components
from .text import row_key, ship_package, whole_text

#: Fingerprints in a tile, on average at most; a tile is one row of 8 bytes each.
TILE = 1024
_BITS = np.array([np.uint64(1) << np.uint64(b) for b in range(64)], dtype=np.uint64)


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    stops = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), stops.tolist())],
                      dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):  # a bounded table of bits, however long the text is
        part = np.ascontiguousarray(hashes[at:at + 4096].astype("<u8")).view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(_BITS[counts * 2 > n].sum(dtype=np.uint64))


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Replaces the text by `_fp`, the fingerprint as a signed long; all other columns stay."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(len(others)).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(found.view(np.int64))], others + ["_fp"])

    fields = [docs.schema[c] for c in others] + [T.StructField("_fp", T.LongType())]
    return docs.select(*others, whole_text(text).alias("_text")).mapInArrow(run, T.StructType(fields))


def _forest(a: np.ndarray, b: np.ndarray, same: bool, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest over all pairs of `a` and `b` within the radius."""
    both = a if same else np.concatenate((a, b))
    shift = 0 if same else len(a)
    label = np.arange(len(both))
    rows = max(1, (1 << 18) // max(1, len(b)))
    for at in range(0, len(a), rows):
        near = np.bitwise_count(a[at:at + rows, None] ^ b[None, :]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > same):  # each row is near itself in a pair of equal tiles
            members = np.append(np.flatnonzero(near[i]) + shift, at + i)
            found = np.unique(label[members])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    moved = np.flatnonzero(label != np.arange(len(both)))
    return both[moved], both[label[moved]]


def _parts(n: int) -> int:
    """Parts of a fingerprint whose bits are counted.  More parts skip more pairs but make smaller tiles."""
    return 2 if n < 2_000_000 else 4 if n < 1_000_000_000 else 8


def near_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (u, v) that connect all fingerprints (column `_fp`, distinct) within the radius."""
    spark = fingerprints.sparkSession
    ship_package(spark)
    parts = _parts(fingerprints.count())
    width = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned("_fp", width * p).bitwiseAND(F.lit((1 << width) - 1))).cast("int")
              for p in range(parts)]
    placed = fingerprints.select("_fp", F.array(*counts).alias("counts"))
    cut = placed.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("cuts"))
    tiles = (placed.join(cut, "counts")
             .groupBy("counts", F.pmod(F.xxhash64("_fp"), F.col("cuts")).alias("cut"))
             .agg(F.collect_list("_fp").alias("fps")))
    steps = [s for s in product(range(-radius, radius + 1), repeat=parts)
             if sum(map(abs, s)) <= radius and s >= (0,) * parts]
    reach = F.explode(F.array(*[F.array(*[F.get("counts", F.lit(p)) + s[p] for p in range(parts)]) for s in steps]))
    left = tiles.select(reach.alias("to"), F.col("counts").alias("a_counts"), F.col("cut").alias("a_cut"),
                        F.col("fps").alias("a"))
    right = tiles.select(F.col("counts").alias("to"), F.col("cut").alias("b_cut"), F.col("fps").alias("b"))
    pairs = (left.join(right, "to").where("to != a_counts or a_cut <= b_cut")
             .withColumn("same", F.expr("to = a_counts and a_cut = b_cut"))
             # An explicit number of partitions: few bytes here mean much comparing.
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a_counts", "a_cut", "to", "b_cut")
             .select("a", "b", "same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, same in zip(*batch.columns):
                u, v = _forest(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64),
                               same.as_py(), radius)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return pairs.mapInArrow(compare, "u bigint, v bigint")


def _grouped(docs: DataFrame, text: str, shingle: int, radius: int) -> DataFrame:
    """doc_id, row key, fingerprint and group of every row."""
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs.select("doc_id", row_key("doc_id", text).alias("_key"), text), text, shingle)
    marked = marked.checkpoint()
    distinct = marked.groupBy("_fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct.select("_fp"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "_fp"), "_fp", "left")
              .withColumn("root", F.coalesce("root", "_fp")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("_fp", "root").join(groups, "root")
    return marked.join(groups, "_fp")


def near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id of the group, or null if no row of it has one.
    """
    return _grouped(docs, text, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents with one row of each group of near duplicates: that with the smallest doc_id."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    keepers = _grouped(docs, text, shingle, radius).groupBy("root").agg(first.alias("first")).select("first._key")
    return (docs.select(F.struct("*").alias("row"), row_key("doc_id", text).alias("_key"))
            .join(keepers, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*"))
