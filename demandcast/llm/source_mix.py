"""Interleaves sources so that every stretch of the result holds them in their target weights.

Each source is a stream of blocks of `block_chars` characters.  Time runs in slots, one per block on
average.  The j-th block of a source with weight w may start at slot floor((j - 1) / w) and must be done by
slot ceil(j / w); serving the released block with the earliest deadline meets all of them, so at any slot
each source is less than one block away from its share.  This is worked out once, for one frame of slots, in which
each source has a whole number of them.  A block's frame and its place there follow from the exact
weight, so that rounding never adds up: now and then two blocks share a slot, or one stays empty.
No task, and not the driver, goes through the blocks one by one.

The NAMED largest sources have slots of their own.  All others share the slots of their summed weight; each
of them takes these in turns that follow from its own exact weight, starting at a random point.

When a source runs out, its slots stay empty and the others close up in their old proportions.
No row is dropped.  Documents of a source are taken in a pseudo-random order.

Defined cases: null sources are one source of their own; with given weights, all sources without one
are mixed as a single source of the smallest weight; empty and null texts take no room in a block; an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import row_key, whole_text

FRAME = 4096
BLOCK_CHARS = 100_000
#: Sources with slots of their own; it bounds what the driver sees.
NAMED = 1000


def whole_slots(weights: dict, frame: int = FRAME) -> dict:
    """Slots of each source in a frame: proportional, at least one, and `frame` in all."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * frame) for s, w in weights.items()}
    scale = (frame - len(exact)) / max(1e-9, sum(e - 1 for e in exact.values()))
    exact = {s: 1 + (e - 1) * min(1.0, scale) for s, e in exact.items()}
    slots = {s: int(e) for s, e in exact.items()}
    for source in sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))[:frame - sum(slots.values())]:
        slots[source] += 1
    slots[max(slots, key=slots.get)] += frame - sum(slots.values())
    return slots


def schedule(slots: dict) -> list:
    """The source of every slot of one frame, by earliest deadline first."""
    frame = sum(slots.values())
    order = {s: i for i, s in enumerate(slots)}
    waiting = [(0, order[s], s, 1) for s in slots]  # release time, tie order, source, block
    heapq.heapify(waiting)
    ready, result = [], []
    for now in range(frame):
        while waiting and waiting[0][0] <= now:
            _, tie, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-j * frame // slots[source]), tie, source, j))
        _, tie, source, j = heapq.heappop(ready)
        result.append(source)
        if j < slots[source]:
            heapq.heappush(waiting, (j * frame // slots[source], tie, source, j + 1))
    return result


def tempered_weights(sizes: dict, power: float = 0.5) -> dict:
    """Target weights that lift small sources: each size to the given power."""
    return {s: max(1.0, n) ** power for s, n in sizes.items()}


def mix(docs: DataFrame, weights: dict | None = None, text: str = "text", source: str = "source",
        frame: int = FRAME, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, _key, source, block (number in its source), slot and offset of every row.

    Sorting by slot and offset gives the mixture.  Without `weights` (source to weight; the key
    None names null sources) they follow from the sources' sizes by `tempered_weights`.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # "=" marks a source by name, so that no name can clash with the two shared ones.
    name = F.when(F.col(source).isNull(), "null").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    sized = docs.select("doc_id", row_key("doc_id", text).alias("_key"), F.col(source).alias("source"),
                        name.alias("_source"), F.length(whole_text(text)).cast("long").alias("_size")).checkpoint()
    if weights is not None:
        target = {"null" if s is None else f"={s}": float(w) for s, w in weights.items() if w > 0}
        sized = sized.withColumn("_source", F.when(F.col("_source").isin(*target), F.col("_source")).otherwise("other"))
        target["other"] = min(target.values(), default=1.0)
    # A source is cut into stretches by hash, so that no task gets a whole source.
    sizes = sized.groupBy("_source").agg(F.sum("_size").alias("_chars"), F.ceil(F.count(F.lit(1)) / 20_000).alias("_cuts")) \
        .withColumn("_weight", F.sqrt(F.greatest(F.col("_chars"), F.lit(1)))).checkpoint()
    named = {r["_source"]: r for r in sizes.orderBy(F.desc("_chars"), "_source").limit(
        NAMED if weights is None else len(target)).collect()}
    if weights is None:
        target = tempered_weights({s: r["_chars"] for s, r in named.items()})
        rest = sizes.where(~F.col("_source").isin(*named)).agg(F.sum("_weight")).first()[0]
        if rest or not target:
            target["other"] = rest or 1.0
    if len(target) > frame:
        raise ValueError(f"{len(target)} weighted sources don't fit a frame of {frame} slots")
    slots, total = whole_slots(target, frame), sum(target.values())
    seen: dict = dict.fromkeys(slots, 0)
    pattern = []
    for slot, s in enumerate(schedule(slots)):
        pattern.append((s, seen[s], slot))
        seen[s] += 1
    plan = spark.createDataFrame(pattern, "_share string, _turn bigint, _slot bigint")  # `frame` rows

    # _quota is the exact number of a source's blocks in a frame, _slots the whole number of slots for them.
    shares = spark.createDataFrame([(s, r["_cuts"], target[s] / total * frame, s, slots[s], 0.5) for s, r in named.items()],
                                   "_source string, _cuts bigint, _quota double, _share string, _slots int, _phase double")
    cut = sized.join(F.broadcast(shares), "_source")
    if weights is None and "other" in slots:
        small = sizes.select("_source", "_cuts", (F.col("_weight") / total * frame).alias("_quota"), F.lit("other").alias("_share"),
                             F.lit(slots["other"]).alias("_slots"),
                             (F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) / (1 << 20)).alias("_phase"))
        cut = cut.unionByName(sized.join(F.broadcast(shares), "_source", "left_anti").join(small, "_source"))
    cut = cut.withColumn("_cut", F.pmod(F.xxhash64("_key", F.lit(1)), "_cuts"))
    stretches = cut.groupBy("_source", "_cut").agg(F.sum("_size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_cut")) - F.col("_sum")
    stretches = stretches.select("_source", "_cut", before.alias("_before"))
    inside = Window.partitionBy("_source", "_cut").orderBy(F.xxhash64("_key"), "_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (cut.withColumn("_inside", F.sum("_size").over(inside) - F.col("_size"))
              .join(stretches, ["_source", "_cut"])
              .withColumn("offset", F.col("_before") + F.col("_inside"))
              .withColumn("block", F.floor(F.col("offset") / block_chars))
              .withColumn("_frames", (F.col("block") + F.col("_phase")) / F.col("_quota"))
              .withColumn("_turn", F.floor((F.col("_frames") - F.floor("_frames")) * F.col("_slots")))
              .join(F.broadcast(plan), ["_share", "_turn"]))
    return placed.select("doc_id", "_key", "source", "block",
                         (F.floor("_frames") * frame + F.col("_slot")).alias("slot"), "offset")


def mixed_documents(docs: DataFrame, weights: dict | None = None, text: str = "text", source: str = "source") -> DataFrame:
    """The documents themselves, sorted into the order of the mixture."""
    places = mix(docs, weights, text, source).select("_key", "slot", "offset").dropDuplicates(["_key"])
    return (docs.select(F.struct("*").alias("row"), row_key("doc_id", text).alias("_key"))
            .join(places, "_key").orderBy("slot", "offset", "_key").select("row.*"))
