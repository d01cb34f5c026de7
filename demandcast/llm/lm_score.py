"""Scores texts with a bigram language model with Katz backoff.

A word seen r times after its predecessor h gets the probability d(r) * r / c(h), where the
Good-Turing discounts d lower small counts.  What they free goes to the words never seen after h,
in proportion to their unigram probability; the backoff weight of h makes all words add up to one.

A text's score is taken apart into sums that can be looked up one by one: for every word its unigram
probability and its backoff weight as a history, as if no pair had been seen, and for every pair that
was seen what it gains over that.

Counts are kept in tables of buckets: a row holds sorted keys and their counts, compressed.  Texts
are scored the same way round: each piece of the corpus sends every bucket the n-grams it asks
about, and gets back sums for the texts that asked.  The bucket of a word holds its count and all pairs
that begin with it.  The most frequent words would crowd a bucket: they are few, their numbers are sent to
all tasks, and pairs that begin with one are spread over the buckets.  This changes no score.

Defined cases: a null or empty text has the end token alone.  Rows without a doc_id belong to
the training part.  Without any training text every score is null.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import ship_package, whole_text

#: The most frequent words are numbered with 16 bits.  The others are keyed by a hash with the top bit set.
CLASSES = 1 << 16
HASHED = np.uint64(1 << 63)


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) | 1 << 63


#: The end of a text, as a key beside the words'; no word contains white space.
END = word_key(b"\n")
#: Counts above this one are not discounted.
LARGEST_DISCOUNTED = 5
BUCKET_TOKENS = 3_000_000
PIECE_TOKENS = 1_000_000


def pack(numbers: np.ndarray) -> bytes:
    """Compresses unsigned numbers; sorted ones best, since gaps are stored, high bytes together."""
    gaps = np.diff(numbers.astype(np.uint64), prepend=np.uint64(0))
    return zlib.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class WordKeys(dict):
    """Key of each word, or its number if `classes` has one for the key.  Remembers words it has met."""

    def __init__(self, classes: dict | None = None):
        self.classes = classes or {}

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        key = word_key(word)
        self[word] = key = self.classes.get(key, key)
        return key


def tokens(text: str) -> list[bytes]:
    return [*text.encode("utf-8", "surrogatepass").lower().split(), b"\n"]


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Key of each pair: both numbers if both words have one, else a hash with the top bit set."""
    mixed = (before * np.uint64(0xD6E8FEB86659FD93) + after) | HASHED
    return np.where((before | after) >= HASHED, mixed, (before << np.uint64(16)) | after)


def first_hashed(*keys: np.ndarray) -> np.ndarray:
    """Per position, the first of the keys that is a hash, or else the last one."""
    *others, found = keys
    for key in reversed(others):
        found = np.where(key >= HASHED, key, found)
    return found


def predecessors(words: np.ndarray, end: int) -> np.ndarray:
    """The word before each one; the end of a text comes before the next one's first word."""
    return np.concatenate((np.array([end], np.uint64), words[:-1]))


def look_up(have: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The value of each key among the sorted ones that there are, else 0."""
    if not len(have):
        return np.zeros(len(keys), values.dtype)
    at = np.minimum(np.searchsorted(have, keys), len(have) - 1)
    return np.where(have[at] == keys, values[at], 0)


def joined(blobs) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, blobs)])


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each bucket's keys, in their order."""
    bucket = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


TABLE = "kind string, bucket bigint, keys binary, counts binary, after binary, words binary"
FIELDS = ("kind", "bucket", "keys", "counts", "after", "words")


def _table_row(kind: str, bucket: int, *columns: np.ndarray) -> tuple:
    return (kind, bucket, *map(pack, columns), *[None] * (4 - len(columns)))


def _arrow(row: tuple) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], FIELDS)


def _sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, where it stands first, and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, order[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _tallied(docs: DataFrame, make: Callable, rows: Callable) -> DataFrame:
    """Table rows that `rows` makes of the word keys of a few million tokens at a time; `make()` gives the keys."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, held, size = make(), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(np.array([keys_of[w] for w in tokens(text.as_py())], np.uint64))
                size += len(held[-1])
                if size > 3 * PIECE_TOKENS:
                    yield from map(_arrow, rows(np.concatenate(held)))
                    held, size = [], 0
        if held:
            yield from map(_arrow, rows(np.concatenate(held)))
    return docs.select(whole_text().alias("_text")).mapInArrow(tally, TABLE)


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """A row per bucket with the keys and counts of its words."""
    def rows(words: np.ndarray) -> Iterator[tuple]:
        keys, counts = np.unique(words, return_counts=True)
        for bucket, at in by_bucket(keys, buckets):
            yield _table_row("word", bucket, keys[at], counts[at])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        keys, _, counts = _sum_up(joined(parts["keys"]), joined(parts["counts"]))
        return pd.DataFrame([_table_row("word", parts["bucket"].iloc[0], keys, counts)], columns=FIELDS)
    return _tallied(docs, WordKeys, rows).groupBy("bucket").applyInPandas(merge, TABLE)


def count_pairs(docs: DataFrame, words: DataFrame, buckets: int, classes: dict, class_counts: np.ndarray) -> DataFrame:
    """Counts of all pairs: rows of kind "pair" where both words are numbered, else of kind "rare".

    The latter hold both words, and how often the second one occurs.  That is known in the second word's bucket, so
    they are counted there and then go to the bucket of the first word, unless that is a numbered one.
    """
    end, shared = classes[END], docs.sparkSession.sparkContext.broadcast((classes, class_counts))

    def numbered() -> WordKeys:
        keys = WordKeys(shared.value[0])
        keys[b"\n"] = end
        return keys

    def rows(after: np.ndarray) -> Iterator[tuple]:
        before = predecessors(after, end)
        keys, first, counts = np.unique(pair_keys(before, after), return_index=True, return_counts=True)
        before, after = before[first], after[first]
        for bucket, at in by_bucket(first_hashed(after, before, keys), buckets):
            plain, rare = np.split(at, [np.searchsorted(keys[at], HASHED)])
            if len(plain):
                yield _table_row("pair", bucket, keys[plain], counts[plain])
            if len(rare):
                rare = rare[np.argsort(before[rare])]
                yield _table_row("rare", bucket, before[rare], counts[rare], after[rare])

    def merge(parts: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        result = []
        plain, rare = (parts[parts["kind"] == kind] for kind in ("pair", "rare"))
        if len(plain):
            keys, _, counts = _sum_up(joined(plain["keys"]), joined(plain["counts"]))
            result.append(_table_row("pair", plain["bucket"].iloc[0], keys, counts))
        if len(rare):
            before, after = joined(rare["keys"]), joined(rare["after"])
            _, first, counts = _sum_up(pair_keys(before, after), joined(rare["counts"]))
            before, after = before[first], after[first]
            hashed = after >= HASHED
            total = np.where(hashed, look_up(joined(own["keys"]), joined(own["counts"]), after),
                             shared.value[1][np.where(hashed, np.uint64(0), after).astype(np.int64)].astype(np.uint64))
            for bucket, at in by_bucket(first_hashed(before, after), buckets):
                at = at[np.argsort(before[at])]
                result.append(_table_row("rare", bucket, before[at], counts[at], after[at], total[at]))
        return pd.DataFrame(result, columns=FIELDS)
    return (_tallied(docs, numbered, rows).groupBy("bucket").cogroup(words.groupBy("bucket")).applyInPandas(merge, TABLE))


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Factor for each count from 0 to LARGEST_DISCOUNTED; a plain half is taken off where Good-Turing gives none."""
    k, n = LARGEST_DISCOUNTED, count_of_counts
    common = (k + 1) * n.get(k + 1, 0) / n[1] if n.get(1) else 1.0
    factors = [1.0]
    for r in range(1, k + 1):
        ratio = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 0.0
        factor = (ratio - common) / (1 - common) if common < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return np.array(factors)


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= LARGEST_DISCOUNTED, factors[np.minimum(counts, LARGEST_DISCOUNTED)], 1.0)


@dataclass
class KatzModel:
    """The bucket tables and the parts of the model whose size doesn't depend on the corpus."""
    tables: DataFrame
    buckets: int
    tokens: int              # in the training texts, ends included
    distinct: int
    classes: dict            # key of a frequent word -> its number
    class_counts: np.ndarray
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_total: float        # divisor of discounted word counts
    unseen_word: float       # probability of all unseen words together
    history_total: np.ndarray  # of each numbered word as a history
    backoff: np.ndarray
    frequent: tuple          # keys and counts of the pairs that don't go through the buckets

    @property
    def end(self) -> int:
        return self.classes[END]

    def base_scores(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def word_scores(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(word_share(counts, self.word_discounts, self.word_total, self.unseen_word))

    def gains(self, counts: np.ndarray, total: np.ndarray, backoff: np.ndarray, word_scores: np.ndarray) -> np.ndarray:
        """log10 of how much likelier seen pairs are than by backing off."""
        return np.log10(discounted(counts, self.pair_discounts) / total / backoff) - word_scores

    def numbered_gains(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        before, after = (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(CLASSES - 1)).astype(np.int64)
        return self.gains(counts, self.history_total[before], self.backoff[before], self.word_scores(self.class_counts[after]))

    def bucket_gains(self, tables: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys and gains of a bucket's pairs; sorted keys and log10 backoff weights of its words as histories."""
        plain, rare = (tables[tables["kind"] == kind] for kind in ("pair", "rare"))
        keys, before, after = joined(plain["keys"]), joined(rare["keys"]), joined(rare["after"])
        counts, scores = joined(rare["counts"]).astype(np.int64), self.word_scores(joined(rare["words"]).astype(np.int64))
        hashed = before >= HASHED
        names, which = np.unique(before[hashed], return_inverse=True)
        own_total, own_backoff = normalise(*[np.bincount(which, part[hashed], len(names)) for part in
                                             (counts, discounted(counts, self.pair_discounts), 10**scores)])
        total, backoff = np.empty(len(before)), np.empty(len(before))
        numbers = before[~hashed].astype(np.int64)
        total[hashed], total[~hashed] = own_total[which], self.history_total[numbers]
        backoff[hashed], backoff[~hashed] = own_backoff[which], self.backoff[numbers]
        gains = np.concatenate((self.numbered_gains(keys, joined(plain["counts"]).astype(np.int64)),
                                self.gains(counts, total, backoff, scores)))
        keys = np.concatenate((keys, pair_keys(before, after)))
        order = np.argsort(keys)
        return keys[order], gains[order], names, np.log10(own_backoff)


def word_share(counts: np.ndarray, factors: np.ndarray, total: float, unseen: float) -> np.ndarray:
    """Unigram probability of words by their counts."""
    return np.where(counts > 0, discounted(counts, factors) / total, unseen)


def _rows(tables: DataFrame, kind: str, least: int) -> DataFrame:
    """(key, n) of all counts of at least `least`."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                keys, counts = unpack(keys.as_py()), unpack(counts.as_py()).astype(np.int64)
                kept = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept])], ["key", "n"])
    return tables.where(F.col("kind") == kind).select("keys", "counts").mapInArrow(unfold, "key bigint, n bigint")


def _count_of_counts(tables: DataFrame, *kinds: str) -> tuple[dict[int, int], int, int]:
    """How many keys have each small count, how many there are, and the sum of their counts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                counts = unpack(counts.as_py()).astype(np.int64)
                small = np.bincount(np.minimum(counts, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
                small[0] = counts.sum()
                yield pa.RecordBatch.from_arrays([pa.array(range(len(small))), pa.array(small)], ["r", "n"])
    found = (tables.where(F.col("kind").isin(*kinds)).select("counts").mapInArrow(tally, "r bigint, n bigint")
             .groupBy("r").agg(F.sum("n").alias("n")).collect())
    sums = {row["r"]: row["n"] for row in found}
    total = sums.pop(0, 0)
    return {r: n for r, n in sums.items() if r <= LARGEST_DISCOUNTED + 1}, sum(sums.values()), total


def _most_frequent(rows: DataFrame, most: int) -> list:
    """All keys above the lowest frequency, in steps of about 1 %, that leaves at most `most` of them."""
    step = F.floor(F.log2("n") * 64)
    sizes = sorted(rows.groupBy(step.alias("step")).count().collect(), reverse=True)  # some thousand steps at most
    lowest, taken = None, 0
    for row in sizes:
        taken += row["count"]
        if taken > most:
            break
        lowest = row["step"]
    return rows.where(step >= lowest).orderBy(F.desc("n"), "key").collect() if lowest is not None else []


def fit(docs: DataFrame, folder: str, most_numbered: int = CLASSES - 2) -> KatzModel | None:
    """Learns the model from all texts of `docs`; its tables are written below `folder`.

    Up to `most_numbered` frequent words are numbered; how many doesn't change the model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.length(whole_text()))).first()[0]
    if size is None:
        return None
    buckets = max(8, size // 6 // BUCKET_TOKENS)
    count_words(docs, buckets).write.partitionBy("kind").parquet(folder)
    words = spark.read.schema(TABLE).parquet(folder)
    seen, distinct, total = _count_of_counts(words, "word")
    factors = discounts(seen)
    top = _most_frequent(_rows(words, "word", 1), most_numbered)
    counts = {int(row["key"]) % (1 << 64): row["n"] for row in top}
    counts.setdefault(END, docs.count())
    classes = {key: i for i, key in enumerate(counts)}
    class_counts = np.zeros(CLASSES, np.int64)
    class_counts[:len(counts)] = list(counts.values())
    small = sum(n * (r - r * factors[r]) for r, n in seen.items() if r <= LARGEST_DISCOUNTED)
    word_total = float(total) if small > 0 else total + 1.0
    unseen_word = max(small, 1.0 if small <= 0 else 0.0) / word_total
    count_pairs(docs, words, buckets, classes, class_counts).write.mode("append").partitionBy("kind").parquet(folder)
    tables = spark.read.schema(TABLE).parquet(folder)
    pair_factors = discounts(_count_of_counts(tables, "pair", "rare")[0])

    def by_history(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, CLASSES))
        for batch in batches:
            for kind, keys, n, totals in zip(*(column.to_pylist() for column in batch.columns)):
                keys, n = unpack(keys), unpack(n).astype(np.int64)
                if kind == "pair":
                    before, totals = keys >> np.uint64(16), class_counts[(keys & np.uint64(CLASSES - 1)).astype(np.int64)]
                else:
                    numbered = keys < HASHED
                    before, n, totals = keys[numbered], n[numbered], unpack(totals).astype(np.int64)[numbered]
                for i, part in enumerate((n, discounted(n, pair_factors), word_share(totals, factors, word_total, unseen_word))):
                    sums[i] += np.bincount(before.astype(np.int64), part, CLASSES)
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(s[at]) for s in sums]], ["h", "n", "kept", "lower"])

    sums = np.zeros((3, CLASSES))
    histories = (tables.where("kind in ('pair', 'rare')").select("kind", "keys", "counts", "words")
                 .mapInArrow(by_history, "h bigint, n double, kept double, lower double")
                 .groupBy("h").agg(F.sum("n"), F.sum("kept"), F.sum("lower")).collect())  # a row per numbered word
    for h, *values in histories:
        sums[:, h] = values
    history_total, backoff = normalise(*sums)
    frequent = _rows(tables, "pair", max(2, total // CLASSES)).collect()  # fewer than 65,536 can be so frequent
    frequent = sorted((row["key"], row["n"]) for row in frequent) if total > CLASSES else []
    return KatzModel(tables, buckets, total, distinct, classes, class_counts, factors, pair_factors, word_total,
                     unseen_word, history_total, backoff,
                     (np.array([f[0] for f in frequent], np.uint64), np.array([f[1] for f in frequent], np.int64)))


def normalise(n: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divisor of the discounted counts and backoff weight of each history, so that its words add up to one.

    `n`, `kept` and `lower` hold, over the words seen after a history, the sums of their counts,
    of their discounted counts, and of their unigram probabilities.  The last is below one: unseen words have a share.
    """
    total = np.where(n - kept > 1e-9, n, n + 1)       # no discount: one count is set aside for the unseen
    return total, np.where(n > 0, (total - kept) / total / np.where(n > 0, 1 - lower, 1.0), 1.0)


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, base_score and score of every row of (doc_id, held_out, text)."""
    spark = docs.sparkSession
    parts = {k: v for k, v in vars(model).items() if k != "tables"}
    shared = spark.sparkContext.broadcast(parts)  # a few arrays with a number per class
    id_type = docs.schema["doc_id"].dataType.simpleString()
    arrow_id = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    sums = "known array<double>, base array<double>, score array<double>"
    head = f"doc_id array<{id_type}>, held_out array<boolean>, n_tokens array<bigint>, {sums}"
    columns = ["piece", "doc_id", "held_out", "n_tokens", "known", "base", "score"]
    ask_type = pa.schema([("bucket", pa.int64()), ("piece", pa.int64()), ("kind", pa.string()), ("texts", pa.binary()),
                          ("keys", pa.binary()), ("size", pa.int64()), ("doc_id", pa.list_(arrow_id)),
                          ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64())),
                          *[(c, pa.list_(pa.float64())) for c in ("known", "base", "score")]])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        katz = KatzModel(None, **shared.value)
        words = WordKeys(katz.classes)
        words[b"\n"] = katz.end
        common, common_counts = katz.frequent
        gains = katz.numbered_gains(common, common_counts)
        numbered = np.stack((katz.class_counts > 0, katz.base_scores(katz.class_counts),
                             katz.word_scores(katz.class_counts) + np.log10(katz.backoff)))
        piece = TaskContext.get().partitionId() << 32

        def row(**values) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({f.name: [values.get(f.name)] for f in ask_type}, ask_type)

        def flush(ids, held, texts):
            lengths = np.array([len(t) for t in texts])
            of = np.repeat(np.arange(len(texts)), lengths)
            flat = np.array([words[w] for t in texts for w in t], np.uint64)
            before, rare = predecessors(flat, katz.end), flat >= HASHED
            keys = pair_keys(before, flat)
            sums = [np.bincount(of[~rare], values, len(texts)) for values in numbered[:, flat[~rare].astype(np.int64)]]
            at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
            known = common[at] == keys if len(common) else np.zeros(len(keys), bool)
            if known.any():
                sums[2] += np.bincount(of[known], gains[at[known]], len(texts))
            yield row(bucket=piece % katz.buckets, piece=piece, kind="head", size=len(texts), doc_id=ids, held_out=held,
                      n_tokens=lengths, known=sums[0], base=sums[1], score=sums[2])
            for kind, asked, owner, whose in (
                    ("pair", keys[~known], first_hashed(before, flat, keys)[~known], of[~known]), ("word", flat[rare], flat[rare], of[rare])):
                order = np.argsort(asked)
                asked, owner, whose = asked[order], owner[order], whose[order]
                for bucket, at in by_bucket(owner, katz.buckets):
                    yield row(bucket=bucket, piece=piece, kind=kind, size=len(texts), keys=pack(asked[at]),
                              texts=zlib.compress(whose[at].astype(np.uint32).tobytes(), 1))

        ids, held, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, out, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                held.append(out.as_py())
                texts.append(tokens(text.as_py()))
                size += len(texts[-1])
                if size > PIECE_TOKENS:
                    yield from flush(ids, held, texts)
                    ids, held, texts, size, piece = [], [], [], 0, piece + 1
        if ids:
            yield from flush(ids, held, texts)

    def answer(asked: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        katz = KatzModel(None, **shared.value)
        own = tables[tables["kind"] == "word"]
        words, counts = joined(own["keys"]), joined(own["counts"]).astype(np.int64)
        pairs, gains, histories, backoff = katz.bucket_gains(tables)
        heads = asked["kind"] == "head"
        answers = [(None, *head) for head in asked.loc[heads, columns].itertuples(index=False)]
        for piece, rows in asked[~heads].groupby("piece"):
            sums, met = np.zeros((3, rows["size"].iloc[0])), np.zeros(rows["size"].iloc[0], bool)
            for row in rows.itertuples():
                keys, texts = unpack(row.keys), np.frombuffer(zlib.decompress(row.texts), np.uint32)
                met[texts] = True
                if row.kind == "pair":
                    sums[2] += np.bincount(texts, look_up(pairs, gains, keys), row.size)
                else:
                    n = look_up(words, counts, keys)
                    for i, values in enumerate((n > 0, katz.base_scores(n), katz.word_scores(n) + look_up(histories, backoff, keys))):
                        sums[i] += np.bincount(texts, values, row.size)
            at = np.flatnonzero(met)
            answers.append((at, piece, None, None, None, *sums[:, at]))
        return pd.DataFrame(answers, columns=["texts", *columns])

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        is_head = parts["doc_id"].notna()
        top = parts[is_head].iloc[0]
        sums = np.stack([top["known"], top["base"], top["score"]])
        for row in parts[~is_head].itertuples():
            sums[:, row.texts] += np.stack([row.known, row.base, row.score])
        return pd.DataFrame({"doc_id": pd.Series(top["doc_id"], dtype=object), "held_out": top["held_out"],
                             "n_tokens": top["n_tokens"], "n_known": np.rint(sums[0]).astype(np.int64),
                             "base_score": sums[1], "score": sums[2]})

    asked = docs.select("doc_id", "held_out", whole_text().alias("_text")).mapInArrow(
        ask, f"bucket bigint, piece bigint, kind string, texts binary, keys binary, size bigint, {head}")
    answers = asked.groupBy("bucket").cogroup(model.tables.groupBy("bucket")).applyInPandas(
        answer, f"texts array<int>, piece bigint, {head}")
    return answers.groupBy("piece").applyInPandas(
        add_up, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")


def is_held_out(column: str = "doc_id") -> Column:
    """A tenth of the documents, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 10 == 0, F.lit(False))


def score_documents(docs: DataFrame, folder: str, most_numbered: int = CLASSES - 2) -> DataFrame:
    """Learns from the documents that are not held out and scores all of them."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    model = fit(docs.where("not held_out"), folder, most_numbered)
    if model is None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (
            ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
        return docs.select("doc_id", "held_out", *nothing, F.lit(0).cast("long").alias("train_tokens"))
    return score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
