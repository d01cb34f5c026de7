"""Finds passages of benchmark items in documents with an Aho-Corasick automaton.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case.
Each distinct word of the benchmark becomes one character, so that an item is a short string and
the automaton holds a node per word.  Its patterns are all windows of `window` consecutive words of
every item.  A document is turned into such a string too and scanned once; the places of its
words lead matches back to the original text.

An automaton holds up to about WORDS words of items.  A larger benchmark is dealt to several automata,
which scan the documents one after another and add to the same result.

Defined cases: an item with fewer words than a window is one pattern, one without words is none.
A null text has no words.  Items that share an id count as one; an item without an id is named "".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import checkpoint_root
from .text import ship_package, whole_text

#: Words of items in one automaton, which takes about 100 MB then.
WORDS = 200_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Every byte of a word in lower case, every other byte as a blank.
FOLD = bytes(ord(chr(b).lower()) if WORD.match(bytes([b])) and b < 128 else b if b > 127 else 32 for b in range(256))

SPAN = T.StructType([T.StructField(name, T.IntegerType()) for name in ("first_word", "end_word", "begin", "end")])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(SPAN)),
])


def merged(spans: list[tuple]) -> list[tuple]:
    """Spans in the order of the text, with those that overlap or touch joined."""
    out: list[tuple] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            last = out.pop()
            span = (last[0], max(last[1], span[1]), last[2], max(last[3], span[3]))
        out.append(span)
    return out


class Matcher:
    """The automaton of some items, given as pairs of id and UTF-8 text."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.codes: dict[bytes, str] = {}
        self.items: dict[str, set[str]] = {}
        for item_id, text in items:
            line = "".join([self.codes.setdefault(w, chr(len(self.codes) + 1)) for w in text.translate(FOLD).split()])
            for at in range(max(1, len(line) - window + 1) if line else 0):
                self.items.setdefault(line[at:at + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern in self.items:
            self.automaton.add_word(pattern, pattern)
        self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, set[str], list[tuple]]:
        """Number of words, ids of the items found, and the spans that their windows cover."""
        words = text.translate(FOLD).split()
        if not self.items:
            return len(words), set(), []
        line = "".join([self.codes.get(w, "\0") for w in words])
        patterns, covered = set(), []
        for last, pattern in self.automaton.iter(line):
            patterns.add(pattern)
            first = last + 1 - len(pattern)
            while covered and covered[-1][1] >= first:
                first = min(first, covered.pop()[0])
            covered.append((first, last + 1))
        if not covered:
            return len(words), set(), []
        places = [m.span() for m in WORD.finditer(text)]
        spans, at, chars = [], 0, 0
        for first, end in covered:  # bytes to characters, going once through the text
            begin = chars + len(text[at:places[first][0]].decode())
            at = places[end - 1][1]
            chars = begin + len(text[places[first][0]:at].decode())
            spans.append((first, end, begin, chars))
        return len(words), set().union(*[self.items[p] for p in patterns]), spans


@lru_cache(1)
def _matcher(items: tuple, window: int) -> Matcher:
    """One automaton per Python worker, kept between tasks."""
    return Matcher(items, window)


def _scan(docs: DataFrame, items: tuple, window: int, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # about WORDS words
    others = [c for c in docs.columns if c not in FOUND.names]
    schema = T.StructType([docs.schema[c] for c in others] + FOUND.fields)
    types = to_arrow_schema(FOUND).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared.value, window)
        for batch in batches:
            rows = []
            for value, ids, spans in zip(*[batch.column(c).to_pylist() for c in ("_utf8", "item_ids", "spans")]):
                n_words, new_ids, new_spans = matcher.find(value)
                spans = merged([tuple(s.values()) for s in spans] + new_spans)
                rows.append((n_words, sum(s[1] - s[0] for s in spans), sorted(new_ids.union(ids)),
                             [dict(zip(SPAN.names, s)) for s in spans]))
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + made, others + FOUND.names)

    return docs.mapInArrow(run, schema)


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Adds to each document `n_words`, `n_hit` (words inside passages of items), `item_ids` and `spans`.

    A span gives its first word and the one after its last, and the same as characters of the original text.
    Columns of the documents with these names are replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             whole_text(item_text).cast("binary").alias("utf8")).where(F.length("utf8") > 0)
    size = items.agg(F.sum(F.length("utf8"))).first()[0] or 0
    blocks = size // (WORDS * 5) + 1
    found = docs.drop(*FOUND.names).withColumns({
        "_utf8": whole_text(text).cast("binary"), "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(T.ArrayType(SPAN))})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("utf8"), F.lit(blocks)) == block).collect()
        if block:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()  # one automaton in memory at a time
        found = _scan(found, tuple(sorted((r["id"], bytes(r["utf8"])) for r in part)), window, text)
    return found.drop("_utf8")
