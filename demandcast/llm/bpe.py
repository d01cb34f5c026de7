"""Byte-level byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece the table `last` holds the one token that ends its valid
encoding.  A token may end a prefix if it and the token before it would stay apart when
their joined bytes are encoded; an encoding is valid when all neighbours in it are.
Reading the table from the end gives the tokens.  Since an entry depends on its prefix
only, appending bytes adds entries and changes none, and after an edit only the entries
behind it are computed again.

Defined cases: a null text is an empty one and has no tokens.  Each piece that the split
pattern finds is encoded alone, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .text import ship_package, whole_text

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
])
DIGESTS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])


class BytePairCodec:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN, cached: int = 1 << 18):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pattern).findall
        self.apart = lru_cache(cached)(self._apart)
        self.piece = lru_cache(cached)(self._piece)
        self.digest = lru_cache(cached)(self._digest)

    def _merged(self, data: bytes) -> list[int]:
        """Encodes a few bytes by merging the neighbours of lowest rank, again and again."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they meet; left -1: the start of the piece."""
        if left < 0:
            return self._merged(self.tokens[right]) == [right]
        return self._merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def extend(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The prefix table of `data`; `last` may hold the table of a prefix of it already."""
        last = list(last or [-1])
        ranks, apart, longest = self.ranks, self.apart, self.longest
        for end in range(len(last), len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks.get(data[start:end])
                if token is not None and apart(last[start], token):
                    last.append(token)
                    break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The tokens that a prefix table stands for."""
        ids, end = [], len(last) - 1
        while end > 0:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def edit(self, data: bytes, last: list[int], at: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replaces everything from byte `at` on; the table up to there is kept."""
        data = data[:at] + new
        return data, self.extend(data, last[:at + 1])

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else tuple(self.read(self.extend(data)))

    def _digest(self, piece: str) -> tuple[int, str, bytes]:
        ids = self._piece(piece)
        return len(ids), ",".join(map(str, ids)), self.decode(ids)

    def encode(self, text: str) -> list[int]:
        return [token for piece in self.split(text) for token in self.piece(piece)]

    def decode(self, ids) -> bytes:
        return b"".join([self.tokens[i] for i in ids])

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the ids as decimal text, and SHA-256 of the decoded bytes."""
        parts = [self.digest(piece) for piece in self.split(text)]
        ids = ",".join([p[1] for p in parts])
        decoded = b"".join([p[2] for p in parts])
        return sum([p[0] for p in parts]), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()


@lru_cache(2)
def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec per Python worker, kept between tasks with what it has learned."""
    return BytePairCodec(rank_file, pattern)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The content of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _map_texts(docs: DataFrame, text: str, rank_file: bytes, pattern: str, fields: T.StructType, work) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(rank_file)  # one vocabulary file
    others = [c for c in docs.columns if c != text and c not in fields.names]
    types = to_arrow_schema(fields).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            rows = [work(codec, t) for t in batch.column(len(others)).to_pylist()]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made, others + fields.names)

    kept = docs.select(*others, whole_text(text).alias("_text"))
    return kept.mapInArrow(run, T.StructType([docs.schema[c] for c in others] + fields.fields))


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replaces the text by `n_tokens` and `ids`; every other column stays."""
    def work(codec: BytePairCodec, value: str) -> tuple:
        ids = codec.encode(value)
        return len(ids), ids
    return _map_texts(docs, text, rank_file, pattern, ENCODED, work)


def digest(docs: DataFrame, rank_file: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Encodes and decodes every text and returns digests of both directions in its place."""
    return _map_texts(docs, text, rank_file, pattern, DIGESTS, BytePairCodec.digests)
