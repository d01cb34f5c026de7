"""Links between the tokens that two tokenizers make of the same text.

The tokens of each side are the rows of a sparse matrix whose columns are the bytes of the text.  The
product of one matrix with the other's transpose, row by row, links the tokens that overlap.  Where
tokens of both sides end at the same byte the text is cut into groups; the product of the token-by-group
matrices links all tokens that share a group.

A link whose tokens end together joins two tokens of which one ends with the bytes of the other.  So
the vocabularies alone give a list of all id pairs that can ever be linked this way, and tables over these
pairs have a size that doesn't depend on the corpus.

Defined cases: a text has no tokens if it is null or empty, or if either side's tokens don't spell a blank
and the text, as happens when a tokenizer drops or changes characters.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder
from .bpe import PATTERN
from .text import ship_package, whole_text

#: Bytes of text whose tokens are linked at once.
CHUNK = 1 << 20


class Sparse(NamedTuple):
    """A matrix of zeros and ones by rows: row i has ones in columns[starts[i]:starts[i + 1]]."""
    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, n_columns: int) -> Sparse:
        rows = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))
        return Sparse(np.searchsorted(self.columns[order := np.argsort(self.columns, kind="stable")],
                                      np.arange(n_columns + 1)), rows[order])


def row_products(a: Sparse, b: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (row, column, value) of a·b by rows: row i is the sum of b's rows that a's row i names.

    Rows and columns must both follow the text, so that equal pairs come out next to each other.
    """
    counts = (b.starts[1:] - b.starts[:-1])[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1, dtype=np.int32), np.diff(a.starts)), counts)
    first = np.cumsum(counts) - counts
    columns = b.columns[np.repeat(b.starts[:-1][a.columns] - first, counts) + np.arange(len(rows))]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])][:len(rows)])
    return rows[new], columns[new], np.diff(np.r_[new, len(rows)])


def token_bytes(ends: np.ndarray) -> Sparse:
    """Which bytes each token covers; the tokens follow each other without gaps."""
    return Sparse(np.r_[0, ends], np.arange(ends[-1] if len(ends) else 0, dtype=np.int32))


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that overlap, with the number of bytes they share."""
    of_byte = np.repeat(np.arange(len(ends_b), dtype=np.int32), np.diff(ends_b, prepend=0))
    return row_products(token_bytes(ends_a), Sparse(np.arange(len(of_byte) + 1), of_byte))


def token_groups(ends: np.ndarray, cuts: np.ndarray) -> Sparse:
    """The group of each token, for groups that end at the bytes `cuts`."""
    return Sparse(np.arange(len(ends) + 1), np.searchsorted(cuts, ends))


def shared_group_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens in the same group."""
    cuts = np.intersect1d(ends_a, ends_b)
    rows, columns, _ = row_products(token_groups(ends_a, cuts), token_groups(ends_b, cuts).transposed(len(cuts)))
    return rows, columns


def byte_level_vocabulary(tokenizer_json: bytes) -> dict[bytes, int]:
    """Tokens of a byte-level BPE tokenizer file as bytes.

    Such files write each byte as a printable character: itself if it is one in Latin-1, otherwise
    the next free character from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer_json)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each piece; U+2581 stands for a blank."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class Aligner:
    """Encodes texts with both tokenizers and links the tokens.

    Side A gets a blank and the text; side B puts the blank in front itself.  Special tokens are plain text.
    """

    def __init__(self, byte_level_json: bytes, piece_model: bytes):
        ranks = byte_level_vocabulary(byte_level_json)
        # The ids of a byte-level BPE vocabulary are the ranks of its merges.
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = piece_bytes(self.b)
        self.lengths_a = np.array([len(t) for t in self.bytes_a])
        self.lengths_b = np.array([len(t) for t in self.bytes_b])
        self.pairs = self._possible_pairs(ranks)
        # Each id as text with what follows it: inside a group or at its end.
        self.names = [f"{i}{mark}" for i in range(len(self.bytes_a)) for mark in ",|"] + \
                     [f"{i}{mark}" for i in range(len(self.bytes_b)) for mark in ",;"]

    def _possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """Every pair (as a number) of which one token ends with the other, in ascending order."""
        by_bytes: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.bytes_b):
            by_bytes.setdefault(token, []).append(i)
        width = len(self.bytes_b)
        found = {a * width + b for token, a in ranks.items() for at in range(len(token))
                 for b in by_bytes.get(token[at:], ())}
        found |= {ranks[token[at:]] * width + b for b, token in enumerate(self.bytes_b)
                  for at in range(1, len(token)) if token[at:] in ranks}
        return np.array(sorted(found), dtype=np.int64)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides; none if either side doesn't spell the text."""
        if not text:
            return [], []
        data = b" " + text.encode("utf-8", "surrogatepass")
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        spelled = (b"".join([self.bytes_a[i] for i in a]), b"".join([self.bytes_b[i] for i in b]))
        return (a, b) if spelled == (data, data) else ([], [])

    def align(self, texts: list[str]) -> list[tuple]:
        """n_a, n_b, n_groups, links (places of the id pairs that end together in `pairs`) and groups of each text.

        Groups are written `a1,a2|b1;a3|b2,b3`: the ids of both sides, group after group.
        """
        encoded = [self.encode(t) for t in texts]
        ids_a, ids_b = [np.fromiter((i for e in encoded for i in e[side]), np.int64) for side in (0, 1)]
        # The texts lie behind each other, and a text's end is an end on both sides.
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        a, b, _ = overlap_links(ends_a, ends_b)
        together = ends_a[a] == ends_b[b]
        a, b = a[together], b[together]
        links = np.searchsorted(self.pairs, ids_a[a] * len(self.bytes_b) + ids_b[b]).astype(np.int32)
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[a], last_b[b] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        coded = np.r_[2 * ids_a + last_a, 2 * (ids_b + len(self.bytes_a)) + last_b][order]
        names = [self.names[i] for i in coded.tolist()]
        rows, at_a, at_b, at_link = [], 0, 0, 0
        for own_a, own_b in encoded:
            end_a, end_b = at_a + len(own_a), at_b + len(own_b)
            end_link = at_link + int(last_a[at_a:end_a].sum())
            rows.append((len(own_a), len(own_b), end_link - at_link, links[at_link:end_link],
                         "".join(names[at_a + at_b:end_a + end_b])[:-1]))
            at_a, at_b, at_link = end_a, end_b, end_link
        return rows


@lru_cache(1)
def _aligner(byte_level_json: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_level_json, piece_model)


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """Content of both tokenizer files; the folder defaults to the environment variable TOKENIZER_DIR."""
    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return read(byte_level), read(pieces)


def align(docs: DataFrame, tokenizers: tuple[bytes, bytes], text: str = "text", digest: bool = False) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, `links` and `groups` of every document; `digest` gives the SHA-256 of the groups.

    `links` holds numbers of id pairs, which `pair_table` spells out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two vocabulary files

    def chunks(texts: list[str]) -> Iterator[list[str]]:
        chunk, size = [], 0
        for value in texts:
            chunk.append(value)
            size += len(value)
            if size > CHUNK:
                yield chunk
                chunk, size = [], 0
        yield chunk

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            at = 0
            for chunk in chunks(batch.column(1).to_pylist()):
                rows = aligner.align(chunk)
                groups = [r[4] if not digest or not r[4] else hashlib.sha256(r[4].encode()).hexdigest() for r in rows]
                starts = np.cumsum([0] + [r[2] for r in rows]).astype(np.int32)
                links = pa.ListArray.from_arrays(starts, np.concatenate([r[3] for r in rows] or [np.empty(0, np.int32)]))
                counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(chunk)), *counts, links,
                                                  pa.array(groups, pa.string())],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "links", "groups"])
                at += len(chunk)

    fields = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
    schema = T.StructType([docs.schema["doc_id"], *fields, T.StructField("links", T.ArrayType(T.IntegerType())),
                           T.StructField("groups", T.StringType())])
    return docs.select("doc_id", whole_text(text)).mapInArrow(run, schema)


def pair_table(tokenizers: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A id and B id of every pair number."""
    aligner = _aligner(*tokenizers)
    return np.divmod(aligner.pairs, len(aligner.bytes_b))


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair; every partition counts its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            own[:len(total)] += total
            total = own
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(total[pairs])], ["pair", "n"])

    return aligned.select("links").mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """Adds n_links, n_best (links whose pair is the commonest of its B id) and count_sum (sum of the pairs' counts)."""
    _, b = pair_table(tokenizers)
    counted = count_links(aligned).toPandas()  # no more rows than the vocabularies allow
    counts = np.zeros(len(b), np.int64)
    counts[counted["pair"]] = counted["n"]
    highest = np.zeros(int(b.max()) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[b]))
    others = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            column = batch.column(len(others))
            lengths = column.value_lengths().to_numpy()
            links, ends = column.flatten().to_numpy(), np.cumsum(lengths)
            sums = [np.diff(np.r_[0, np.cumsum(v[links])][np.r_[0, ends]]) for v in (best, counts)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(v.astype(np.int64)) for v in (lengths, *sums)],
                                             others + ["n_links", "n_best", "count_sum"])

    schema = T.StructType([aligned.schema[c] for c in others]
                          + [T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")])
    return aligned.select(*others, "links").mapInArrow(run, schema)


def alignment_digests(docs: DataFrame, tokenizers: tuple[bytes, bytes], text: str = "text") -> DataFrame:
    """Counts of tokens, groups and links of every document, how common its links are, and a digest of its groups."""
    folder = run_folder(docs.sparkSession, "alignment")
    align(docs, tokenizers, text, digest=True).write.parquet(folder)  # read twice
    return score_links(docs.sparkSession.read.parquet(folder), tokenizers).withColumnRenamed("groups", "groups_sha256")
