"""Token links against plain loops over the tokens' byte ranges."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm import token_alignment as ta

TEXTS = ["Hello world, hello token world!", "naïve 日本語 text 🙂 with emoji", "a  b\n\n\tc   ", None, "", "<|endoftext|> <s> </s>",
         "underline ▁ is changed", "x" * 500, "Hello world, hello token world!", " starts with a blank", "nul \0 inside"]


@pytest.fixture(scope="module")
def aligner():
    return ta.Aligner(*ta.read_tokenizers())


def brute(aligner, text):
    """Tokens of both sides with their byte ranges, and the links and groups that follow from them."""
    a, b = aligner.encode(text or "")
    def ranges(ids, spelled):
        ends = np.cumsum([len(spelled[i]) for i in ids], dtype=int).tolist()
        return list(zip(ids, [0] + ends[:-1], ends))
    ra, rb = ranges(a, aligner.bytes_a), ranges(b, aligner.bytes_b)
    links = [(x[0], y[0]) for x in ra for y in rb if x[2] == y[2]]
    cuts = sorted({x[2] for x in ra} & {y[2] for y in rb})
    groups = [(",".join(str(i) for i, _, e in ra if lo < e <= hi), ",".join(str(i) for i, _, e in rb if lo < e <= hi))
              for lo, hi in zip([0] + cuts, cuts)]
    return ra, rb, links, groups


def test_side_a_encodes_as_the_tokenizer_file_says(aligner, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_bytes(ta.read_tokenizers()[0])
    plain = Tokenizer.from_file(str(path))
    plain.encode_special_tokens = True
    for text in filter(None, TEXTS):
        ids, _ = aligner.encode(text)
        assert ids in ([], plain.encode(" " + text, add_special_tokens=False).ids)
    assert aligner.encode(TEXTS[1])[0] and aligner.encode(TEXTS[5])[0]


def test_products_equal_loops(aligner):
    for text in TEXTS:
        ra, rb, links, groups = brute(aligner, text)
        ends_a, ends_b = np.array([x[2] for x in ra], int), np.array([y[2] for y in rb], int)
        a, b, shared = ta.overlap_links(ends_a, ends_b)
        assert list(zip(a.tolist(), b.tolist(), shared.tolist())) == [
            (i, j, min(x[2], y[2]) - max(x[1], y[1])) for i, x in enumerate(ra) for j, y in enumerate(rb)
            if min(x[2], y[2]) > max(x[1], y[1])]
        together = set(zip(*[v.tolist() for v in ta.shared_group_links(ends_a, ends_b)]))
        cuts = np.intersect1d(ends_a, ends_b)
        assert together == {(i, j) for i, x in enumerate(ra) for j, y in enumerate(rb)
                            if np.searchsorted(cuts, x[2]) == np.searchsorted(cuts, y[2])}


def test_documents_equal_loops(spark, aligner):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    found = {r["doc_id"]: r for r in ta.alignment_digests(docs, ta.read_tokenizers()).collect()}
    parts = [brute(aligner, t) for t in TEXTS]
    count = Counter(link for p in parts for link in p[2])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, (ra, rb, links, groups) in enumerate(parts):
        r = found[i]
        written = ";".join("|".join(g) for g in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(ra), len(rb), len(groups), len(links))
        assert r["count_sum"] == sum(count[x] for x in links)
        assert r["n_best"] == sum(count[x] == highest[x[1]] for x in links)
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if ra else "")
    assert found[3]["n_a"] == found[4]["n_a"] == found[6]["n_a"] == 0 < found[0]["n_links"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.alignment_digests(docs, ta.read_tokenizers()).count() == 0
