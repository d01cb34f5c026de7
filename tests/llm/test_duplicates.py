"""Duplicate operators against brute force over small tables."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from conftest import PASSAGE, ROWS
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import components, exact_dedup, line_dedup, simhash


def groups_of(n, linked):
    """Smallest reachable member for each of n items."""
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)))
def test_rice_code_round_trip(numbers):
    values = np.array(sorted(numbers), np.uint64)
    assert exact_dedup.rice_decode(exact_dedup.rice_encode(values)).tolist() == values.tolist()


def test_exact_duplicates(docs):
    got = exact_dedup.exact_duplicates(docs).collect()
    classes = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        classes[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids))
            for t, ids in classes.items()}
    assert len(got) == len(ROWS) and all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(want) and all(r.doc_id == r.keep_id for r in got if r.kept)


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = [slow_fingerprint(r[1]) for r in ROWS]
    root = groups_of(len(ROWS), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    least = {r: min((ROWS[i][0] for i in range(len(ROWS)) if root[i] == r and ROWS[i][0] is not None), default=None)
             for r in set(root)}
    want = sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(ROWS, prints, root))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in
                  simhash.near_duplicates(docs).collect()) == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_links_of_many_fingerprints(spark):
    """Chains and a dense group among random fingerprints: the same groups as by comparing all pairs."""
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 150, dtype=np.uint64).tolist()
    for start in values[:5]:
        for _ in range(12):
            start ^= 1 << int(rng.integers(64)) | 1 << int(rng.integers(64))
            values.append(start)
    values += [values[9] ^ 1 << b for b in range(40)]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "_fp bigint"))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    root = groups_of(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 3)
    classes = defaultdict(set)
    for value, r in zip(signed, root):
        classes[r].add(found.get(value, value))
    assert all(len(c) == 1 for c in classes.values()) and len({*map(tuple, classes.values())}) == len(classes)
    assert links.count() < 3 * len(values)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "u bigint, v bigint")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_repeated_runs_go_and_the_first_copy_stays(docs):
    out = line_dedup.drop_repeated_lines(docs)
    rows = {(r.doc_id, r.n_removed): r.text for r in out.collect()}
    assert out.columns == [*docs.columns, "n_removed"] and out.count() == len(ROWS)
    assert rows[8, 0].count(PASSAGE) == 1 and rows[9, 2] == "other"
    assert rows[7, 299].startswith("w") and rows[6, 0] == ROWS[7][1]
    assert {r[1] for r in ROWS if r[0] in (1, 2, 3, 4, 5, 10, 11)} <= set(rows.values())


def test_every_window_seen_before_goes(spark):
    """Random lines from a small stock, against a search for all earlier runs of enough words."""
    rng = np.random.default_rng(3)
    texts = ["\n".join(" ".join(["x" * int(k)] * (1 + int(k) % 4)) for k in rng.integers(1, 9, 30)) for _ in range(12)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    gone = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(df, min_words=6).collect()}
    seen, windows, runs = set(), {}, {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        windows[i], runs[i], own = set(), set(), []
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= 6:
                    run = tuple(lines[a:b])
                    if run in seen or run in own:
                        runs[i] |= set(range(a, b))
                        if len(" ".join(lines[a:b - 1]).split()) < 6:
                            windows[i] |= set(range(a, b))
            own += [tuple(lines[a:b]) for b in range(a + 1, len(lines) + 1)]
        seen |= set(own)
    assert all(len(windows[i]) <= gone[i] <= len(runs[i]) for i in gone) and sum(gone.values()) > 50


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_a_text_of_one_repeated_line_takes_no_more_time_than_others(spark):
    # A made-up text; comparing each line with the first one would take hours.
    text = "\n".join(["the same eight words in every single line"] * 100_000)
    df = spark.createDataFrame([(1, text), (2, text + "\nend")], "doc_id bigint, text string")
    gone = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(df).collect()}
    assert gone == {1: 99_999, 2: 100_000}
