"""Benchmark passages in documents, against a search that compares every window with every place."""

import re

from demandcast.llm import contamination

#: Made-up items: one long, one that repeats part of it, one short, one without words, one without text, one without id.
LONG = "Who wrote, in 1871, the first book on the growth of river deltas and their slow decay?"
ITEMS = [(1, LONG), (2, "the first book on the growth of river deltas and their rise"), (3, "été à Zürich"), (4, "?!"),
         (5, None), (None, "no id but quite enough words to fill a window of ten words")]
TEXTS = [
    f"Intro. {LONG} Outro", LONG.upper(), LONG.replace(",", " -- ").replace(" ", "\n"), "été à zürich, ÉTÉ à Zürich; Été à Zürich",
    "the first book on the growth of river lakes", None, "", " \n", f"é{LONG}", f"{LONG} {LONG}", "été à zürich " * 3000,
    "no id but quite enough words to fill a window of ten words",
]


def split(text):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [(m.group(), *m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]


def expected(text, window=10):
    words = [w[0] for w in split(text)]
    hit, ids = set(), set()
    for item_id, item in ITEMS:
        own = [w[0] for w in split(item)]
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for place in range(len(words) - size + 1):
                if words[place:place + size] == own[at:at + size]:
                    hit.update(range(place, place + size))
                    ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(ids)


def check(spark, docs, rows):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = {r["doc_id"]: r for r in contamination.find_items(docs, items).collect()}
    assert len(found) == len(rows)
    for number, text in rows:
        r = found[number]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == expected(text)
        words = split(text)
        for span in r["spans"]:
            assert (span["begin"], span["end"]) == (words[span["first_word"]][1], words[span["end_word"] - 1][2])
    return found


def test_equals_brute_force_and_keeps_other_columns(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id int, text string, utf8 string, n_hit int")
    found = check(spark, docs, rows)
    assert found[0]["utf8"] == "x" and found[0]["text"] == TEXTS[0]


def test_several_automata_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(contamination, "WORDS", 10)
    rows = list(enumerate(TEXTS))
    check(spark, spark.createDataFrame(rows, "doc_id int, text string"), rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert contamination.find_items(docs, items).first()["n_hit"] == 0
    assert contamination.find_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
