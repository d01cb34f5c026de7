"""Rules, models, page text, mixing and encoding on small tables."""

import base64
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from conftest import ROWS
from pyspark.sql import functions as F

from demandcast.llm import bpe, html_extract, lm_score, quality_model, quality_rules, source_mix, url_filter


def test_measures(docs):
    for r in quality_rules.measure(docs).collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize("n,k,p", [(10, 0, 0.1), (50, 7, 0.2), (4000, 20, 0.01)])
def test_binomial_tail(spark, n, k, p):
    want = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p)).first()[0]
    assert got == pytest.approx(want, rel=1e-9)


def test_cutoffs_reject_few_good_documents(spark):
    # Made-up shares: good documents have up to 12 % symbols, bad ones 30 %; German has too few labels.
    rows = [(i, "en" if i < 3000 else "de", False, 0.3 if i % 10 == 0 else i % 7 * 0.02, 0.0, 0.0) for i in range(3040)]
    measured = spark.createDataFrame(rows, "doc_id bigint, lang string, base_failed boolean, symbol_share double, "
                                           "dup_line_share double, repeat_share double")
    labels = measured.select("doc_id", (F.col("symbol_share") < 0.3).cast("int").alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(measured, labels)
    assert {r.stratum: r.max_symbol_share for r in cutoffs.collect()} == {"en": 0.15}
    kept = quality_rules.apply_cutoffs(measured, cutoffs).where("kept").count()
    assert kept == 2700 + 40
    assert quality_rules.apply_cutoffs(measured, quality_rules.learn_cutoffs(measured, labels.limit(0))).where("kept").count() == 3040


def test_cutoffs_from_few_labels(spark):
    # Made-up shares: 160 good documents are enough, and good ones with repeated lines don't loosen the limit on symbols.
    rows = [(i, "de", False, 0.08 if i >= 160 else 0.0, 0.9 if 0 < i < 20 else 0.0, 0.0) for i in range(200)]
    measured = spark.createDataFrame(rows, "doc_id bigint, lang string, base_failed boolean, symbol_share double, "
                                           "dup_line_share double, repeat_share double")
    labels = measured.select("doc_id", (F.col("doc_id") < 160).cast("int").alias("quality"))
    kept = quality_rules.apply_cutoffs(measured, quality_rules.learn_cutoffs(measured, labels)).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(160))


def test_url_rules_and_model(spark):
    rows = ["http://www.Example.com/en/1", "http://a.example.com/en/1", "http://example.com", "https://x.net/es/", "x",
            None, "http://net/fr/2?a=/en/", "http://online-poker-casino.example.org/en/9", "http://village-news.example.org/en/9"]
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.url: r for r in url_filter.judge(spark.createDataFrame([(u,) for u in rows], "url string"), model).collect()}
    assert [got[u].rule for u in rows[:7]] == ["www.example.com/en/", "example.com/en/", None, "net/es/", None, None, "net/fr/"]
    assert [got[u].verdict for u in (rows[0], rows[1], rows[3], *rows[-2:])] == ["allow", "block", "block", "block", "allow"]
    assert (got[None].host, got["x"].path) == ("", "")


def test_url_model_on_names_it_has_not_seen(spark):
    # Invented site names; none of them is in the labelled table.
    bad = ["royal-casino", "casinoking", "pokernight", "pornvideos", "adult-dating", "cheap-viagra-24", "slots-galore",
           "payday-cash", "sexcams", "betting-expert"]
    good = ["smith-joinery", "rivertown-parish", "old-castle-walks", "maths-lessons", "recipes-from-home", "bird-watching",
            "thther", "ondrela", "farmers-market", "alpine-huts", "village-choir", "bookbinding"]
    assert not any(f"{n}." in r.url for r in url_filter.labelled_urls(spark).collect() for n in bad + good)
    urls = spark.createDataFrame([(f"https://{n}.example.org/en/{i}", n) for i, n in enumerate(bad + good)], "url string, name string")
    judged = url_filter.judge(urls, url_filter.train(url_filter.labelled_urls(spark))).collect()
    blocked = {r.name for r in judged if r.verdict == "block"}
    assert not blocked & set(good) and len(blocked) >= 0.5 * len(bad), sorted((r.block_probability, r.name) for r in judged)


def test_page_text(spark):
    # Invented page with parts around the article and unclosed tags.
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='ad'>Buy this now, it is very cheap today.</div><article><h1>Fish &amp; chips</h1><p>One\n two<br>three"
            "<p>Yes.<form><input>Send</form></article><div class=comments><p>I liked this story about fish a lot.</div>"
            "<footer>Copyright by the cook of the house.</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id bigint, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in html_extract.extract(df).collect()} == {
        1: ("Fish & chips\nOne two three\nYes.", 31), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("start", ["<body>", "", "<body><div>", "<div>", "<span></span>", "<noscript><p>Off</noscript><body>"])
def test_page_without_end_of_head(start):
    # Invented page; HTML allows to leave out </head> and <body>.
    page = (f"<!doctype html><html><head><meta charset=utf-8><title>Title</title><style>p {{}}</style>\n{start}<article>"
            "<h1>Fish</h1><p>The boats came back to the harbour before the storm, and all of them were full.</p><p>It rained.</article>"
            "<footer>Copyright by the harbour office. All rights reserved.</footer>")
    assert html_extract.main_text(page, html_extract.train()) == (
        "Fish\nThe boats came back to the harbour before the storm, and all of them were full.\nIt rained.")


def katz_by_hand(texts):
    """A function that scores a text, from plain dictionaries."""
    words, pairs, before = Counter(), Counter(), Counter()
    for t in texts:
        last = b"\n"
        for w in lm_score.tokens(t):
            words[w] += 1
            pairs[last, w] += 1
            before[last] += 1
            last = w
    factor = [lm_score.discounts(Counter(c.values())) for c in (words, pairs)]

    def held(n, f):
        return n * (f[n] if n <= 5 else 1)

    size = words.total()
    share = {w: held(n, factor[0]) / size for w, n in words.items()}
    unseen, after = 1 - sum(share.values()), defaultdict(dict)
    for (h, w), n in pairs.items():
        after[h][w] = held(n, factor[1])

    total, rest = {}, {}
    for h, seen in after.items():
        kept = sum(seen.values())
        total[h] = before[h] if before[h] - kept > 1e-9 else before[h] + 1
        rest[h] = (1 - kept / total[h]) / (1 - sum(share[x] for x in seen))

    def chance(h, w):
        return after[h][w] / total[h] if h in after and w in after[h] else rest.get(h, 1) * share.get(w, unseen)

    for h in list(after)[:20]:
        assert sum(chance(h, w) for w in [*words, None]) == pytest.approx(1)
    return lambda t: sum(math.log10(chance(h, w)) for h, w in zip([b"\n", *lm_score.tokens(t)], lm_score.tokens(t)))


@pytest.mark.parametrize("most_numbered", [0, 6, 65_534])
def test_language_model(spark, tmp_path, most_numbered):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"W{int(k)}" for k in rng.zipf(1.6, 40) % 60) for _ in range(60)] + [None, "", "new words only"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r for r in lm_score.score_documents(df, str(tmp_path / "model"), most_numbered).collect()}
    learned = [texts[i] or "" for i in got if not got[i].held_out]
    score, counts = katz_by_hand(learned), Counter(w for t in learned for w in lm_score.tokens(t))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = lm_score.tokens(text or "")
        assert got[i].score == pytest.approx(score(text or "")) and got[i].n_tokens == len(words)
        assert (got[i].n_known, got[i].train_tokens) == (sum(w in counts for w in words), counts.total())
        assert got[i].base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words))


def test_language_model_of_more_words_than_are_numbered(spark, tmp_path):
    # Made-up texts with 90,000 words, most of them seen twice or more, and a history that a third of all pairs begin with.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"the w{int(k)} w{int(k) // 7}" for k in rng.integers(0, 90_000, 2000)) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: r for r in lm_score.score_documents(df, str(tmp_path / "model")).collect()}
    score = katz_by_hand([texts[i] for i in got if not got[i].held_out])
    assert all(got[i].score == pytest.approx(score(text)) for i, text in enumerate(texts))


def test_schedule_stays_within_one_block():
    for weights in ({"a": 1, "b": 1}, {"a": 0.7, "b": 0.2, "c": 0.1}, {i: 1.3**i for i in range(30)}):
        slots = source_mix.whole_slots(weights, 512)
        assert sum(slots.values()) == 512
        done = Counter()
        for t, source in enumerate(source_mix.schedule(slots), 1):
            done[source] += 1
            assert all(abs(done[s] - n * t / 512) < 1 for s, n in slots.items())


def test_mixture_keeps_every_row(docs, no_docs):
    assert source_mix.mix(docs).count() == len(ROWS)
    mixed = source_mix.mixed_documents(docs, {"a": 3, None: 1})
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect()))
    assert source_mix.mix(no_docs).count() == 0


def test_encoding_like_tiktoken(docs):
    ranks = bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    theirs = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    codec = bpe.BytePairCodec(ranks)
    for text in [r[1] or "" for r in ROWS]:
        assert codec.encode(text) == theirs.encode_ordinary(text) and codec.decode(codec.encode(text)) == text.encode()
    assert bpe.encode(docs, ranks).agg(F.sum("n_tokens")).first()[0] == sum(
        len(theirs.encode_ordinary(r[1] or "")) for r in ROWS)
    data, last = b" incomprehensib", codec.extend(b" incomprehensib")
    assert codec.extend(data + b"ilities", last) == codec.extend(data + b"ilities")
    assert codec.edit(data, last, 6, b"plete") == (b" incomplete", codec.extend(b" incomplete"))


def test_quality_model(spark, no_docs):
    rng = np.random.default_rng(2)
    good = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(80)) + "." for _ in range(150)]
    bad = ["!! ".join("".join(rng.choice(list("ABCDEFGH"), 8)) for _ in range(80)) + " ### ***" for _ in range(40)]
    df = spark.createDataFrame(list(enumerate([*good, *bad, None, " "])), "doc_id bigint, text string")
    kept = {r.doc_id for r in quality_model.classify(df).where("kept").collect()}
    assert len(kept & set(range(150))) > 145 and len(kept - set(range(150))) < 3
    assert quality_model.classify(no_docs).count() == 0


def test_estimated_rates_of_labellers():
    # Made-up votes: three labellers catch 80, 60 and 40 % of the bad documents, and abstain on a tenth of all.
    rng = np.random.default_rng(4)
    bad = rng.random(20_000) < 0.2
    votes = [np.where(rng.random(20_000) < 0.1, "0", np.where(rng.random(20_000) < np.where(bad, hit, 0.003), "-", "+"))
             for hit in (0.8, 0.6, 0.4)]
    prior, rates = quality_model.estimate(Counter(map("".join, zip(*votes))))
    assert prior == pytest.approx(0.8, abs=0.03)
    assert [hit for _, hit in rates] == pytest.approx([0.8, 0.6, 0.4], abs=0.06)
    assert quality_model.posterior("-++", prior, rates) < 0.5 < quality_model.posterior("0+0", prior, rates)


def test_page_text_is_the_whole_article_wherever_it_stands():
    # Invented pages: every article with and without a menu, a notice and a footer around it.
    tree = html_extract.train()
    assert {"3", "5"} & set(re.findall(r"\((\d), ", repr(tree)))  # link densities of the neighbours
    articles = [["Only one line"], ["Title", "A first paragraph with a few more words in it than the title.", "Ends short"],
                ["Before the link", "A link alone", "After the link there is more text, and it goes on for a while.", "x"]]
    menu = "<nav><a href=/>Home</a> <a href=/b>Blog</a></nav>", "<ul><li><a href=/>Home page</a><li><a href=/b>Our blog</a></ul>", ""
    notice = "", "<div class=cookie-notice>This site stores small files on your computer when you read it.</div>"
    footer = "", "<footer>All rights reserved</footer>", "<p><a href=/i>Imprint</a></p><p><a href=/p>Privacy</a></p>"
    for article, *around in itertools.product(articles, menu, notice, footer):
        body = "".join(f"<p><a href=/l>{line}</a></p>" if line == "A link alone" else f"<p>{line}</p>" for line in article)
        page = f"<html><body>{around[0]}{around[1]}<div>{body}</div>{around[2]}"
        assert html_extract.main_text(page, tree) == "\n".join(article), page


@pytest.mark.parametrize("sources, named", [(5000, 1000), (21, 1000)])
def test_sources_stay_near_their_share_for_ten_frames(spark, monkeypatch, sources, named):
    # Made-up documents of one character, each a block of its own; all sources weigh the same.
    monkeypatch.setattr(source_mix, "NAMED", named)
    blocks = 10 * 512 * 8 // sources
    docs = spark.range(sources * blocks).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                                (F.col("id") % sources).alias("source"))
    frame = 4096 if sources > 512 else 512
    placed = source_mix.mix(docs, frame=frame, block_chars=1).orderBy("slot", "offset").toPandas()
    assert len(placed) == sources * blocks
    share = (placed["slot"] + 0.5) / sources
    assert (placed["block"] + 0.5 - share).abs().max() < 1.5
    assert placed.groupby("source")["slot"].is_monotonic_increasing.all()
