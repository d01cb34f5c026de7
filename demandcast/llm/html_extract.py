"""Main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into blocks at block-level tags.  The tree sees each block's number of words and
link density, those of the blocks before and after it, and where it stands: in an article, in a
part that pages reserve for menus, notices, adverts or comments (known by tag, class, id or
role), or in a heading.  It is trained on the blocks of the labelled pages below.  A lone
link between paragraphs is thus main text, and one among other links is not.
Scripts, styles, forms and other parts without running text never become blocks.

Defined cases: null and empty pages, and pages without main text, give an empty text.
Unclosed tags end where their parent ends, a paragraph ends where the next block begins, and the
head of a page at the first tag or text that can't stand in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import ship_package

BLOCK_TAGS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset("""audio button canvas datalist form head iframe math noscript object option script select style
    svg template textarea title video""".split())
#: What the head of a page can hold; anything else ends it, with or without </head>.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
EDGE_TAGS = frozenset("nav footer aside menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that mark parts around the main text.
EDGE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|dialog|disqus|footer
    |masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*
    |subscribe|toolbar|widget)(?:$|[\s_-])""", re.VERBOSE | re.IGNORECASE)

#: Parts of invented pages for training; blocks in an element with the attribute `main` are main text.  Every start
#: is put before every article, and every end behind it.
STARTS = (
    "",
    "<header><a href=/>Home</a> <a href=/n>News</a></header><nav><ul><li><a href=/a>Sport</a><li><a href=/b>Culture</a></ul></nav>",
    "<div id=menu><a href=/1>One</a> <a href=/2>Two</a></div><div class=ad>Buy two lamps and get one more for free today.</div>",
    """<div class="cookie notice">We use cookies to make this site better for you and for all of our partners.</div>""",
    "<ul><li><a href=/x>Start</a><li><a href=/y>Older stories</a><li><a href=/z>Newer stories of this week</a></ul>",
)
ARTICLES = (
    """<article main><h1>Rain in the valley</h1><p>It rained for nine days in the valley, and the river rose above the old
    bridge before the night was over.</p><p>Nobody was hurt.</p><p>See the <a href=/m>map of the river</a> for all the places
    where the road is closed this week.</p></article>""",
    """<div main><h2>How to bake bread</h2><p>Mix the flour with water and salt, knead it for ten minutes, and leave the dough
    in a warm place until it has doubled.</p><p><a href=/v>Watch how to knead it</a></p><p>Then bake it.</p><p>The crust should
    sound hollow when you knock on it, which takes about forty minutes in a hot oven.</p></div>""",
    "<main main><p>Yes.</p></main>",
    "<div main><p>The shop is closed on Friday.</p></div>",
    """<div main><p>The council met on Monday to speak about the new school, and most of the members were in favour of the plan
    for it.</p></div>""",
    """<article main><h1>Short note</h1><p>We sell this today:</p><ul><li>Bread</li><li>Milk</li></ul></article>""",
    """<article main><p>Old.</p><p>The castle was built on the rock above the lake by a duke whose name nobody knows any more,
    and it burned down twice.</p><div class=promo main=no>Book your tour of the castle with our partner and save ten percent on
    it.</div><p>Today it is a museum with a café.</p></article>""",
)
ENDS = (
    "",
    "<footer>Copyright of the valley paper. All rights are reserved by its owners.</footer>",
    """<div class=comments><p>I tried this last week with my children and it came out very well, so thank you for it.</p>
    <p>Great!</p></div><div class=footer>Contact us at the address of the bakery in the main street of the town.</div>""",
    "<section class=related><h3>More stories</h3><a href=/1>The harbour at night</a></section>",
    """<aside><p>Read more about the town and its people in our special weekend edition now.</p></aside><footer>Made by us.
    </footer>""",
    "<p><a href=/t>Terms of use</a></p><p><a href=/p>Privacy</a></p><p><a href=/c>Contact</a> <a href=/j>Jobs</a></p>",
)


def _line(words: int) -> str:
    return " ".join(["word"] * words)


#: The length of a text doesn't tell menus from lone links, so both come in all lengths, next to texts of all lengths.
LENGTHS = (1, 4, 10, 30)
LINKS = ("", *["<ul>" + f"<li><a href=/x>{_line(n)}</a>" * 4 + "</ul>" for n in LENGTHS])
LINKED = tuple(f"<div main><p>{_line(a)}</p><p><a href=/x>{_line(b)}</a></p><p>{_line(c)}</p></div>"
               for a, b, c in product(LENGTHS, repeat=3))
TRAINING_PAGES = tuple(f"<body>{''.join(parts)}</body>" for parts in (*product(STARTS, ARTICLES, ENDS),
                                                                     *product(LINKS, LINKED, LINKS)))


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, in an edge part, in an article, heading, labelled main)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple] = []  # tag, silent, edge, article, heading, link, main
        self.blocks: list[tuple] = []
        self.parts: list[str] = []
        self.linked = 0

    def state(self) -> tuple:
        return self.open[-1] if self.open else ("", False, False, False, False, False, False)

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, _, edge, article, heading, _, main = self.state()
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), edge, article, heading, main))
        self.parts, self.linked = [], 0

    def close_tag(self, tag: str, within: frozenset) -> None:
        """Closes the innermost open `tag`, unless an element in `within` stands in between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (tag not in HEAD_TAGS and self.state()[0] == "head"):
            self.close_tag("head", frozenset())
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_tag("p", BLOCK_TAGS)
            if tag == "li":
                self.close_tag("li", frozenset(("ul", "ol")))
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            names = dict(attrs)
            _, silent, edge, article, heading, link, main = self.state()
            marked = any(EDGE_NAMES.search(names.get(k) or "") for k in ("class", "id", "role")) and tag not in ("body", "html")
            self.open.append((
                tag, silent or tag in SILENT_TAGS, edge or tag in EDGE_TAGS or marked or (tag == "header" and not article),
                article or tag in ("article", "main"), heading or tag in HEADINGS, link or tag == "a",
                names["main"] != "no" if "main" in names else main))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self.close_tag(tag, frozenset())

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_tag(tag, frozenset())

    def handle_data(self, data):
        if self.state()[0] == "head" and not data.isspace():
            self.close_tag("head", frozenset())
        state = self.state()
        if not state[1]:
            self.parts.append(data)
            if state[5]:
                self.linked += len(data.split())


def blocks_of(page: str) -> list[tuple]:
    parser = _Blocks()
    parser.feed(page)
    parser.close()
    parser.end_block()
    return parser.blocks


def features_of(blocks: list[tuple]) -> np.ndarray:
    """A row per block: words and link density of it and its neighbours, and its place."""
    words = np.array([b[1] for b in blocks], float)
    own = np.column_stack((words, np.array([b[2] for b in blocks]) / words))
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack((own, around[:-2], around[2:], [b[3:6] for b in blocks]))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or the answer."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            best = min(best, (impurity, feature, limit))
    if best[0] == np.inf:
        return bool(y.mean() >= 0.5)
    _, feature, limit = best
    low = x[:, feature] <= limit
    return feature, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def train(pages: tuple = TRAINING_PAGES) -> tuple | bool:
    """Grows the tree on labelled pages."""
    labelled = [blocks_of(page) for page in pages]
    return grow_tree(np.concatenate([features_of(b) for b in labelled]),
                     np.array([block[6] for b in labelled for block in b]))


def main_text(page: str, tree: tuple | bool) -> str:
    blocks = blocks_of(page)
    kept = []
    for block, row in zip(blocks, features_of(blocks).tolist() if blocks else []):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract(pages: DataFrame, html: str = "html", tree: tuple | bool | None = None) -> DataFrame:
    """Replaces the html by `text` and `n_chars`; every other column stays."""
    ship_package(pages.sparkSession)
    tree = train() if tree is None else tree
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                others + ["text", "n_chars"])

    fields = [pages.schema[c] for c in others] + [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return (pages.select(*others, F.coalesce(F.col(html).cast("string"), F.lit("")).alias("_html"))
            .mapInArrow(run, T.StructType(fields)))
