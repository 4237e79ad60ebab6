"""Extract a page's main text with a tree-structured graphical model over its elements.

Each element is main text or not. What it shows (tag, words of class and id, share
of link text, length of its text) speaks for one or the other, and so does the
label of its parent. Sum-product messages passed up and then down the tree give
every element's marginal probability; blocks of the elements above one half make
the text. The potentials are counted on labelled pages.

Null or empty html gives an empty text, and so does a page without main text.
Broken markup is read as browsers do in the cases that matter here: unclosed and
stray tags are tolerated, a cut page ends where it ends.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.labelled_pages import PAGES

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^<>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>?|<[!?][^>]*>?",
                    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Labels of training pages; other pages are not searched for them.
LABEL = re.compile(r"(?<![\w-])y=([01])")
#: What texts around the main text say. In a long text such words mean little.
CUES = re.compile(r"(?P<rights>©|copyright|all rights reserved)|(?P<cookies>\bcookies?\b|\bconsent\b)|(?P<terms>privacy policy|"
                  r"terms of (?:use|service))|(?P<join>\bsubscribe\b|newsletter|\bsign (?:up|in)\b)|(?P<ad>advertisement|sponsored)",
                  re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Main text starts below these; elsewhere a child mostly shares its parent's label.
TOP = frozenset({"page", "html", "body"})
#: A start tag ends an open element of the second set.
ENDS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}} | dict.fromkeys(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
    "section table ul".split(), {"p"})


class Element:
    """A block-level element: its features, place in the tree and running text length."""

    __slots__ = ("chars", "cues", "features", "label", "linked", "parent", "tag")

    def __init__(self, tag: str, parent: int, attributes: str = ""):
        self.tag, self.parent, self.label = tag, parent, None
        self.chars = self.linked = 0
        self.cues: set[str] = set()
        self.features = ["tag " + tag]
        for values in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            self.features += ["word " + w for w in re.findall(r"[a-z]+", max(values).lower())]


def read_page(page: str, labelled: bool = False) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements in page order, parents first, and the text blocks, each with its element."""
    elements, blocks = [Element("page", -1)], []
    open_, links, pieces, at = [0], 0, [], 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((open_[-1], text))
        pieces.clear()

    for found in MARKUP.finditer(page):
        if found.start() > at:
            text = page[at:found.start()]
            pieces.append(text)
            elements[open_[-1]].chars += len(text)
            elements[open_[-1]].linked += len(text) * (links > 0)
            elements[open_[-1]].cues.update(cue.lastgroup for cue in CUES.finditer(text))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        close_block()
        if found[2]:
            for depth in range(len(open_) - 1, 0, -1):
                if elements[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
            continue
        if tag in ENDS and len(open_) > 1 and elements[open_[-1]].tag in ENDS[tag]:
            open_.pop()
        if tag not in EMPTY:
            elements.append(Element(tag, open_[-1], found[4]))
            if labelled and (label := LABEL.search(found[4])):
                elements[-1].label = int(label[1])
            open_.append(len(elements) - 1)
    pieces.append(page[at:])
    close_block()
    for e in elements:
        if e.chars:
            e.features += [f"length {min(e.chars // 40, 2)}", f"links {round(2 * e.linked / e.chars)}"]
            e.features += [f"says {cue} {min(e.chars // 150, 1)}" for cue in e.cues]
    return elements, blocks


class TreeModel:
    """Log potentials: of each feature and of each pair of parent and child labels, by the parent's place."""

    def __init__(self, pages: list[str], smoothing: float = 0.3):
        seen: dict[str, list[float]] = defaultdict(lambda: [smoothing, smoothing])
        labels: Counter[int] = Counter()
        pairs = {top: [[smoothing, smoothing], [smoothing, smoothing]] for top in (False, True)}
        for page in pages:
            elements, _ = read_page(page, labelled=True)
            for e in elements:
                if e.label is None:
                    e.label = elements[e.parent].label if e.parent >= 0 else 0
                labels[e.label] += 1
                for feature in e.features:
                    seen[feature][e.label] += 1
                if e.parent >= 0:
                    pairs[elements[e.parent].tag in TOP][elements[e.parent].label][e.label] += 1
        self.features = {f: [math.log(n / (labels[y] + 2 * smoothing)) for y, n in enumerate(counts)]
                         for f, counts in seen.items()}
        self.pairs = {top: [[math.log(n / sum(row)) for n in row] for row in table] for top, table in pairs.items()}

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being main text."""
        none = (0.0, 0.0)
        up = [[sum(self.features.get(f, none)[y] for f in e.features) for y in (0, 1)] for e in elements]
        sent: list[list[float]] = [[0.0, 0.0] for _ in elements]
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            pairs = self.pairs[elements[elements[i].parent].tag in TOP]
            for y in (0, 1):
                sent[i][y] = _log_sum(pairs[y][0] + up[i][0], pairs[y][1] + up[i][1])
                up[elements[i].parent][y] += sent[i][y]
        belief = up
        belief[0] = [up[0][0], up[0][1] - 3.0]  # the page as a whole is rarely all main text
        for i in range(1, len(elements)):
            pairs = self.pairs[elements[elements[i].parent].tag in TOP]
            above = [belief[elements[i].parent][y] - sent[i][y] for y in (0, 1)]
            belief[i] = [up[i][y] + _log_sum(above[0] + pairs[0][y], above[1] + pairs[1][y]) for y in (0, 1)]
        return [1 / (1 + math.exp(min(b[0] - b[1], 700))) for b in belief]


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


@lru_cache(maxsize=1)
def trained_model() -> TreeModel:
    return TreeModel(PAGES)


def main_text(page: str, model: TreeModel) -> str:
    elements, blocks = read_page(page)
    share = model.marginals(elements)
    return "\n".join(text for element, text in blocks if share[element] > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its length n_chars."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained_model()
        for batch in text_chunks(batches, "html"):
            texts = [main_text(t, model) for t in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], schema=schema)

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(rows, "page_id bigint, url string, text string, n_chars bigint"))


def main_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
