"""Quality rules on repetition, read from a suffix array over each text's words.

Sorting the suffixes of a text brings repeated passages together; the common
prefix of two neighbours is a repeat. The maximal repeats' spans are united, and
a text goes when they cover too much of it or one of them is too long.

Null text has no words and is rejected as too short. Tables without rows stay so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.chunks import text_chunks, texts_of
from basketlens.llm.documents import read_documents, unused_name

MIN_WORDS = 50
#: Largest share of words, in percent, inside three-word windows that occur twice or more.
MAX_SHORT_REPEATS = 50
#: Repeats of this many words or more count as repeated passages.
PASSAGE_WORDS = 10
MAX_PASSAGE_SHARE = 0.3
MAX_PASSAGE_WORDS = 400

SYMBOLS = [c.encode() for c in "#*$%&|<>"]
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passage_words", "longest_repeat")


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the words from there on that also stand elsewhere in the same text.

    ``words`` holds word numbers of several texts in a row, ``text`` the ascending
    number of the text that each belongs to. The suffix array is built by prefix
    doubling, all texts at once; the ranks of each round give the common prefixes.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    fresh = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    levels, step = [rank], 1
    text_end = np.searchsorted(text, text, side="right")
    while True:
        sizes = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(sizes[rank] > 1)  # suffixes that are still tied
        if not len(open_):
            break
        later = open_ + step
        inside = later < text_end[open_]
        follow = np.where(inside, rank[np.minimum(later, n - 1)] + 1, 0)
        by = np.lexsort((follow, rank[open_]))
        group, follow = rank[open_][by], follow[by]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = new_group | np.r_[True, follow[1:] != follow[:-1]]
        at = np.arange(len(by))
        rank = rank.copy()
        rank[open_[by]] = group + np.maximum.accumulate(np.where(new, at, 0)) \
            - np.maximum.accumulate(np.where(new_group, at, 0))
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    tied = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[tied], suffixes[tied + 1]
    common = np.zeros(len(tied), np.int64)
    left, right = a.copy(), b.copy()
    for level in range(len(levels) - 1, -1, -1):
        fits = (left < text_end[a]) & (right < text_end[b])
        same = fits & (levels[level][np.minimum(left, n - 1)] == levels[level][np.minimum(right, n - 1)])
        jump = np.where(same, 1 << level, 0)
        common, left, right = common + jump, left + jump, right + jump
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(longest: np.ndarray, least: int, ends: np.ndarray) -> np.ndarray:
    """Words per text inside the united spans of repeats of ``least`` words or more."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    total = np.r_[0, np.cumsum(np.cumsum(edges[:-1]) > 0)]
    return np.diff(total[np.r_[0, ends]])


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """The rules' figures of each text, by the names in ``COLUMNS``."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    words = [r.split() for r in raw]
    counts = np.array([len(w) for w in words], np.int64)
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64, counts.sum())
    longest = longest_repeats(flat, np.repeat(np.arange(len(texts)), counts))
    ends = np.cumsum(counts)
    peak = np.zeros(len(texts), np.int64)
    np.maximum.at(peak, np.repeat(np.arange(len(texts)), counts), longest)
    lines = [[line for line in r.split(b"\n") if line.strip()] for r in raw]
    return {
        "n_words": counts,
        "word_chars": np.array([len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in texts], np.int64),
        "n_symbols": np.array([sum(map(r.count, SYMBOLS)) for r in raw], np.int64),
        "n_dup_lines": np.array([len(ls) - len(set(ls)) for ls in lines], np.int64),
        "n_repeat_words": covered_words(longest, 3, ends),
        "passage_words": covered_words(longest, PASSAGE_WORDS, ends),
        "longest_repeat": peak,
    }


def judge_quality(docs: DataFrame, into: str = "quality", max_passage_share: float = MAX_PASSAGE_SHARE,
                  max_passage_words: int = MAX_PASSAGE_WORDS) -> DataFrame:
    """``docs`` with a struct column ``into``: the figures, base_failed and kept."""
    name = unused_name(docs, "quality_figures")
    inner = ", ".join(f"{c}: bigint" for c in COLUMNS)

    @F.arrow_udf(f"struct<{inner}>")
    def figures(column: pa.Array) -> pa.Array:
        parts = []
        for batch in text_chunks([pa.RecordBatch.from_arrays([column], ["text"])]):
            found = measure(texts_of(batch))
            parts.append(pa.StructArray.from_arrays([pa.array(found[c]) for c in COLUMNS], list(COLUMNS)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.int64()) for c in COLUMNS]))

    q = F.col(name)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_SHORT_REPEATS * q.n_words)
    kept = ~failed & (q.passage_words <= max_passage_share * q.n_words) & (q.longest_repeat <= max_passage_words)
    return (docs.withColumn(name, figures(F.col("text").cast("string")))
            .withColumn(into, F.struct(*[q[c].alias(c) for c in COLUMNS], failed.alias("base_failed"),
                                            kept.alias("kept")))
            .drop(name))


def quality_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition figures and whether the rules keep it."""
    return judge_quality(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    into = unused_name(docs, "quality")
    return judge_quality(docs, into).where(F.col(into).kept).drop(into)
