"""Hard negatives, ranked search and set joins against brute force, on small made-up rows with odd ones among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives, lexical_search, similar_sets

VECTOR = "vec_id bigint, label int, embedding array<float>, score string, rank string"
TEXT = "doc_id bigint, text string, term string, region string, node string"


def vector_rows(seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    values = draw.normal(size=(260, 6)).astype(np.float32)
    values[60:160] = values[60] + draw.normal(size=(100, 6)).astype(np.float32) / 20  # a crowd
    values[200:210] = values[0]  # ties
    values[210] = 0
    rows = [(i, int(draw.integers(3)), v.tolist(), "s", "r") for i, v in enumerate(values)]
    odd = [[1.0, None, 0.0], [math.nan] * 6, [math.inf] * 6, None, [], [3.0]]
    return [*rows, *((1000 + i, 1, v, None, None) for i, v in enumerate(odd)), (None, 1, [1.0] * 6, None, None),
            (2000, None, [1.0] * 6, None, None)]


def negatives_by_search(rows, step: int) -> set[tuple]:
    good = [(i, label, [math.floor(x * 256) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, a in good:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in good)
        for s, positive, _ in [r for r in scored if r[2] == own and r[1] != anchor][:5]:
            fits = [r for r in scored if r[2] != own and -80 * s <= -100 * r[0] <= -100 * s][:5]
            out |= {(anchor, positive, k, r[1], -s, -r[0]) for k, r in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 15, 8])
def test_hard_negatives_equal_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rows = vector_rows(4)
    table = spark.createDataFrame(rows, VECTOR).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == negatives_by_search(rows, 10)


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTOR), F.lit(True)).count() == 0


def test_angles_bound_scores():
    draw = np.random.default_rng(1)
    a, b = (np.floor(draw.normal(size=(40, 5)) * 256) for _ in range(2))
    references = np.linalg.qr(draw.normal(size=(5, 5)))[0][:3]
    a, b = (hard_negatives.Vectors(np.arange(40), np.zeros(40), np.vstack([v[:39], v[:1] * 0]), references) for v in (a, b))
    low, high = a.score_bounds(b)
    scores = a.scores(b)
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low < 2 * np.outer(a.norms, b.norms)).any()


def test_scores_beyond_doubles_are_exact():
    rows = hard_negatives.Vectors(np.arange(2), np.zeros(2), np.array([[2.0 ** 27 + 1, 1.0], [1e30, 1e30]]), np.zeros((1, 2)))
    assert rows.scores(rows).tolist() == [[(2 ** 27 + 1) ** 2 + 1, 2 ** 56], [2 ** 56, 2 ** 56]]


def words(seed: int, n: int, of: int = 300) -> list[str]:
    draw = random.Random(seed)
    return [f"w{int(of * draw.random() ** 2)}" for _ in range(n)]


def search_by_scoring(docs, queries, count):
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total if total else 0
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(terms(text)) if c[t]), doc is None, doc))
        out += [(item, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(x for x in scores if x[0])[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1 << 24, 3000])
def test_search_equals_scoring_every_document(spark, scratch, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard)
    monkeypatch.setattr(lexical_search, "RANGE", 64)
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    texts = [" ".join(words(i, 5 + 7 * i % 60)) for i in range(400)]
    texts += [None, "", " -- ", "É É w1", " ".join(words(5, 3000)), "w2 " * 70_000, texts[3], texts[3]]
    docs = [(3 * i, t, "t", "r", "n") for i, t in enumerate(texts)] + [(None, texts[5], "t", "r", "n")]
    queries = [(1, "w1 w2, W3 w3 w250"), (2, texts[5]), (3, None), (4, "nowhere"), (5, "é"), (1, "w1"), (None, "w299 w0 w1")]
    lexical_search.build_index(spark.createDataFrame(docs, TEXT).repartition(2), f"{scratch}/index")
    index = spark.read.schema(lexical_search.INDEX_DDL).parquet(f"{scratch}/index")
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = sorted((tuple(r) for r in lexical_search.search_index(index, asked, 20).collect()), key=str)
    assert got == search_by_scoring(docs, queries, 20)


def test_search_reads_few_blocks_of_common_words(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "RANGE", 64)
    texts = [[b"common", *([b"rare"] * 3 if i < 60 else [b"filler"] * 9)] for i in range(20_000)]
    batch = lexical_search.pack_shard(0, list(range(len(texts))), texts)
    rare, common = (int(lexical_search.hash_words([[w]]).view(np.int64)[0]) for w in (b"rare", b"common"))
    table = pa.Table.from_batches([batch])
    table = table.filter(pa.compute.or_kleene(pa.compute.is_null(table["term"]),
                                              pa.compute.is_in(table["term"], pa.array([rare, common]))))
    shard = lexical_search.Shard(table, {rare: 5000, common: 10}, len(texts), 200_000)
    docs, _ = shard.search([rare, common], 50)
    assert docs.tolist() == list(range(50))
    assert len(shard.lists[common].open) < 5


def test_search_without_documents(spark, scratch):
    lexical_search.build_index(spark.createDataFrame([], TEXT), f"{scratch}/index")
    index = spark.read.schema(lexical_search.INDEX_DDL).parquet(f"{scratch}/index")
    assert lexical_search.search_index(index, spark.createDataFrame([(1, "w")], "item_id bigint, text string")).count() == 0


def groups_by_comparison(docs, percent):
    sets = []
    for _, text, *_ in docs:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in group}
    return sorted((d[0], len(s), least[g]) for d, s, g in zip(docs, sets, group))


@pytest.mark.parametrize("small", [64, 2])
def test_linked_sets_equal_comparison(spark, monkeypatch, small):
    """Copies with changed words, and texts of one template that are just too far apart, with near copies among them."""
    monkeypatch.setattr(similar_sets.group_sets, "__defaults__", (small,))
    draw = random.Random(8)
    texts = []
    for family in range(4):
        base = words(family, 120, 5000)
        for _ in range(40):
            near = list(base)
            for _ in range(draw.randint(0, 9)):
                near[draw.randrange(len(near))] = f"x{draw.random()}"
            texts.append(" ".join(near))
    texts += [None, "", "  ", "one", "One", "one two three", "a b c d", texts[0], "same " * 5000, "same " * 70,
              " ".join(words(77, 20_000, 10 ** 6))]
    docs = [(7 * i % 1009, t, "t", "r", "n") for i, t in enumerate(texts)]
    got = similar_sets.group_documents(spark.createDataFrame(docs, TEXT).repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == groups_by_comparison(docs, 85)


def test_linked_sets_of_no_documents(spark):
    assert similar_sets.group_documents(spark.createDataFrame([], TEXT)).count() == 0
