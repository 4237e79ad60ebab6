"""Exact order statistics and exact-size selection, checked against brute force."""

import random

import numpy as np
import pytest

from basketlens.operators.selection import exact_fraction_count, flag_smallest, order_statistics


@pytest.mark.parametrize("seed", [1, 2])
def test_order_statistics_match_sorting(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(5000):
        a = rng.choice([rng.gauss(0, 1e6), float(rng.randint(0, 5)), None, 1e-300, -0.0])
        b = float(rng.randint(-3, 3))
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "id long, a double, b double")
    a = sorted(r[1] for r in rows if r[1] is not None)
    b = sorted(r[2] for r in rows)
    ranks_a = [1, 2, len(a) // 2, len(a) - 1, len(a)]
    ranks_b = [1, 1000, 2500, 5000]
    got = order_statistics(df, {"a": ranks_a, "b": ranks_b}, buckets=16)
    for k in ranks_a:
        assert got[("a", k)] == a[k - 1]
    for k in ranks_b:
        assert got[("b", k)] == b[k - 1]


def test_flag_smallest_exact_count_and_ties(spark):
    # Scores with heavy ties; the tie column breaks them.
    rows = [(i, (i * 7919) % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score long, tie long")
    for count in (0, 1, 600, 2999, 3000):
        flagged = flag_smallest(df, "score", "tie", count, buckets=4).toPandas()
        assert int(flagged.selected.sum()) == count
        expected = sorted(rows, key=lambda r: (r[1], r[2]))[:count]
        assert set(flagged[flagged.selected].id) == {r[0] for r in expected}


def test_flag_smallest_full_range_longs(spark):
    values = [-(2**63), 2**63 - 1, 0, -1, 1, 2**62, -(2**62)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "score long, tie long")
    flagged = flag_smallest(df, "score", "tie", 3, buckets=2).toPandas()
    assert sorted(flagged[flagged.selected].score) == sorted(values)[:3]


def test_exact_fraction_count():
    assert [exact_fraction_count(n, 0.2) for n in (0, 1, 5, 6, 10, 11)] == [0, 1, 1, 2, 2, 3]
    assert exact_fraction_count(289, 0.2) == int(np.ceil(289 / 5))
