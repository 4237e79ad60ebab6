"""Describe tables, histogram and tail checked against brute force on made-up rows."""

import math

import numpy as np

from basketlens.operators import profiling


def test_describe_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(int(i), float(x) if i % 9 else None, float(rng.integers(0, 4)))
            for i, x in enumerate(rng.lognormal(5, 2, 1001))]
    df = spark.createDataFrame(rows, "customerid long, monetary double, frequency double")
    got = {r.statistic: r for r in profiling.describe_columns(df).collect()}
    for col in ("customerid", "monetary", "frequency"):
        vals = sorted(r[["customerid", "monetary", "frequency"].index(col)] for r in rows
                      if r[["customerid", "monetary", "frequency"].index(col)] is not None)
        n = len(vals)
        assert got["count"][col] == n
        assert got["null_count"][col] == len(rows) - n
        assert math.isclose(got["mean"][col], float(np.mean(vals)), rel_tol=1e-12)
        assert math.isclose(got["std"][col], float(np.std(vals, ddof=1)), rel_tol=1e-9)
        assert got["min"][col] == vals[0] and got["max"][col] == vals[-1]
        for name, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            assert got[name][col] == vals[int(math.floor(q * (n - 1) + 0.5))]
    approx = {r.statistic: r for r in profiling.approx_describe_columns(df).collect()}
    vals = sorted(r[1] for r in rows if r[1] is not None)
    n = len(vals)
    for name, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        positions = [i for i, v in enumerate(vals) if v == approx[name]["monetary"]]
        assert any(abs(p - q * (n - 1)) <= 0.01 * n for p in positions)


def test_describe_single_value(spark):
    df = spark.createDataFrame([(1, 5.0)], "customerid long, monetary double")
    got = {r.statistic: r for r in profiling.describe_columns(df).collect()}
    assert got["std"]["monetary"] is None and got["50%"]["monetary"] == 5.0


def hist(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "customerid long, target_monetary double")
    return sorted(profiling.spend_histogram(df).collect())


def test_histogram_edges(spark):
    values = [10000.0, 10001.0, 10050.0, 10100.0, 10200.0, 20000.0, 5.0]
    rows = hist(spark, values)
    assert len(rows) == 100 and sum(r.rows for r in rows) == 5
    assert rows[0].lower == 10001.0 and rows[-1].upper == 20000.0 and rows[-1].rows == 1
    for r in rows:
        inside = [v for v in values if v > 10000 and r.lower <= v and (v < r.upper or (r.bin == 100 and v <= r.upper))]
        assert r.rows == len(inside)


def test_histogram_all_equal_and_empty(spark):
    rows = hist(spark, [15000.0, 15000.0])
    assert rows[0].lower == 14999.5 and rows[-1].upper == 15000.5 and sum(r.rows for r in rows) == 2
    rows = hist(spark, [5.0])
    assert rows[0].lower == 0.0 and rows[-1].upper == 1.0 and sum(r.rows for r in rows) == 0


def test_high_spend_tail(spark):
    df = spark.createDataFrame([(1, 20000.0, 5.0), (2, 10000.0, 10000.5), (3, 30000.0, 30000.0)],
                               "customerid long, monetary double, target_monetary double")
    got = sorted(tuple(r) for r in profiling.high_spend_tail(df).collect())
    assert got == [("monetary", 1, 20000.0), ("monetary", 3, 30000.0),
                   ("target_monetary", 2, 10000.5), ("target_monetary", 3, 30000.0)]
