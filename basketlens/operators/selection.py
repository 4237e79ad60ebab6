"""Exact order statistics and exact-size samples without a global sort or a single task.

A value of a given rank is found by refining a histogram: each pass counts the
rows of the current value range in a fixed number of buckets (one small
aggregation whose result has at most ``buckets`` rows per target), keeps the
bucket that holds the rank, and narrows the range to that bucket's exact
minimum and maximum. Bucketing is monotone in the value, so the narrowed range
holds exactly that bucket's rows; it strictly shrinks on every pass, and once it
holds no more than ``buckets`` rows those few values are fetched and ranked
directly. Nothing larger than one bucket count table reaches the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def order_statistics(df: DataFrame, targets: dict[str, list[int]],
                     buckets: int = BUCKETS) -> dict[tuple[str, int], float]:
    """Values of the given 1-based ranks among the non-null values of each column.

    ``targets`` maps a numeric column to the ranks wanted; the result maps
    (column, rank) to the value, as a double.
    """
    spark = df.sparkSession
    names = list(targets)
    values = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in names
    ])).alias("v")).select("v.*").where(F.col("value").isNotNull()))
    bounds = {r.name: r for r in values.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    # State per target: column, rank within the range, range bounds and its row count.
    state = {}
    for c, ranks in targets.items():
        b = bounds.get(c)
        for k in ranks:
            if b is None or not 1 <= k <= b.n:
                raise ValueError(f"rank {k} out of range for column {c}")
            state[(c, k)] = [k, b.lo, b.hi, b.n]
    result: dict[tuple[str, int], float] = {}
    while state:
        for key, (k, lo, hi, n) in list(state.items()):
            if lo == hi:
                result[key] = lo
                del state[key]
        if not state:
            break
        small = {key: s for key, s in state.items() if s[3] <= buckets}
        large = {key: s for key, s in state.items() if s[3] > buckets}
        plan = spark.createDataFrame(
            [(i, key[0], s[1], s[2]) for i, (key, s) in enumerate(state.items())],
            "tid int, name string, lo double, hi double")
        ids = {key: i for i, key in enumerate(state)}
        # ``plan`` has one row per open target (a few dozen at most), so it is broadcast.
        in_range = (values.join(F.broadcast(plan), "name")
                    .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))))
        if small:
            small_ids = [ids[key] for key in small]
            fetched: dict[int, list[float]] = {}
            for r in in_range.where(F.col("tid").isin(small_ids)).select("tid", "value").collect():
                fetched.setdefault(r.tid, []).append(r.value)
            for key, (k, lo, hi, n) in small.items():
                result[key] = sorted(fetched[ids[key]])[k - 1]
                del state[key]
        if large:
            large_ids = [ids[key] for key in large]
            bucket = F.least(F.lit(buckets - 1), F.floor(
                (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * buckets)).cast("int")
            counts: dict[int, list] = {}
            for r in (in_range.where(F.col("tid").isin(large_ids))
                      .groupBy("tid", bucket.alias("bucket"))
                      .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                           F.max("value").alias("hi")).collect()):
                counts.setdefault(r.tid, []).append(r)
            for key, (k, lo, hi, n) in large.items():
                seen = 0
                for r in sorted(counts[ids[key]], key=lambda r: r.bucket):
                    if seen + r.n >= k:
                        state[key] = [k - seen, r.lo, r.hi, r.n]
                        break
                    seen += r.n
    return result


def _long_kth(df: DataFrame, col: str, k: int, buckets: int) -> int:
    """The k-th smallest (1-based) value of a bigint column, with exact integer bucketing."""
    b = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).collect()[0]
    lo, hi, n = b.lo, b.hi, b.n
    while lo != hi:
        if n <= buckets:
            vals = sorted(r[0] for r in df.where(F.col(col).between(lo, hi)).select(col).collect())
            return vals[k - 1]
        width = -(-(hi - lo + 1) // buckets)
        offset = F.col(col).cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")
        bucket = F.floor(offset / F.lit(str(width)).cast("decimal(20,0)")).cast("int")
        rows = (df.where(F.col(col).between(lo, hi)).groupBy(bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"))
                .collect())
        seen = 0
        for r in sorted(rows, key=lambda r: r.bucket):
            if seen + r.n >= k:
                k, lo, hi, n = k - seen, r.lo, r.hi, r.n
                break
            seen += r.n
    return lo


def flag_smallest(df: DataFrame, score: str, tie: str, count: int,
                  flag: str = "selected", buckets: int = BUCKETS) -> DataFrame:
    """Add ``flag``: true for exactly ``count`` rows, those smallest by (score, tie).

    ``score`` and ``tie`` are bigint columns; (score, tie) must be unique per row.
    """
    if count <= 0:
        return df.withColumn(flag, F.lit(False))
    v = _long_kth(df, score, count, buckets)
    below = df.where(F.col(score) < v).count()
    need = count - below
    ties = df.where(F.col(score) == v)
    t = _long_kth(ties, tie, need, buckets)
    chosen = (F.col(score) < F.lit(v)) | ((F.col(score) == F.lit(v)) & (F.col(tie) <= F.lit(t)))
    return df.withColumn(flag, chosen)


def exact_fraction_count(n: int, fraction: float) -> int:
    """ceil(fraction x n) computed on the decimal value of ``fraction``."""
    return math.ceil(Fraction(str(fraction)) * n)
