"""Summaries of the CLV training rows: describe tables, a spend histogram, the high tail."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.selection import order_statistics

STATISTICS = ("count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max")
QUARTILES = (("25%", 0.25), ("50%", 0.5), ("75%", 0.75))
TAIL_THRESHOLD = 10000.0
BINS = 100


def _moments(df: DataFrame, columns: list[str]) -> dict[str, dict[str, float | None]]:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}|count"),
                 F.count(F.when(x.isNull(), 1)).alias(f"{c}|null_count"),
                 F.avg(x).alias(f"{c}|mean"), F.stddev_samp(x).alias(f"{c}|std"),
                 F.min(x).alias(f"{c}|min"), F.max(x).alias(f"{c}|max")]
    row = df.agg(*aggs).collect()[0].asDict()
    out: dict[str, dict[str, float | None]] = {c: {} for c in columns}
    for key, value in row.items():
        c, stat = key.split("|")
        out[c][stat] = float(value) if value is not None else None
    return out


def _quartile_position(q: float, n: int) -> int:
    """0-based position round(q x (n - 1)), halves rounded up."""
    return int(math.floor(q * (n - 1) + 0.5))


def _table(df: DataFrame, columns: list[str], stats: dict[str, dict[str, float | None]]) -> DataFrame:
    rows = [(s, *[stats[c].get(s) for c in columns]) for s in STATISTICS]
    schema = "statistic string, " + ", ".join(f"`{c}` double" for c in columns)
    return df.sparkSession.createDataFrame(rows, schema)


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, nulls, mean, sample deviation, extremes and exact quartiles per column.

    The q quartile is the value at 0-based position round(q x (n - 1)) among the
    sorted non-null values, found by exact distributed selection.
    """
    columns = columns or df.columns
    stats = _moments(df, columns)
    targets = {}
    for c in columns:
        n = int(stats[c]["count"])
        if n:
            targets[c] = sorted({_quartile_position(q, n) + 1 for _, q in QUARTILES})
    found = order_statistics(df, targets) if targets else {}
    for c in columns:
        n = int(stats[c]["count"])
        for name, q in QUARTILES:
            stats[c][name] = found[(c, _quartile_position(q, n) + 1)] if n else None
    return _table(df, columns, stats)


def approx_describe_columns(df: DataFrame, columns: list[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """As ``describe_columns`` with quartiles from mergeable quantile sketches.

    Each quartile's rank is within n / ``accuracy`` of the exact one; the
    sketches are built per partition and merged, in a single pass.
    """
    columns = columns or df.columns
    stats = _moments(df, columns)
    qs = [q for _, q in QUARTILES]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c)
                   for c in columns]).collect()[0]
    for c in columns:
        values = row[c] or [None] * len(qs)
        for (name, _), v in zip(QUARTILES, values):
            stats[c][name] = float(v) if v is not None else None
    return _table(df, columns, stats)


def high_spend_tail(training: DataFrame, threshold: float = TAIL_THRESHOLD) -> DataFrame:
    """One row per customer and measure whose value is above ``threshold``."""
    measures = F.array(
        F.struct(F.lit("monetary").alias("measure"), F.col("monetary").alias("value")),
        F.struct(F.lit("target_monetary").alias("measure"), F.col("target_monetary").alias("value")))
    return (training.select("customerid", F.explode(measures).alias("m"))
            .select(F.col("m.measure").alias("measure"), "customerid",
                    F.col("m.value").cast("double").alias("value"))
            .where(F.col("value") > threshold))


def spend_histogram(training: DataFrame, column: str = "target_monetary",
                    threshold: float = TAIL_THRESHOLD, bins: int = BINS) -> DataFrame:
    """Equal-width histogram of the values above ``threshold``, empty bins included.

    Bins span the tail's least to greatest value; each holds values at or above
    its lower edge and below its upper edge, the last also its upper edge. All
    equal values v span v - 0.5 to v + 0.5; an empty tail spans 0 to 1.
    """
    spark = training.sparkSession
    tail = training.select(F.col(column).cast("double").alias("x")).where(F.col("x") > threshold)
    lo_hi = tail.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    edges = lo_hi.select(F.struct(
        F.when(F.col("lo").isNull(), F.lit(0.0))
         .when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi").isNull(), F.lit(1.0))
         .when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    ).scalar()
    lo, hi = edges.getField("lo"), edges.getField("hi")
    width = (hi - lo) / bins

    def lower(b):
        return lo + (b - 1) * width

    def upper(b):
        return F.when(b == bins, hi).otherwise(lo + b * width)

    # First guess from the width, then moved by one where rounding put the value
    # on the wrong side of the edges printed for that bin.
    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(1)),
                    F.lit(bins))
    counted = (tail.withColumn("b", guess)
               .withColumn("b", F.when((F.col("x") < lower(F.col("b"))) & (F.col("b") > 1), F.col("b") - 1)
                           .when((F.col("x") >= upper(F.col("b"))) & (F.col("b") < bins), F.col("b") + 1)
                           .otherwise(F.col("b")))
               .groupBy("b").agg(F.count(F.lit(1)).alias("rows")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("b"))
    return (all_bins.join(counted, "b", "left")
            .select(F.col("b").alias("bin"), lower(F.col("b")).alias("lower"),
                    upper(F.col("b")).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
