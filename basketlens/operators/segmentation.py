"""Customer segmentation: ln(1 + x) of each RFM feature, population z-scores, k-means.

The fitted model is one ``PipelineModel``: a SQL stage for the logs, a SQL stage
holding the fitted means and deviations as constants, a vector assembler, the
k-means model, and a SQL stage that renumbers clusters 0, 1, 2 by rising
standardised monetary centre and names them Casual, Loyal, VIP. Saving and
loading it therefore keeps the transform, the scaler and the centres together,
and the same customer always gets the same name from the same model.

Fitting runs on hash partitions sorted by customer, their number a function of
the row count alone, so the seeded initialisation does not depend on how the
input happened to be split.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import SEGMENT_NAMES, segment_label
from basketlens.schemas import FEATURES

LOGS = tuple(f"log_{f}" for f in FEATURES)
ZS = tuple(f"z_{f}" for f in FEATURES)
VECTOR = "segment_vector"
RAW = "segment_raw"

# Default centres in standardised space (z_recency, z_frequency, z_monetary):
# long-ago small spenders, the middle, and recent frequent big spenders.
DEFAULT_CENTRES = ((1.0, -1.0, -1.0), (0.0, 0.0, 0.0), (-1.0, 1.0, 1.0))


def add_logs(df: DataFrame) -> DataFrame:
    """``df`` with ln(1 + x) of each RFM feature added as log_<feature>."""
    return df.select("*", *[F.log1p(F.col(f)).alias(f"log_{f}") for f in FEATURES])


def log_stats(df_with_logs: DataFrame) -> DataFrame:
    """One row: mean and population standard deviation of each log feature."""
    aggs = []
    for name in LOGS:
        aggs += [F.avg(name).alias(f"mean_{name}"), F.stddev_pop(name).alias(f"sd_{name}")]
    return df_with_logs.agg(*aggs)


def _z(name: str, mean: Column, sd: Column) -> Column:
    return F.when(sd == 0, F.lit(0.0)).otherwise((F.col(name) - mean) / sd)


def standardize_features(rfm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """RFM rows with log and z columns; the statistics are one scalar subquery.

    ``keep`` names further input columns to carry along.
    """
    logged = add_logs(rfm)
    stats = log_stats(logged)
    packed = stats.select(F.struct(*stats.columns)).scalar()
    return logged.select(
        "customerid", *keep, *LOGS,
        *[_z(name, packed.getField(f"mean_{name}"), packed.getField(f"sd_{name}")).alias(z)
          for name, z in zip(LOGS, ZS)])


def _literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _z_stage(stats_row) -> SQLTransformer:
    parts = []
    for name, z in zip(LOGS, ZS):
        mean, sd = stats_row[f"mean_{name}"], stats_row[f"sd_{name}"]
        if sd is None or sd == 0:
            parts.append(f"CAST(0.0 AS DOUBLE) AS {z}")
        else:
            parts.append(f"({name} - {_literal(mean)}) / {_literal(sd)} AS {z}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _log_stage() -> SQLTransformer:
    parts = ", ".join(f"log1p({f}) AS log_{f}" for f in FEATURES)
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


def _relabel_stage(order: list[int], names=SEGMENT_NAMES) -> SQLTransformer:
    cases = " ".join(f"WHEN {raw} THEN {new}" for new, raw in enumerate(order))
    named = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(names))
    inner = f"SELECT *, CAST(CASE {RAW} {cases} END AS INT) AS cluster FROM __THIS__"
    return SQLTransformer(statement=(
        f"SELECT *, coalesce(CASE cluster {named} END, 'Unknown') AS segment FROM ({inner}) AS numbered"))


#: Partitions of every model fit. Seeded samples depend on the layout, so the count
#: is the same at every size; raise it for more than some ten million customers.
FIT_PARTITIONS = 32


def stable_layout(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Hash partitioning and order by customer, so seeded fits are reproducible."""
    return df.repartition(partitions, "customerid").sortWithinPartitions("customerid")


def fit_segment_model(rfm: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300,
                      partitions: int = FIT_PARTITIONS) -> PipelineModel:
    """Fit log, scaler and k-means on the RFM table and return them as one model."""
    base = stable_layout(rfm.select("customerid", *FEATURES), partitions)
    log_stage = _log_stage()
    stats = log_stats(log_stage.transform(base)).collect()[0]
    z_stage = _z_stage(stats)
    assembler = VectorAssembler(inputCols=list(ZS), outputCol=VECTOR)
    prepared = assembler.transform(z_stage.transform(log_stage.transform(base))) \
        .select("customerid", VECTOR).persist()
    # z-scores have variance 1, or 0 for a constant feature.
    mean_variance = sum(1.0 for name in LOGS if stats[f"sd_{name}"]) / len(LOGS)
    try:
        kmeans = _fit_kmeans(prepared, k, seed, max_iter, centre_tolerance(mean_variance, k))
    finally:
        prepared.unpersist()
    centres = kmeans.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: (centres[i][2], i))
    return PipelineModel(stages=[log_stage, z_stage, assembler, kmeans, _relabel_stage(order)])


RELATIVE_TOLERANCE = 1e-4


def centre_tolerance(mean_variance: float, k: int, relative: float = RELATIVE_TOLERANCE) -> float:
    """Spark's per-centre stopping distance for the usual k-means convergence rule.

    The usual rule stops when the centres' total squared shift is at most
    ``relative`` times the mean feature variance. Spark stops when every centre
    moves at most a distance epsilon; epsilon = sqrt(tolerance / k) guarantees
    the total rule, so this never stops earlier than it would.
    """
    tolerance = relative * mean_variance
    return math.sqrt(tolerance / k) if tolerance > 0 else 1e-12


class EmptyClusterError(RuntimeError):
    """K-means left a cluster empty although there are enough distinct points."""


def _fit_kmeans(prepared: DataFrame, k: int, seed: int, max_iter: int, tol: float,
                attempts: int = 5):
    """K-means whose clusters are all non-empty whenever there are at least k distinct points.

    Lloyd iterations can leave a cluster without members; the fit is then repeated
    from the next seed, so the result stays a deterministic function of the input.
    Raises ``EmptyClusterError`` when no attempt fills every cluster.
    """
    distinct_points = None
    for attempt in range(attempts):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=tol, featuresCol=VECTOR,
                       predictionCol=RAW, initMode="k-means||").fit(prepared)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0:
            return model
        if distinct_points is None:
            distinct_points = prepared.select(VECTOR).distinct().limit(k).count()
        if distinct_points < k:
            return model
    raise EmptyClusterError(f"{attempts} fits from seed {seed} on left one of {k} clusters empty")


def segment_customers(model: PipelineModel, rfm: DataFrame) -> DataFrame:
    """Every RFM row with its cluster number and segment name."""
    return model.transform(rfm).drop(VECTOR, RAW, *LOGS, *ZS)


def assign_to_centres(standardized: DataFrame, centres=DEFAULT_CENTRES,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Nearest given centre by Euclidean distance (lowest number on a tie), with its name."""
    dists = [F.sqrt(sum((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(ZS, centre)))
             for centre in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        cluster = F.when(dists[i] == F.col("nearest"), F.lit(i)).otherwise(cluster)
    return (standardized.withColumn("nearest", nearest)
            .select("customerid", cluster.cast("int").alias("cluster"),
                    segment_label(cluster).alias("segment"),
                    F.col("nearest").alias("distance"), *keep))


def segment_profile(clustered: DataFrame) -> DataFrame:
    """Size and plain means of recency, frequency and spend per non-empty cluster.

    ``clustered`` holds each customer's cluster, segment and RFM values.
    """
    return (clustered.groupBy("cluster", "segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("recency").alias("mean_recency"),
                 F.avg("frequency").alias("mean_frequency"),
                 F.avg("monetary").alias("mean_monetary"),
                 F.sum("monetary").alias("total_monetary")))


def elbow_curve(standardized: DataFrame, ks=range(1, 10), seed: int = 0, max_iter: int = 300,
                partitions: int = FIT_PARTITIONS, parallelism: int = 4) -> DataFrame:
    """Within-cluster sum of squares of k-means for each k, on the z features."""
    spark = standardized.sparkSession
    base = stable_layout(standardized.select("customerid", *ZS), partitions)
    prepared = VectorAssembler(inputCols=list(ZS), outputCol=VECTOR).transform(base) \
        .select(VECTOR, *ZS).persist()
    variances = prepared.agg(*[F.var_pop(z).alias(z) for z in ZS]).collect()[0]
    mean_variance = sum(variances[z] or 0.0 for z in ZS) / len(ZS)

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            # Spark's k-means needs k >= 2; one cluster's centre is the mean.
            means = prepared.agg(*[F.avg(z).alias(z) for z in ZS]).collect()[0]
            total = prepared.agg(F.sum(sum((F.col(z) - F.lit(means[z] or 0.0)) ** 2 for z in ZS))).collect()[0][0]
            return k, float(total or 0.0)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=VECTOR,
                       tol=centre_tolerance(mean_variance, k)).fit(prepared)
        return k, float(model.summary.trainingCost)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(cost, list(ks)))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double")
