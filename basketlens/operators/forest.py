"""Future-spend model: a random forest regressor on unscaled recency, frequency, monetary.

The fitted model is a ``PipelineModel`` of a vector assembler and the forest,
with ``predicted_spend`` as output; a prediction is the mean over the trees.
All features are considered at every split and every tree is grown on a
bootstrap sample, as in the usual random forest regressor.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.segmentation import FIT_PARTITIONS, stable_layout
from basketlens.operators.selection import exact_fraction_count, flag_smallest
from basketlens.schemas import FEATURES

VECTOR = "spend_vector"
LABEL = "target_monetary"
PREDICTION = "predicted_spend"

NUM_TREES = 200
MAX_DEPTH = 5
SEED = 42
MAX_BINS = 256

SWEEP_SEEDS = tuple(range(0, 33, 4))
SWEEP_TREES = (10, 50, 100, 200, 300)


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
           max_bins: int = MAX_BINS) -> Pipeline:
    """The unfitted spend model: assembler and forest, every feature tried at each split."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol=VECTOR),
        RandomForestRegressor(featuresCol=VECTOR, labelCol=LABEL, predictionCol=PREDICTION,
                              numTrees=num_trees, maxDepth=max_depth, seed=seed,
                              featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                              maxBins=max_bins),
    ])


def fit_spend_model(training: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                    seed: int = SEED, partitions: int = FIT_PARTITIONS) -> PipelineModel:
    """Fit the forest on the training rows, laid out reproducibly."""
    data = stable_layout(training.select("customerid", *FEATURES, LABEL), partitions).persist()
    try:
        return forest(num_trees, max_depth, seed).fit(data)
    finally:
        data.unpersist()


def predict_spend(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``predicted_spend`` added."""
    return model.transform(df).drop(VECTOR)


def split_train_test(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(fraction x n) customers, chosen by a seeded hash of the id.

    The choice depends only on the customer number and the seed, never on row
    order or partitioning.
    """
    scored = training.withColumn("_score", F.xxhash64(F.lit(seed), F.col("customerid")))
    n = training.count()
    flagged = flag_smallest(scored, "_score", "customerid", exact_fraction_count(n, test_fraction),
                            flag="is_test")
    return flagged.drop("_score")


def holdout_mse(split: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                seed: int = SEED, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """One row: train rows, test rows and the test mean squared error of a forest."""
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = fit_spend_model(train, num_trees, max_depth, seed, partitions)
    err = predict_spend(model, test).agg(F.avg((F.col(LABEL) - F.col(PREDICTION)) ** 2))
    sizes = split.agg(F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
                      F.count(F.when(F.col("is_test"), 1)).alias("test_rows"))
    return sizes.select(
        F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
        err.scalar().cast("double").alias("mse"))


def stability_sweep(split: DataFrame, seeds=SWEEP_SEEDS, tree_counts=SWEEP_TREES,
                    max_depth: int = MAX_DEPTH, partitions: int = FIT_PARTITIONS,
                    parallelism: int = 8) -> DataFrame:
    """Test mse of a forest for every (seed, tree count) on one fixed split.

    The fits are independent Spark jobs over one cached layout of the training
    rows; a few run at a time so that small fits keep the cluster busy.
    """
    spark = split.sparkSession
    train = stable_layout(split.where(~F.col("is_test")).select("customerid", *FEATURES, LABEL),
                          partitions).persist()
    test = split.where(F.col("is_test")).select("customerid", *FEATURES, LABEL).persist()

    def run(cell):
        s, trees = cell
        model = forest(trees, max_depth, s).fit(train)
        mse = predict_spend(model, test).agg(
            F.avg((F.col(LABEL) - F.col(PREDICTION)) ** 2)).collect()[0][0]
        return s, trees, float(mse) if mse is not None else None

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(run, [(s, t) for s in seeds for t in tree_counts]))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "seed int, num_trees int, mse double")


def mean_error_by_trees(sweep: DataFrame) -> DataFrame:
    """Mean test mse over the seeds for each tree count."""
    return sweep.groupBy("num_trees").agg(F.avg("mse").alias("mean_mse"))


def best_tree_count(means: DataFrame) -> DataFrame:
    """The tree count with the lowest mean mse; the smaller count wins a tie."""
    return means.orderBy(F.col("mean_mse").asc(), F.col("num_trees").asc()).limit(1)
