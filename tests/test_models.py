"""Model invariants on planted data: segments recovered and named, forest beats the mean."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from basketlens.operators import forest, segmentation
from basketlens.plans.modeling import load_model, save_model
from basketlens.sources.warehouse import ModelNotFoundError, Warehouse

# Three made-up groups of 50 customers, each feature varied by up to 20%.
PLANTED = {"Casual": (200, 1, 100), "Loyal": (30, 8, 2000), "VIP": (3, 50, 30000)}


def planted_rfm(spark):
    rows, truth = [], {}
    cid = 1
    for name, (r, f, m) in PLANTED.items():
        for i in range(50):
            wobble = 1 + 0.2 * math.sin(cid * 12.9898)
            rows.append((cid, int(round(r * wobble)), int(round(max(1, f * wobble))), m * wobble))
            truth[cid] = name
            cid += 1
    return spark.createDataFrame(rows, "customerid long, recency long, frequency long, monetary double"), truth


@pytest.fixture(scope="module")
def planted(spark):
    return planted_rfm(spark)


@pytest.fixture(scope="module")
def segment_model(planted):
    return segmentation.fit_segment_model(planted[0])


def test_planted_segments_recovered_and_named(planted, segment_model):
    rfm, truth = planted
    got = {r.customerid: r.segment for r in segmentation.segment_customers(segment_model, rfm).collect()}
    assert got == truth


def test_segments_do_not_depend_on_partitioning(planted, segment_model):
    rfm, _ = planted
    shuffled = rfm.repartition(5, F.rand(seed=1))
    other = segmentation.fit_segment_model(shuffled)
    a = {r.customerid: r.cluster for r in segmentation.segment_customers(segment_model, rfm).collect()}
    b = {r.customerid: r.cluster for r in segmentation.segment_customers(other, rfm).collect()}
    assert a == b


def test_each_customer_has_nearest_centre(planted, segment_model):
    rfm, _ = planted
    kmeans = segment_model.stages[3]
    rows = segment_model.transform(rfm).select("segment_raw", *segmentation.ZS).collect()
    centres = np.array(kmeans.clusterCenters())
    for r in rows:
        z = np.array([r[c] for c in segmentation.ZS])
        d = ((centres - z) ** 2).sum(axis=1)
        assert r.segment_raw == int(np.argmin(d))


def test_vip_has_highest_spend(planted, segment_model):
    rfm, _ = planted
    means = {r.segment: r.m for r in segmentation.segment_customers(segment_model, rfm)
             .groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert means["VIP"] > means["Loyal"] > means["Casual"]


def test_standardized_moments(planted):
    rfm, _ = planted
    z = segmentation.standardize_features(rfm).toPandas()
    for c in segmentation.ZS:
        assert abs(z[c].mean()) < 1e-9 and abs(z[c].std(ddof=0) - 1) < 1e-9


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(i, 5, i % 3 + 1, float(i)) for i in range(30)],
                               "customerid long, recency long, frequency long, monetary double")
    z = segmentation.standardize_features(df).toPandas()
    assert (z.z_recency == 0).all()


def test_elbow_curve(planted):
    rfm, _ = planted
    z = segmentation.standardize_features(rfm)
    rows = {r.k: r.inertia for r in segmentation.elbow_curve(z, ks=[1, 2, 3]).collect()}
    assert math.isclose(rows[1], 150 * 3, rel_tol=1e-9)
    assert rows[1] > rows[2] > rows[3] >= 0


def test_assign_to_centres_brute_force(planted):
    rfm, _ = planted
    z = segmentation.standardize_features(rfm)
    got = {r.customerid: (r.cluster, r.distance) for r in segmentation.assign_to_centres(z).collect()}
    centres = np.array(segmentation.DEFAULT_CENTRES)
    for r in z.collect():
        d = np.sqrt(((centres - np.array([r[c] for c in segmentation.ZS])) ** 2).sum(axis=1))
        assert got[r.customerid][0] == int(np.argmin(d))
        assert math.isclose(got[r.customerid][1], float(d.min()), rel_tol=1e-12)


def planted_spend(spark):
    rng = np.random.default_rng(3)
    rows = []
    for cid in range(1, 501):
        f = int(rng.integers(1, 30))
        m = float(rng.uniform(50, 20000))
        rows.append((cid, f, int(rng.integers(0, 400)), m, 0.4 * m + 5 * f))
    return spark.createDataFrame(rows, "customerid long, frequency long, recency long, monetary double, "
                                       "target_monetary double")


def test_forest_beats_mean_and_stays_in_range(spark):
    data = planted_spend(spark)
    split = forest.split_train_test(data)
    counts = {r.is_test: r["count"] for r in split.groupBy("is_test").count().collect()}
    assert counts[True] == 100 and counts[False] == 400
    model = forest.fit_spend_model(split.where(~F.col("is_test")), num_trees=50)
    pred = forest.predict_spend(model, split.where(F.col("is_test"))).toPandas()
    train = split.where(~F.col("is_test")).toPandas()
    mse = ((pred.target_monetary - pred.predicted_spend) ** 2).mean()
    baseline = ((pred.target_monetary - train.target_monetary.mean()) ** 2).mean()
    assert mse < baseline
    assert pred.predicted_spend.between(train.target_monetary.min(), train.target_monetary.max()).all()


def test_split_is_reproducible(spark):
    data = planted_spend(spark)
    a = {r.customerid: r.is_test for r in forest.split_train_test(data).collect()}
    b = {r.customerid: r.is_test for r in forest.split_train_test(data.repartition(7, F.rand(seed=9))).collect()}
    assert a == b


def test_holdout_errors_equal_those_of_the_predictions(spark):
    split = forest.split_train_test(planted_spend(spark))
    model = forest.fit_spend_model(split.where(~F.col("is_test")), num_trees=5)
    pred = forest.predict_spend(model, split.where(F.col("is_test"))).toPandas()
    expected = pytest.approx(((pred.target_monetary - pred.predicted_spend) ** 2).mean())
    assert tuple(forest.holdout_mse(split, num_trees=5).first()) == (400, 100, expected)
    sweep = forest.stability_sweep(split, seeds=(forest.SEED,), tree_counts=(5,)).collect()
    assert [tuple(r) for r in sweep] == [(forest.SEED, 5, expected)]


def test_sweep_means_and_best(spark):
    sweep = spark.createDataFrame([(0, 10, 4.0), (0, 50, 2.0), (4, 10, 8.0), (4, 50, 6.0)],
                                  "seed int, num_trees int, mse double")
    means = {r.num_trees: r.mean_mse for r in forest.mean_error_by_trees(sweep).collect()}
    assert means == {10: 6.0, 50: 4.0}
    best = forest.best_tree_count(forest.mean_error_by_trees(sweep)).collect()
    assert [(r.num_trees, r.mean_mse) for r in best] == [(50, 4.0)]
    tie = spark.createDataFrame([(0, 100, 1.0), (0, 10, 1.0)], "seed int, num_trees int, mse double")
    assert forest.best_tree_count(forest.mean_error_by_trees(tie)).collect()[0].num_trees == 10


def test_saved_models_score_the_same(spark, scratch, planted, segment_model):
    rfm, _ = planted
    warehouse = Warehouse(spark, scratch)
    with pytest.raises(ModelNotFoundError):
        load_model(warehouse, "segments")
    save_model(warehouse, "segments", segment_model)
    reloaded = load_model(warehouse, "segments")
    assert isinstance(reloaded, PipelineModel)
    a = sorted(tuple(r) for r in segmentation.segment_customers(segment_model, rfm).collect())
    b = sorted(tuple(r) for r in segmentation.segment_customers(PipelineModel.load(
        warehouse.latest_model("segments")), rfm).collect())
    assert a == b


def test_saved_forest_predicts_the_same(spark, scratch):
    data = planted_spend(spark)
    model = forest.fit_spend_model(data, num_trees=20)
    warehouse = Warehouse(spark, scratch)
    save_model(warehouse, "clv", model)
    reloaded = PipelineModel.load(warehouse.latest_model("clv"))
    a = sorted((r.customerid, r.predicted_spend) for r in forest.predict_spend(model, data).collect())
    b = sorted((r.customerid, r.predicted_spend) for r in forest.predict_spend(reloaded, data).collect())
    assert a == b


def three_points(spark):
    # Made-up customers sitting on exactly three distinct RFM profiles.
    profiles = [(300, 1, 50.0), (20, 10, 3000.0), (1, 60, 90000.0)]
    rows = [(i, *profiles[i % 3]) for i in range(30)]
    return spark.createDataFrame(rows, "customerid long, recency long, frequency long, monetary double")


def test_three_distinct_points_fill_three_clusters(spark):
    rfm = three_points(spark)
    model = segmentation.fit_segment_model(rfm)
    got = segmentation.segment_customers(model, rfm).groupBy("segment").count().collect()
    assert sorted((r.segment, r["count"]) for r in got) == [("Casual", 10), ("Loyal", 10), ("VIP", 10)]


def test_elbow_reaches_zero_at_distinct_points(spark):
    z = segmentation.standardize_features(three_points(spark))
    rows = {r.k: r.inertia for r in segmentation.elbow_curve(z, ks=[1, 3, 4]).collect()}
    assert math.isclose(rows[1], 30 * 3, rel_tol=1e-9)
    assert rows[3] == pytest.approx(0.0, abs=1e-9) and rows[4] == pytest.approx(0.0, abs=1e-9)
