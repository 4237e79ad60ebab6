"""Segmentation, spend model and model-selection reports over a data folder.

Fitted models are saved in a warehouse under the session's shared folder
(``spark.checkpoint.dir``), in a new folder for every call.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import forest, profiling, segmentation
from basketlens.operators.clv import backtest_rows, clv_training_set, training_set_from_totals
from basketlens.operators.rfm import invoice_totals, rfm_from_invoice_totals
from basketlens.plans.features import (
    CLV_TRAINING_WITH_LAPSED_CTE_SQL,
    RFM_CTE_SQL,
    clean_invoice_lines,
    clv_training_table,
    clv_training_with_lapsed_table,
    rfm_table,
)
from basketlens.schemas import FEATURES
from basketlens.session import fresh_dir, materialize
from basketlens.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, kind: str, model: PipelineModel) -> str:
    """Save a fitted model as a new committed version; returns its folder."""
    path = warehouse.model_version(kind)
    model.write().save(path)
    warehouse.commit_model(path)
    return path


_LOADED: OrderedDict[str, PipelineModel] = OrderedDict()
_KEEP_LOADED = 8


def load_model(warehouse: Warehouse, kind: str) -> PipelineModel:
    """Load the newest committed model of ``kind``; a missing one fails with one clear error.

    A version folder is never rewritten, so a model recently loaded from the same
    folder in this process is reused (the last few are kept).
    """
    path = warehouse.latest_model(kind)
    if path in _LOADED:
        _LOADED.move_to_end(path)
    else:
        _LOADED[path] = PipelineModel.load(path)
        while len(_LOADED) > _KEEP_LOADED:
            _LOADED.popitem(last=False)
    return _LOADED[path]


# -- segmentation --

def standardize_features_table(spark: SparkSession, folder: str) -> DataFrame:
    """Log and z-score of recency, frequency and spend for every RFM customer."""
    return segmentation.standardize_features(rfm_table(spark, folder))


def assign_clusters_table(spark: SparkSession, folder: str,
                          centres=segmentation.DEFAULT_CENTRES) -> DataFrame:
    """Nearest of the given standardised centres for every RFM customer."""
    return segmentation.assign_to_centres(standardize_features_table(spark, folder), centres)


def segment_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean RFM values of each segment under the default centres."""
    standardized = segmentation.standardize_features(rfm_table(spark, folder), keep=FEATURES)
    return segmentation.segment_profile(segmentation.assign_to_centres(standardized, keep=FEATURES))


def train_segments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the segmentation on the RFM table; each customer's cluster and name."""
    rfm = rfm_table(spark, folder)
    model = segmentation.fit_segment_model(rfm)
    save_model(Warehouse(spark, fresh_dir(spark, "train-segments")), "segments", model)
    return segmentation.segment_customers(model, rfm).select("customerid", "cluster", "segment")


def cluster_points_table(spark: SparkSession, folder: str,
                         clusters: list[int] | None = None) -> DataFrame:
    """Customers with fitted cluster and logged features, optionally for chosen clusters."""
    rfm = rfm_table(spark, folder)
    model = segmentation.fit_segment_model(rfm)
    points = model.transform(rfm).select("customerid", "cluster", "segment", *segmentation.LOGS)
    if clusters is not None:
        points = points.where(F.col("cluster").isin(list(clusters)))
    return points


def elbow_curve_table(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 to 9 on the standardised RFM features."""
    return segmentation.elbow_curve(materialize(standardize_features_table(spark, folder)))


# -- spend model --

def train_clv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the spend forest on the production training rows; in-sample predictions."""
    training = materialize(clv_training_table(spark, folder))
    model = forest.fit_spend_model(training)
    save_model(Warehouse(spark, fresh_dir(spark, "train-clv")), "clv", model)
    return forest.predict_spend(model, training).select("customerid", "target_monetary", "predicted_spend")


def train_clv_on_invoices_table(spark: SparkSession, folder: str) -> DataFrame:
    """As ``train_clv_table``, learning from distinct invoices, the frequency that scoring uses."""
    training = materialize(clv_training_set(clean_invoice_lines(spark, folder), frequency="invoices"))
    model = forest.fit_spend_model(training)
    save_model(Warehouse(spark, fresh_dir(spark, "train-clv-invoices")), "clv", model)
    return forest.predict_spend(model, training).select(
        "customerid", "frequency", "recency", "monetary", "target_monetary", "predicted_spend")


def backtest_spend_model(clean: DataFrame) -> DataFrame:
    """Predict the last 30% of the span with a forest fitted before it, next to what customers then spent."""
    training, judged = backtest_rows(clean)
    model = forest.fit_spend_model(materialize(training))
    return forest.predict_spend(model, judged).select(
        "customerid", "frequency", "recency", "monetary", F.col("target_monetary").alias("actual_spend"), "predicted_spend")


def clv_backtest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest of the spend forest over the folder's lines."""
    return backtest_spend_model(clean_invoice_lines(spark, folder))


def score_customers(segment_model: PipelineModel, spend_model: PipelineModel,
                    rfm: DataFrame) -> DataFrame:
    """Segment and predicted spend of every RFM row; one pass, no shuffle."""
    segmented = segmentation.segment_customers(segment_model, rfm)
    return forest.predict_spend(spend_model, segmented).select(
        "customerid", "segment", F.col("predicted_spend").cast("double"))


def read_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's lines, read once and reduced to invoice totals, from which all else is derived."""
    return materialize(invoice_totals(clean_invoice_lines(spark, folder)))


def fit_models(totals: DataFrame) -> tuple[DataFrame, PipelineModel, PipelineModel]:
    """RFM of the invoice totals, the segmentation fitted on it, and the spend forest on the production training rows."""
    rfm = rfm_from_invoice_totals(totals)
    segment_model = segmentation.fit_segment_model(rfm)
    spend_model = forest.fit_spend_model(materialize(training_set_from_totals(totals)))
    return rfm, segment_model, spend_model


def customer_insights_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models on the folder's lines, score every RFM customer, replace the insights."""
    totals = read_invoice_totals(spark, folder)
    rfm, segment_model, spend_model = fit_models(totals)
    warehouse = Warehouse(spark, fresh_dir(spark, "customer-insights"))
    last_day = totals.agg(F.to_date(F.max("invoicedate"))).first()[0]
    return warehouse.replace_insights(score_customers(segment_model, spend_model, rfm), last_day).drop("run_date")


def score_with_saved_models_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both models in one job, then load them in a separate job and score RFM."""
    warehouse = Warehouse(spark, fresh_dir(spark, "saved-models"))
    rfm, segment_model, spend_model = fit_models(read_invoice_totals(spark, folder))
    save_model(warehouse, "segments", segment_model)
    save_model(warehouse, "clv", spend_model)
    return score_saved(spark, warehouse, rfm)


def score_saved(spark: SparkSession, warehouse: Warehouse, rfm: DataFrame) -> DataFrame:
    """Load the stored models (failing before any output when one is missing) and score."""
    segment_model = load_model(warehouse, "segments")
    spend_model = load_model(warehouse, "clv")
    return score_customers(segment_model, spend_model, rfm)


# -- model selection and profiling on the notebook training rows --

def train_test_split_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each notebook training customer with ``is_test``; exactly ceil(n / 5) are test."""
    training = materialize(clv_training_with_lapsed_table(spark, folder))
    return forest.split_train_test(training).select("customerid", "is_test")


def _split(spark: SparkSession, folder: str) -> DataFrame:
    training = materialize(clv_training_with_lapsed_table(spark, folder))
    return materialize(forest.split_train_test(training))


def clv_holdout_mse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Test mse of the production forest settings on the 20% held-out customers."""
    return forest.holdout_mse(_split(spark, folder))


def forest_stability_sweep_table(spark: SparkSession, folder: str) -> DataFrame:
    """Test mse for nine seeds by five tree counts on one split."""
    return forest.stability_sweep(_split(spark, folder))


def sweep_mean_error_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean test mse per tree count over the sweep's seeds."""
    return forest.mean_error_by_trees(forest_stability_sweep_table(spark, folder))


def best_tree_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """The tree count with the lowest mean test mse."""
    return forest.best_tree_count(sweep_mean_error_table(spark, folder))


def describe_columns_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact summary statistics of every notebook training column."""
    return profiling.describe_columns(materialize(clv_training_with_lapsed_table(spark, folder)))


def approx_describe_columns_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles."""
    return profiling.approx_describe_columns(materialize(clv_training_with_lapsed_table(spark, folder)))


def spend_histogram_table(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin histogram of future spend above 10,000 in the notebook training rows."""
    return profiling.spend_histogram(clv_training_with_lapsed_table(spark, folder))


def high_spend_tail_table(spark: SparkSession, folder: str) -> DataFrame:
    """Training customers whose past or future spend is above 10,000, per measure."""
    return profiling.high_spend_tail(clv_training_with_lapsed_table(spark, folder))


# -- the same results in SQL (DuckDB dialect), over a view named invoice_lines --

STANDARDIZE_CTE_SQL = f"""
{RFM_CTE_SQL},
logs AS (
  SELECT customerid, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
         ln(1 + monetary) AS log_monetary
  FROM rfm
),
stats AS (
  SELECT avg(log_recency) AS mr, stddev_pop(log_recency) AS sr,
         avg(log_frequency) AS mf, stddev_pop(log_frequency) AS sf,
         avg(log_monetary) AS mm, stddev_pop(log_monetary) AS sm
  FROM logs
),
standardized AS (
  SELECT customerid, log_recency, log_frequency, log_monetary,
         CASE WHEN sr = 0 THEN 0.0 ELSE (log_recency - mr) / sr END AS z_recency,
         CASE WHEN sf = 0 THEN 0.0 ELSE (log_frequency - mf) / sf END AS z_frequency,
         CASE WHEN sm = 0 THEN 0.0 ELSE (log_monetary - mm) / sm END AS z_monetary
  FROM logs, stats
)"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {STANDARDIZE_CTE_SQL}
SELECT * FROM standardized
"""

ASSIGN_CLUSTERS_CTE_SQL = f"""
{STANDARDIZE_CTE_SQL},
dist AS (
  SELECT customerid,
         sqrt(power(z_recency - 1, 2) + power(z_frequency + 1, 2) + power(z_monetary + 1, 2)) AS d0,
         sqrt(power(z_recency, 2) + power(z_frequency, 2) + power(z_monetary, 2)) AS d1,
         sqrt(power(z_recency + 1, 2) + power(z_frequency - 1, 2) + power(z_monetary - 1, 2)) AS d2
  FROM standardized
),
assigned AS (
  SELECT customerid,
         CAST(CASE WHEN d0 <= least(d1, d2) THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
         least(d0, d1, d2) AS distance
  FROM dist
)"""

ASSIGN_CLUSTERS_SQL = f"""
WITH {ASSIGN_CLUSTERS_CTE_SQL}
SELECT customerid, cluster,
       CASE cluster WHEN 0 THEN 'Casual' WHEN 1 THEN 'Loyal' WHEN 2 THEN 'VIP' ELSE 'Unknown' END AS segment,
       distance
FROM assigned
"""

SEGMENT_PROFILE_SQL = f"""
WITH {ASSIGN_CLUSTERS_CTE_SQL}
SELECT a.cluster,
       CASE a.cluster WHEN 0 THEN 'Casual' WHEN 1 THEN 'Loyal' WHEN 2 THEN 'VIP' ELSE 'Unknown' END AS segment,
       CAST(count(*) AS BIGINT) AS customers,
       avg(r.recency) AS mean_recency, avg(r.frequency) AS mean_frequency,
       avg(r.monetary) AS mean_monetary, sum(r.monetary) AS total_monetary
FROM assigned a JOIN rfm r USING (customerid)
GROUP BY a.cluster
"""

HIGH_SPEND_TAIL_SQL = f"""
WITH {CLV_TRAINING_WITH_LAPSED_CTE_SQL}
SELECT 'monetary' AS measure, customerid, monetary AS value FROM training WHERE monetary > 10000
UNION ALL
SELECT 'target_monetary' AS measure, customerid, target_monetary AS value FROM training WHERE target_monetary > 10000
"""

SPEND_HISTOGRAM_SQL = f"""
WITH {CLV_TRAINING_WITH_LAPSED_CTE_SQL},
tail AS (SELECT target_monetary AS x FROM training WHERE target_monetary > 10000),
mm AS (SELECT min(x) AS mn, max(x) AS mx FROM tail),
edges AS (
  SELECT CASE WHEN mn IS NULL THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mx IS NULL THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM mm
),
bins AS (
  SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 100) AS lower,
         CASE WHEN b = 100 THEN hi ELSE lo + b * ((hi - lo) / 100) END AS upper
  FROM edges, range(1, 101) t(b)
)
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM tail
             WHERE x >= lower AND (x < upper OR (bin = 100 AND x <= upper))) AS BIGINT) AS rows
FROM bins
"""

_DESCRIBE_COLUMNS = ("customerid", "frequency", "recency", "monetary", "target_monetary")


def _describe_sql() -> str:
    parts = []
    for c in _DESCRIBE_COLUMNS:
        parts.append(f"""
  SELECT '{c}' AS col,
         CAST(count({c}) AS DOUBLE) AS count_, CAST(count(*) - count({c}) AS DOUBLE) AS null_count,
         avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std,
         CAST(min({c}) AS DOUBLE) AS min_, CAST(max({c}) AS DOUBLE) AS max_,
         (SELECT CAST(v AS DOUBLE) FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) - 1 AS pos
                 FROM training WHERE {c} IS NOT NULL) s
          WHERE pos = CAST(floor(0.25 * (count({c}) - 1) + 0.5) AS BIGINT)) AS q25,
         (SELECT CAST(v AS DOUBLE) FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) - 1 AS pos
                 FROM training WHERE {c} IS NOT NULL) s
          WHERE pos = CAST(floor(0.5 * (count({c}) - 1) + 0.5) AS BIGINT)) AS q50,
         (SELECT CAST(v AS DOUBLE) FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) - 1 AS pos
                 FROM training WHERE {c} IS NOT NULL) s
          WHERE pos = CAST(floor(0.75 * (count({c}) - 1) + 0.5) AS BIGINT)) AS q75
  FROM training""")
    stats = [("count", "count_"), ("null_count", "null_count"), ("mean", "mean"), ("std", "std"),
             ("min", "min_"), ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max_")]
    unions = "\n  UNION ALL ".join(
        f"SELECT '{name}' AS statistic, " + ", ".join(
            f"max({field}) FILTER (WHERE col = '{c}') AS {c}" for c in _DESCRIBE_COLUMNS)
        + " FROM per_column" for name, field in stats)
    return (f"WITH {CLV_TRAINING_WITH_LAPSED_CTE_SQL},\nper_column AS ({' UNION ALL '.join(parts)}\n)\n"
            f"{unions}\n")


DESCRIBE_COLUMNS_SQL = _describe_sql()
