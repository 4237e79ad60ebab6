"""Scheduled jobs: bootstrap, daily refresh, weekly retraining, and a replay of a schedule.

* **bootstrap** loads the history batch ``past`` as the whole transactions table,
  builds RFM, fits and saves both models, scores every customer and replaces the
  insights.
* **daily** loads the run date's batch if there is one (replacing an earlier load
  of it), rebuilds RFM over everything stored, scores every customer with the
  stored models and writes a snapshot for the run date. Without a batch it does
  nothing.
* **weekly** loads the run date's batch if there is one, then refits and saves
  both models on everything stored, rescores and replaces the insights.

Every step is idempotent: a newer load of a batch supersedes the older one, a
snapshot supersedes the earlier one of its run date, and models and tables are
published as new versions. A run that was stopped can therefore simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.operators import clv, forest, rfm, segmentation
from basketlens.operators.cleaning import clean_lines, select_batches
from basketlens.plans.features import rfm_table
from basketlens.plans.modeling import load_model, save_model, score_customers
from basketlens.session import fresh_dir, materialize
from basketlens.sources.files import read_invoice_lines, read_table
from basketlens.sources.loads import large_values
from basketlens.sources.warehouse import Warehouse

HISTORY_BATCH = "past"

SNAPSHOT = T.StructType([T.StructField("run_date", T.DateType()), *schemas.CUSTOMER_INSIGHTS.fields])


def _batch_name(run_date: dt.date) -> str:
    return run_date.isoformat()


def _refresh_rfm(warehouse: Warehouse) -> DataFrame:
    """Rebuild RFM over every stored batch, publish it, and return the published table."""
    table = rfm.rfm_from_invoice_totals(warehouse.invoice_totals())
    warehouse.publish("rfm_data", table)
    return warehouse.read_latest("rfm_data", schemas.RFM)


def _current_rfm(warehouse: Warehouse) -> DataFrame:
    stored = warehouse.read_latest("rfm_data", schemas.RFM)
    return stored if stored is not None else _refresh_rfm(warehouse)


def _fit_and_save(warehouse: Warehouse, rfm_rows: DataFrame) -> None:
    segment_model = segmentation.fit_segment_model(rfm_rows)
    training = materialize(clv.training_set_from_totals(warehouse.invoice_totals()))
    spend_model = forest.fit_spend_model(training)
    save_model(warehouse, "segments", segment_model)
    save_model(warehouse, "clv", spend_model)


def _score(segment_model: PipelineModel, spend_model: PipelineModel, rfm_rows: DataFrame) -> DataFrame:
    """Every customer scored, in as many tasks as the cluster can run.

    The stored RFM table is a few small files, while a forest takes far longer for a row than reading it.
    """
    tasks = max(segmentation.FIT_PARTITIONS, 2 * rfm_rows.sparkSession.sparkContext.defaultParallelism)
    return score_customers(segment_model, spend_model, rfm_rows.repartition(tasks, "customerid"))


def _publish_insights(warehouse: Warehouse, rfm_rows: DataFrame, run_date: dt.date) -> DataFrame:
    """Score with the stored models and replace the insights with one snapshot."""
    scored = _score(load_model(warehouse, "segments"), load_model(warehouse, "clv"), rfm_rows)
    return warehouse.replace_insights(scored, run_date).select(*schemas.CUSTOMER_INSIGHTS.fieldNames())


def _day_batch(lines: DataFrame, run_date: dt.date,
               available: set[str] | None = None) -> DataFrame | None:
    """The run date's batch in the source, or None when the source has none.

    ``available``, when given, names the batches the source holds, so the source
    need not be probed.
    """
    name = _batch_name(run_date)
    day = select_batches(lines, [name])
    if available is not None:
        return day if name in available else None
    return None if day.isEmpty() else day


def _load_day(warehouse: Warehouse, lines: DataFrame, run_date: dt.date,
              available: set[str] | None = None) -> bool:
    """Load the run date's batch if the source has one; True when something was loaded."""
    day = _day_batch(lines, run_date, available)
    if day is None:
        return False
    warehouse.load_batches(clean_lines(day), [_batch_name(run_date)])
    return True


def bootstrap(warehouse: Warehouse, lines: DataFrame, run_date: dt.date,
              available: set[str] | None = None) -> DataFrame:
    """First full run from the history batch; returns the new insights.

    ``available`` is accepted so that every job takes the same arguments in a replay.
    """
    warehouse.replace_transactions(clean_lines(select_batches(lines, [HISTORY_BATCH])), [HISTORY_BATCH],
                                   large=[HISTORY_BATCH])
    rfm_rows = _refresh_rfm(warehouse)
    _fit_and_save(warehouse, rfm_rows)
    return _publish_insights(warehouse, rfm_rows, run_date)


def daily(warehouse: Warehouse, lines: DataFrame, run_date: dt.date,
          available: set[str] | None = None) -> DataFrame:
    """Daily refresh; returns the run date's snapshot, empty when there was no batch."""
    spark = warehouse.spark
    day = _day_batch(lines, run_date, available)
    if day is None:
        return spark.createDataFrame([], SNAPSHOT)
    # Models are loaded before the batch, so a missing model fails before anything is written.
    segment_model = load_model(warehouse, "segments")
    spend_model = load_model(warehouse, "clv")
    warehouse.load_batches(clean_lines(day), [_batch_name(run_date)])
    rfm_rows = _refresh_rfm(warehouse)
    snapshots = warehouse.add_snapshot(_score(segment_model, spend_model, rfm_rows), run_date)
    return snapshots.where(F.col("run_date") == F.lit(run_date)).select(*SNAPSHOT.fieldNames())


def weekly(warehouse: Warehouse, lines: DataFrame, run_date: dt.date,
           available: set[str] | None = None) -> DataFrame:
    """Weekly retraining; returns the new insights."""
    rfm_rows = _refresh_rfm(warehouse) if _load_day(warehouse, lines, run_date, available) \
        else _current_rfm(warehouse)
    _fit_and_save(warehouse, rfm_rows)
    return _publish_insights(warehouse, rfm_rows, run_date)


JOBS = {"bootstrap": bootstrap, "daily": daily, "weekly": weekly}
JOB_ORDER = {"bootstrap": 0, "daily": 1, "weekly": 2}


def replay(warehouse: Warehouse, lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Run a schedule of (run_date, job, attempt) rows in date order; returns the final RFM.

    The schedule is a small control table; its rows are run one by one on the
    driver, each run being ordinary Spark jobs.
    """
    runs = sorted(((r.run_date, JOB_ORDER[r.job], r.attempt, r.job) for r in
                   schedule.select("run_date", "job", "attempt").collect()))
    # The batch names present in the source: one small aggregation instead of a
    # probe of the source for every run date.
    available = {r[0] for r in lines.select("batch_name").distinct().collect()}
    for run_date, _, _, job in runs:
        JOBS[job](warehouse, lines, run_date, available)
    return warehouse.read_latest("rfm_data", schemas.RFM)


# -- reports of one run each, over a data folder --

def _history_day(lines: DataFrame) -> dt.date:
    return (select_batches(lines, [HISTORY_BATCH])
            .agg(F.to_date(F.max("invoicedate"))).collect()[0][0])


def _first_daily_batch(lines: DataFrame) -> dt.date | None:
    row = lines.where(F.col("batch_name") != HISTORY_BATCH).agg(F.min("batch_name")).collect()[0][0]
    return dt.date.fromisoformat(row) if row else None


def _last_daily_batch(lines: DataFrame) -> dt.date | None:
    row = lines.where(F.col("batch_name") != HISTORY_BATCH).agg(F.max("batch_name")).collect()[0][0]
    return dt.date.fromisoformat(row) if row else None


def ingest_clean_table(spark: SparkSession, folder: str, batches: list[str] | None = None) -> DataFrame:
    """Clean the named batches (all by default) and store them; the stored transactions."""
    warehouse = Warehouse(spark, fresh_dir(spark, "ingest"))
    lines = read_invoice_lines(spark, folder)
    sizes = dict(select_batches(lines, batches or None).groupBy("batch_name").count().collect())
    batches = batches or list(sizes)
    warehouse.load_batches(clean_lines(select_batches(lines, batches)), batches, large=large_values(sizes))
    return warehouse.transactions()


def rfm_data_table(spark: SparkSession, folder: str) -> DataFrame:
    """RFM over every clean line, stored as the new ``rfm_data``; the stored table."""
    warehouse = Warehouse(spark, fresh_dir(spark, "rfm"))
    warehouse.publish("rfm_data", rfm_table(spark, folder))
    return warehouse.read_latest("rfm_data", schemas.RFM)


def bootstrap_run_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap from the history batch on its last day; the new insights."""
    lines = read_invoice_lines(spark, folder)
    warehouse = Warehouse(spark, fresh_dir(spark, "bootstrap"))
    return bootstrap(warehouse, lines, _history_day(lines))


def daily_run_table(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Bootstrap, then one daily run (default: the first daily batch); that day's snapshot."""
    lines = read_invoice_lines(spark, folder)
    warehouse = Warehouse(spark, fresh_dir(spark, "daily"))
    bootstrap(warehouse, lines, _history_day(lines))
    day = run_date or _first_daily_batch(lines) or _history_day(lines) + dt.timedelta(days=1)
    return daily(warehouse, lines, day)


def weekly_run_table(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Bootstrap, then one weekly run (default: the last daily batch); the new insights."""
    lines = read_invoice_lines(spark, folder)
    warehouse = Warehouse(spark, fresh_dir(spark, "weekly"))
    bootstrap(warehouse, lines, _history_day(lines))
    day = run_date or _last_daily_batch(lines) or _history_day(lines) + dt.timedelta(days=7)
    return weekly(warehouse, lines, day)


def scheduled_run_sequence_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's run schedule over its invoice lines; the final RFM table."""
    return _replay_folder(spark, folder)[1]


def _replay_folder(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, fresh_dir(spark, "schedule"))
    return warehouse, replay(warehouse, read_invoice_lines(spark, folder),
                             read_table(spark, folder, "run_dates", schemas.RUN_DATES))


def customer_insights_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's run schedule; every daily snapshot of the insights with its run date."""
    return _replay_folder(spark, folder)[0].insights_history().select(*SNAPSHOT.fieldNames())


def segment_transitions(history: DataFrame) -> DataFrame:
    """Customers by segment in one snapshot and in the next, over all pairs of snapshots in a row.

    A customer stays in every snapshot after the first one, so its previous row is
    its place in the previous snapshot.
    """
    earlier = F.lag("segment").over(Window.partitionBy("customerid").orderBy("run_date"))
    return (history.select(earlier.alias("from_segment"), F.col("segment").alias("to_segment"))
            .where(F.col("from_segment").isNotNull())
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def segment_transitions_table(spark: SparkSession, folder: str) -> DataFrame:
    """How customers moved between segments over the folder's run schedule."""
    return segment_transitions(customer_insights_history_table(spark, folder))


# -- the final RFM of a replay in SQL (DuckDB dialect) --

SCHEDULED_RFM_SQL = """
WITH loaded AS (
  SELECT 'past' AS batch_name
  UNION
  SELECT strftime(run_date, '%Y-%m-%d') FROM run_dates WHERE job IN ('daily', 'weekly')
),
invoice_lines_loaded AS (
  SELECT l.* FROM invoice_lines l JOIN loaded USING (batch_name)
),
clean AS (
  SELECT CAST(invoiceno AS INTEGER) AS invoiceno, quantity, invoicedate, unitprice,
         CAST(trunc(customerid) AS BIGINT) AS customerid
  FROM invoice_lines_loaded
  WHERE invoiceno IS NOT NULL AND invoiceno NOT LIKE '%A%' AND invoiceno NOT LIKE '%C%'
    AND quantity > 0 AND unitprice > 0
),
anchor AS (SELECT max(invoicedate) AS anchor FROM clean)
SELECT customerid,
       CAST((epoch_us(any_value(anchor)) - epoch_us(max(invoicedate))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(DISTINCT invoiceno) AS BIGINT) AS frequency,
       CAST(round(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(unitprice AS DECIMAL(18,6))), 2) AS DOUBLE) AS monetary
FROM clean, anchor
WHERE customerid IS NOT NULL
GROUP BY customerid
"""

INGEST_CLEAN_SQL = """
SELECT CAST(invoiceno AS INTEGER) AS invoiceno, stockcode, description, quantity, invoicedate, unitprice,
       CAST(trunc(customerid) AS BIGINT) AS customerid, country, batch_name
FROM invoice_lines
WHERE invoiceno IS NOT NULL AND invoiceno NOT LIKE '%A%' AND invoiceno NOT LIKE '%C%'
  AND quantity > 0 AND unitprice > 0
"""
