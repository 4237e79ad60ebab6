"""Bootstrap, daily and weekly jobs on made-up batches: missing day, repeats, late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.plans import jobs
from basketlens.plans.features import rfm_table
from basketlens.sources.warehouse import Warehouse

from tests.writes import record_partitioned_writes, write_plan


def made_up_lines(spark):
    # Made-up lines: 30 customers in the history, two daily batches, one late row.
    rows = []
    inv = 1000
    for c in range(1, 31):
        for k in range(1 + c % 4):
            inv += 1
            when = dt.datetime(2022, 1, 1 + (c * 7 + k * 3) % 28, 9 + c % 8)
            rows.append((str(inv), "10", "item", 1 + c % 5, when, 1.0 + c * 10 * (k + 1), float(c), "UK", "past"))
    rows.append(("5001", "10", "item", 2, dt.datetime(2022, 2, 3, 10), 5.0, 1.0, "UK", "2022-02-03"))
    rows.append(("5002", "11", "item", 1, dt.datetime(2022, 2, 3, 11), 7.5, 2.0, "UK", "2022-02-03"))
    # A late row: dated in January, arriving in the file of 4 February.
    rows.append(("5003", "12", "item", 3, dt.datetime(2022, 1, 20, 8), 4.0, 3.0, "UK", "2022-02-04"))
    rows.append(("5004", "12", "item", 1, dt.datetime(2022, 2, 4, 8), 4.0, None, "UK", "2022-02-04"))
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


@pytest.fixture()
def setup(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, scratch)
    jobs.bootstrap(warehouse, lines, dt.date(2022, 1, 31))
    return lines, warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bootstrap_scores_every_customer(setup):
    lines, warehouse = setup
    insights = warehouse.insights.read()
    assert insights.count() == 30
    assert warehouse.transactions().select("batch_name").distinct().collect()[0][0] == "past"


def test_daily_without_batch_changes_nothing(setup):
    lines, warehouse = setup
    before = rows(warehouse.read_latest("rfm_data"))
    models = warehouse.latest_model("segments")
    out = jobs.daily(warehouse, lines, dt.date(2022, 2, 1))
    assert out.count() == 0
    assert rows(warehouse.read_latest("rfm_data")) == before
    assert warehouse.latest_model("segments") == models


def test_daily_twice_equals_once(setup):
    lines, warehouse = setup
    models = warehouse.latest_model("clv")
    first = rows(jobs.daily(warehouse, lines, dt.date(2022, 2, 3)))
    rfm_once = rows(warehouse.read_latest("rfm_data"))
    second = rows(jobs.daily(warehouse, lines, dt.date(2022, 2, 3)))
    assert first == second and len(first) == 30
    assert rows(warehouse.read_latest("rfm_data")) == rfm_once
    assert warehouse.latest_model("clv") == models
    snapshots = warehouse.insights.read()
    assert snapshots.where(F.col("run_date") == dt.date(2022, 2, 3)).count() == 30
    assert snapshots.where(F.col("run_date") == dt.date(2022, 1, 31)).count() == 30


def test_late_row_counts_and_anchor_moves(setup):
    lines, warehouse = setup
    jobs.daily(warehouse, lines, dt.date(2022, 2, 3))
    jobs.daily(warehouse, lines, dt.date(2022, 2, 4))
    got = {r.customerid: r for r in warehouse.read_latest("rfm_data").collect()}
    expected = {r.customerid: r for r in rfm.customer_rfm(clean_lines(lines)).collect()}
    assert got == expected


def test_weekly_without_batch_retrains(setup):
    lines, warehouse = setup
    before = rows(warehouse.read_latest("rfm_data"))
    old = warehouse.latest_model("clv")
    out = jobs.weekly(warehouse, lines, dt.date(2022, 2, 6))
    assert out.count() == 30
    assert rows(warehouse.read_latest("rfm_data")) == before
    assert warehouse.latest_model("clv") != old


def test_replay_with_restarts(spark, scratch):
    lines = made_up_lines(spark)
    schedule = spark.createDataFrame([
        (dt.date(2022, 1, 31), "bootstrap", 1), (dt.date(2022, 2, 3), "daily", 1),
        (dt.date(2022, 2, 3), "daily", 2), (dt.date(2022, 2, 4), "daily", 1),
        (dt.date(2022, 2, 6), "weekly", 1), (dt.date(2022, 2, 6), "daily", 1)], schemas.RUN_DATES)
    final = jobs.replay(Warehouse(spark, scratch), lines, schedule)
    expected = rfm.customer_rfm(clean_lines(lines))
    assert rows(final) == rows(expected)


def test_daily_without_models_writes_nothing(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, scratch)
    from basketlens.sources.warehouse import ModelNotFoundError
    with pytest.raises(ModelNotFoundError):
        jobs.daily(warehouse, lines, dt.date(2022, 2, 3))
    assert warehouse.transactions().count() == 0


def test_versions_are_ordered(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    df = spark.range(3)
    paths = [warehouse.publish("t", df.where(F.col("id") <= i)) for i in range(3)]
    assert warehouse.latest_version("t") == paths[-1]
    assert warehouse.read_latest("t").count() == 3


def test_loading_a_batch_twice_equals_once(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, scratch)
    day = clean_lines(lines.where(F.col("batch_name") == "2022-02-03"))
    warehouse.load_batches(clean_lines(lines.where(F.col("batch_name") == "past")), ["past"])
    warehouse.load_batches(day, ["2022-02-03"])
    once = rows(warehouse.transactions())
    warehouse.load_batches(day, ["2022-02-03"])
    assert rows(warehouse.transactions()) == once
    assert rows(warehouse.invoice_totals().groupBy("batch_name").count()) == \
        rows(warehouse.transactions().groupBy("batch_name").agg(F.countDistinct("customerid", "invoiceno")))


def test_uncommitted_version_is_ignored(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    done = warehouse.publish("t", spark.range(2))
    # A newer version folder without its marker, as a failed write would leave it.
    spark.range(5).write.parquet(warehouse.new_version("t"))
    assert warehouse.latest_version("t") == done
    assert warehouse.read_latest("t").count() == 2
    newer = warehouse.publish("t", spark.range(3))
    assert warehouse.latest_version("t") == newer


def test_rfm_report_stores_the_table(spark, data_root):
    stored = jobs.rfm_data_table(spark, f"{data_root}/sf0.001")
    assert all("/rfm_data/v" in f for f in stored.inputFiles()) and stored.count() > 0
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rfm_table(spark, f"{data_root}/sf0.001").collect()))


def test_stored_customers_are_scored_by_many_tasks(spark, models, scratch):
    spark.range(1000).selectExpr("id AS customerid", "id % 90 AS recency", "id % 7 + 1 AS frequency", "id + 0.5D AS monetary") \
        .coalesce(1).write.parquet(f"{scratch}/rfm")
    stored = spark.read.parquet(f"{scratch}/rfm")
    scored = jobs._score(*models, stored)
    assert scored.select(F.spark_partition_id()).distinct().count() > 8
    assert rows(scored) == rows(jobs.score_customers(*models, stored))


def test_history_is_written_by_the_tasks_that_read_it(spark, scratch):
    lines = made_up_lines(spark).where("batch_name = 'past'").repartition(3)
    warehouse = Warehouse(spark, scratch)
    warehouse.replace_transactions(clean_lines(lines), ["past"], large=["past"])
    stored = warehouse.transactions()
    assert len(stored.inputFiles()) == 3
    assert rows(stored.drop("batch_name")) == rows(clean_lines(lines).select(*stored.columns).drop("batch_name"))


def test_bootstrap_stores_the_history_without_a_sort(spark, scratch, monkeypatch):
    written = record_partitioned_writes(monkeypatch)
    jobs.bootstrap(Warehouse(spark, f"{scratch}/warehouse"), made_up_lines(spark), dt.date(2022, 1, 31))
    lines = [df for df in written if "stockcode" in df.columns]
    plans = [write_plan(spark, df, "batch_name", f"{scratch}/partitioned") for df in lines]
    assert plans and not any("Sort " in plan for plan in plans)
