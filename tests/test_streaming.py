"""Streams equal their batch results, across a stop and a restart."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from basketlens.operators import rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.requests import score_requests
from basketlens.sources.warehouse import Warehouse
from basketlens.streaming.ingest import run_ingest
from basketlens.streaming.scoring import run_scoring

from tests.test_jobs import made_up_lines
from tests.test_requests import BODIES, requests_df


def land(df, path):
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def test_ingest_stream_equals_batch_across_restart(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    checkpoint = f"{scratch}/checkpoint"
    land(lines.where(F.col("batch_name") == "past"), f"{scratch}/landing/past")
    first = run_ingest(spark, f"{scratch}/landing/*", warehouse, checkpoint)
    assert sorted(tuple(r) for r in first.collect()) == sorted(
        tuple(r) for r in rfm.customer_rfm(clean_lines(lines.where(F.col("batch_name") == "past"))).collect())
    for day in ("2022-02-03", "2022-02-04"):
        land(lines.where(F.col("batch_name") == day), f"{scratch}/landing/{day}")
    final = run_ingest(spark, f"{scratch}/landing/*", warehouse, checkpoint)
    expected = rfm.customer_rfm(clean_lines(lines))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expected.collect())
    # The restart resumed after the committed batch: no batch was loaded twice.
    assert warehouse.transactions().count() == clean_lines(lines).count()


def test_scoring_stream_equals_batch(spark, scratch, models):
    requests = requests_df(spark, [b for b, _ in BODIES] * 3)
    half = dt.datetime(2023, 1, 1, 0, 20)
    land(requests.where(F.col("received_at") < half), f"{scratch}/landing/a")
    out = (f"{scratch}/responses", f"{scratch}/rejects", f"{scratch}/checkpoint")
    run_scoring(spark, f"{scratch}/landing/*", *models, *out)
    land(requests.where(F.col("received_at") >= half), f"{scratch}/landing/b")
    streamed = run_scoring(spark, f"{scratch}/landing/*", *models, *out)
    batch, _ = score_requests(requests, *models)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_ingest_stream_reads_csv_files(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for name in ("past", "2022-02-03"):
        (lines.where(F.col("batch_name") == name).coalesce(1).write
         .option("header", "true").option("escape", '"').csv(f"{scratch}/landing/{name}"))
    final = run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint", file_format="csv")
    loaded = lines.where(F.col("batch_name").isin("past", "2022-02-03"))
    assert sorted(tuple(r) for r in final.collect()) == sorted(
        tuple(r) for r in rfm.customer_rfm(clean_lines(loaded)).collect())


def test_ingest_adds_up_a_batch_in_several_files(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    history = lines.where(F.col("batch_name") == "past")
    halves = history.withColumn("half", F.abs(F.hash("invoiceno", "stockcode")) % 2)
    halves.where("half = 0").drop("half").repartition(2).write.parquet(f"{scratch}/landing/past-1")
    run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint", bytes_per_batch=1)
    halves.where("half = 1").drop("half").repartition(2).write.parquet(f"{scratch}/landing/past-2")
    final = run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint", bytes_per_batch=1)
    assert warehouse.transactions().count() == clean_lines(history).count()
    assert sorted(tuple(r) for r in final.collect()) == sorted(
        tuple(r) for r in rfm.customer_rfm(clean_lines(history)).collect())
    # A batch job's load of the whole batch replaces all its parts.
    warehouse.load_batches(clean_lines(history), ["past"])
    assert warehouse.transactions().count() == clean_lines(history).count()


def test_second_scoring_stream_adds_its_responses(spark, scratch, models):
    requests = requests_df(spark, [b for b, _ in BODIES])
    land(requests, f"{scratch}/landing/a")
    out = (f"{scratch}/responses", f"{scratch}/rejects")
    once = run_scoring(spark, f"{scratch}/landing/*", *models, *out, f"{scratch}/checkpoint-1").count()
    assert once == run_scoring(spark, f"{scratch}/landing/*", *models, *out, f"{scratch}/checkpoint-1").count()
    assert 2 * once == run_scoring(spark, f"{scratch}/landing/*", *models, *out, f"{scratch}/checkpoint-2").count()


def test_many_small_request_files_are_scored_together(spark, scratch, models):
    requests_df(spark, [b for b, _ in BODIES]).repartition(12).write.parquet(f"{scratch}/landing/a")
    run_scoring(spark, f"{scratch}/landing/*", *models, f"{scratch}/responses", f"{scratch}/rejects", f"{scratch}/checkpoint")
    assert len(list(Path(f"{scratch}/checkpoint/commits").glob("[0-9]*"))) == 1


def test_ingest_notices_loads_of_other_jobs(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    land(lines.where("batch_name = 'past'"), f"{scratch}/landing/past")
    run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint")
    # A batch job takes customer 5 out of the history, whom the next files don't mention.
    history = lines.where("batch_name = 'past' AND customerid <> 5")
    warehouse.load_batches(clean_lines(history), ["past"])
    for day in ("2022-02-03", "2022-02-04"):
        land(lines.where(F.col("batch_name") == day), f"{scratch}/landing/{day}")
        final = run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint")
    expected = rfm.customer_rfm(clean_lines(history.unionByName(lines.where("batch_name <> 'past'"))))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expected.collect())


def test_ingest_writes_a_large_batch_where_it_is_read(spark, scratch):
    lines = made_up_lines(spark)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    lines.where(F.col("batch_name") == "past").repartition(3).write.parquet(f"{scratch}/landing/past")
    land(lines.where(F.col("batch_name") != "past"), f"{scratch}/landing/days")
    final = run_ingest(spark, f"{scratch}/landing/*", warehouse, f"{scratch}/checkpoint")
    stored = warehouse.transactions()
    files = [f.split("batch_name=")[1].split("/")[0] for f in stored.inputFiles()]
    assert (files.count("past"), files.count("2022-02-03"), files.count("2022-02-04")) == (3, 1, 1)
    assert sorted(map(str, stored.collect())) == sorted(map(str, clean_lines(lines).select(*stored.columns).collect()))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, rfm.customer_rfm(clean_lines(lines)).collect()))
