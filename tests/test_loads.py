"""Append-only load tables: newest load per value wins, resets hide older loads."""

import pytest
from pyspark.sql import types as T

from basketlens.sources.loads import LoadLog, MergedMeanwhileError

from tests.writes import record_partitioned_writes, write_plan

SCHEMA = T.StructType([T.StructField("x", T.LongType()), T.StructField("batch_name", T.StringType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_load_per_value_wins(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    assert log.read().count() == 0
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    log.append(spark.createDataFrame([(10, "a")], SCHEMA))
    assert rows(log.read()) == [(2, "b"), (10, "a")]
    # The same load again changes nothing.
    log.append(spark.createDataFrame([(10, "a")], SCHEMA))
    assert rows(log.read()) == [(2, "b"), (10, "a")]


def test_emptied_value_still_supersedes(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    log.append(spark.createDataFrame([], SCHEMA), ["a"])
    assert rows(log.read()) == [(2, "b")]


def test_reset_hides_older_loads(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    log.append(spark.createDataFrame([(3, "c")], SCHEMA), reset=True)
    log.append(spark.createDataFrame([(4, "a")], SCHEMA))
    assert rows(log.read()) == [(3, "c"), (4, "a")]


def test_uncommitted_load_is_invisible(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    log.append(spark.createDataFrame([(1, "a")], SCHEMA))
    # A load folder without its marker, as a failed write would leave it.
    spark.createDataFrame([(9, "a")], SCHEMA).write.partitionBy("batch_name").parquet(f"{scratch}/t/volume=0/load=0000000002")
    assert rows(log.read()) == [(1, "a")]
    log.append(spark.createDataFrame([(5, "a")], SCHEMA))
    assert rows(log.read()) == [(5, "a")]


def test_parts_add_up_until_a_whole_load(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    for part, x in (("p", 1), ("q", 2), ("p", 3)):
        log.append(spark.createDataFrame([(x, "a")], SCHEMA), part=part)
    assert rows(log.read()) == [(2, "a"), (3, "a")]
    log.append(spark.createDataFrame([(9, "a")], SCHEMA))
    assert rows(log.read()) == [(9, "a")]


def test_derived_table_is_committed_with_its_load(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    double = {"double": lambda df: df.selectExpr("x * 2 AS x", "batch_name")}
    log.append(spark.createDataFrame([(1, "a")], SCHEMA), derived=double)

    def stopped(df):
        raise KeyboardInterrupt

    try:
        log.append(spark.createDataFrame([(5, "a")], SCHEMA), derived={"double": stopped})
    except KeyboardInterrupt:
        pass
    log.append(spark.createDataFrame([(7, "b")], SCHEMA), derived=double)
    assert rows(log.read()) == [(1, "a"), (7, "b")]
    assert rows(log.read("double", SCHEMA)) == [(2, "a"), (14, "b")]


def test_merged_parts_stay_in_few_folders(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA, merge_after=4)
    double = {"double": lambda df: df.selectExpr("x * 2 AS x", "batch_name")}
    log.append(spark.createDataFrame([(-1, "old")], SCHEMA), derived=double)
    for step in range(13):
        load = spark.createDataFrame([(step, "a"), (step, "b")], SCHEMA)
        log.append(load, part=f"stream-{step}", derived=double)
        log.append(load, part=f"stream-{step}", derived=double)  # repeated after a restart
        assert len(log.current_paths()) <= 1 + 2 * 4
    expected = [(-1, "old"), *((step, value) for step in range(13) for value in "ab")]
    assert rows(log.read()) == sorted(expected)
    assert rows(log.read("double", SCHEMA)) == sorted((2 * x, value) for x, value in expected)
    # A whole load still replaces all parts, and a reset everything.
    log.append(spark.createDataFrame([(5, "a")], SCHEMA), derived=double)
    assert rows(log.read().where("batch_name <> 'b'")) == [(-1, "old"), (5, "a")]
    log.append(spark.createDataFrame([(6, "c")], SCHEMA), reset=True, derived=double)
    assert rows(log.read()) == [(6, "c")]


def test_stopped_merge_changes_nothing(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    for part in ("p-1", "p-2", "q-1"):
        log.append(spark.createDataFrame([(1, "a")], SCHEMA), part=part)

    def stopped(df):
        raise KeyboardInterrupt

    for _ in range(2):
        try:
            log.merge({"double": stopped})
        except KeyboardInterrupt:
            pass
        assert log.read().count() == 3
    log.append(spark.createDataFrame([(1, "a")], SCHEMA), part="q-2")
    log.merge()
    assert log.read().count() == 4 and len(log.current_paths()) == 1


def test_load_written_during_a_merge_is_refused(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    log.append(spark.createDataFrame([(1, "a")], SCHEMA))

    def merging(df):
        log.merge()
        return df

    with pytest.raises(MergedMeanwhileError):
        log.append(spark.createDataFrame([(2, "b")], SCHEMA), derived={"copy": merging})
    log.append(spark.createDataFrame([(2, "b")], SCHEMA))
    assert rows(log.read()) == [(1, "a"), (2, "b")]


def test_large_values_are_written_where_they_are_read(spark, scratch):
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    table = spark.range(0, 400, 1, 4).selectExpr("id AS x", "CASE WHEN id % 100 > 1 THEN 'a' WHEN id % 100 = 1 THEN 'b' END AS batch_name")
    log.append(table, large=["a"])
    assert rows(log.read().where("batch_name IS NOT NULL")) == rows(table.where("batch_name IS NOT NULL"))
    assert log.read().count() == 400
    files = [f.split("batch_name=")[1].split("/")[0] for f in log.read().inputFiles()]
    assert (files.count("a"), files.count("b")) == (4, 1)


def test_large_values_are_written_without_a_sort(spark, scratch, monkeypatch):
    written = record_partitioned_writes(monkeypatch)
    table = spark.range(40).selectExpr("id AS x", "IF(id < 30, 'a', 'b') AS batch_name")
    sums = {"sums": lambda df: df.groupBy("batch_name").agg({"x": "sum"}).toDF("batch_name", "x").select("x", "batch_name")}
    log = LoadLog(spark, f"{scratch}/t", "batch_name", SCHEMA)
    log.append(table, ["a", "b"], large=["a", "b"], derived=sums)
    assert rows(log.read()) == rows(table)
    assert rows(log.read("sums", SCHEMA)) == [(345, "b"), (435, "a")]
    plans = [write_plan(spark, df, "batch_name", f"{scratch}/partitioned") for df in written]
    assert plans and not any("Sort " in plan for plan in plans)


def test_large_values_leave_nulls_and_empty_names_as_they_are(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, ""), (3, None), (None, "b c=1/%"), (4, "b")], SCHEMA)
    double = {"double": lambda df: df.selectExpr("x * 2 AS x", "batch_name")}
    found = []
    for name, large in (("some", ["a", "", "b c=1/%", "a"]), ("none", None)):
        log = LoadLog(spark, f"{scratch}/{name}", "batch_name", SCHEMA)
        log.append(table, derived=double, large=large)
        found.append([sorted(map(str, df.collect())) for df in (log.read(), log.read("double", SCHEMA))])
    assert found[0] == found[1] and len(found[0][0]) == 6
