"""Export parsing, the 30-day split and the CSV files written for history and days."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.splitting import distinct_days, holdout_split, parse_export
from basketlens.plans.exports import prepare_history_and_days

# Made-up export rows as typed by hand, one per quirk.
EXPORT = [
    ("1", "10A", '7" frame, red', "2", "12/1/2010 8:26", "2.50", "17850.0", "UK"),
    ("2", "11", "trailing blank ", " 3", "2011-01-15 10:00:00", " 0.85", "17850.0", "UK"),
    ("3", "12", "bad quantity", "x", "1/10/2011 9:00", "1,25", None, "UK"),
    ("4", "13", "bad date", "1", "13/45/2011 9:00", "1.00", "1.0", "UK"),
    ("5", "14", "impossible date", "1", "2011-02-30 10:00:00", "1.00", "1.0", "UK"),
    ("6", "15", "no date", "1", None, "1.00", "1.0", "UK"),
    ("7", "16", "latest", "1e3", " 1/20/2011 12:00 ", "£2.10", "2.0", "UK"),
    ("7", "16", "latest", "1e3", " 1/20/2011 12:00 ", "£2.10", "2.0", "UK"),
]


def test_parse_and_split(spark):
    raw = spark.createDataFrame(EXPORT, schemas.EXPORT_LINES)
    split = holdout_split(parse_export(raw)).orderBy("invoiceno").collect()
    assert [r.invoiceno for r in split] == ["1", "2", "3", "7", "7"]
    assert [r.file for r in split] == ["past", "2011-01-15", "2011-01-10", "2011-01-20", "2011-01-20"]
    assert split[1].quantity == 3 and split[1].unitprice == 0.85 and split[1].description == "trailing blank "
    assert split[2].quantity is None and split[2].unitprice is None and split[2].customerid is None
    assert split[3].quantity is None and split[3].unitprice is None and split[3].customerid == 2.0
    days = [r.day for r in distinct_days(holdout_split(parse_export(raw))).collect()]
    assert days == [dt.date(2011, 1, 10), dt.date(2011, 1, 15), dt.date(2011, 1, 20)]


def test_files_round_trip(spark, scratch):
    raw = spark.createDataFrame(EXPORT, schemas.EXPORT_LINES)
    expected = sorted(tuple(r) for r in holdout_split(parse_export(raw)).collect())
    got = prepare_history_and_days(spark, raw, f"{scratch}/files")
    assert sorted(tuple(r) for r in got.collect()) == expected
    header = spark.read.text(f"{scratch}/files/file=past").first()[0]
    assert header.startswith("invoiceno,stockcode")
    past = spark.read.text(f"{scratch}/files/file=past").collect()
    assert any('"7"" frame, red"' in r[0] for r in past)


def test_line_breaks_survive_files(spark, scratch):
    texts = ["two\nlines", "\r\n", "a \\n b", "\ue001n", "\ue000", "", None, 'quote "\n", end\n', "\ue001\ue001en\n"]
    raw = spark.createDataFrame([(str(i), "1", text, "1", "1/20/2011 12:00", "1.00", None, text)
                                 for i, text in enumerate(texts)], schemas.EXPORT_LINES)
    got = prepare_history_and_days(spark, raw, f"{scratch}/files").orderBy("invoiceno").collect()
    assert [r.description for r in got] == [r.country for r in got] == texts
    # Each row is one line, so tasks can share a file.
    assert spark.read.text(f"{scratch}/files").where("value NOT LIKE 'invoiceno%'").count() == len(texts)


def test_no_parsed_time_writes_no_daily_folder(spark, scratch):
    # The latest line always falls after the split point, so the later side is
    # empty only when no line has a time; then no folder is written at all.
    raw = spark.createDataFrame([EXPORT[3], EXPORT[5]], schemas.EXPORT_LINES)
    split = holdout_split(parse_export(raw))
    assert split.count() == 0
    prepare_history_and_days(spark, raw, f"{scratch}/files")
    files = spark.read.text(f"{scratch}/files").select(F.input_file_name()).distinct().collect()
    assert not any("file=" in r[0] for r in files)


def test_strict_and_lenient_csv(spark, scratch):
    from basketlens.sources.files import read_csv_lenient, read_csv_strict
    # A made-up daily file with upper-case headers in another order and one bad quantity.
    text = ("InvoiceNo,Quantity,StockCode,Description,InvoiceDate,UnitPrice,CustomerID,Country\n"
            '1,2,10A,"7"" frame, red",2011-01-01T12:00:00,2.5,17850.0,UK\n'
            "2,x,11,plate,2011-01-02T12:00:00,1.0,,UK\n")
    path = f"{scratch}/day.csv"
    with open(path, "w") as fh:
        fh.write(text)
    lenient = read_csv_lenient(spark, path, schemas.LINE_FILE).orderBy("invoiceno").collect()
    assert [r.quantity for r in lenient] == [2, None]
    assert lenient[0].description == '7" frame, red' and lenient[0].customerid == 17850.0
    assert lenient[1].customerid is None
    with pytest.raises(Exception):
        read_csv_strict(spark, path, schemas.LINE_FILE).collect()
    good = read_csv_strict(spark, path, schemas.LINE_FILE).where("invoiceno = '1'")
    assert good.columns[:3] == ["invoiceno", "quantity", "stockcode"]


def test_empty_text_and_missing_text_stay_apart(spark, scratch):
    # Made-up export rows: an empty description, a missing one, and an empty country.
    rows = [("1", "10", "", "1", "1/10/2011 9:00", "1.00", "1.0", ""),
            ("2", "11", None, "1", "1/10/2011 9:00", "1.00", "1.0", None)]
    raw = spark.createDataFrame(rows, schemas.EXPORT_LINES)
    got = {r.invoiceno: (r.description, r.country)
           for r in prepare_history_and_days(spark, raw, f"{scratch}/files").collect()}
    assert got == {"1": ("", ""), "2": (None, None)}


def test_daily_files_are_ordered(spark):
    from basketlens.operators.splitting import daily_files
    raw = spark.createDataFrame(EXPORT, schemas.EXPORT_LINES)
    got = [(r.day, r.lines) for r in daily_files(holdout_split(parse_export(raw))).collect()]
    assert got == [(dt.date(2011, 1, 10), 1), (dt.date(2011, 1, 15), 1), (dt.date(2011, 1, 20), 2)]


def test_a_large_csv_is_shared_by_several_tasks(spark, scratch):
    from basketlens.sources.files import read_csv_strict, write_csv
    lines = spark.range(200).selectExpr("string(id) AS invoiceno", "'10A' AS stockcode", "'plate, \"red\"' AS description")
    write_csv(lines.coalesce(1), f"{scratch}/lines")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_csv_strict(spark, f"{scratch}/lines", lines.schema)
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
