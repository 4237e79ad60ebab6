"""Column expressions: parsing of hand-typed cells, money formatting, labels, elapsed days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    decimal_text,
    elapsed_days,
    format_spend,
    integer_text,
    number_text,
    parse_invoice_date,
    segment_label,
)
from basketlens.operators.cleaning import clean_lines
from basketlens.schemas import INVOICE_LINES


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_invoice_date(spark):
    cells = [" 2/1/2021 7:30 ", "02/01/2021 07:30", "2022-02-28 10:00:00", "13/45/2022 9:00",
             "2022-02-30 10:00:00", "n/a", "", None, "2/29/2024 0:00"]
    got = [r[0] for r in one_column(spark, cells, "s string").select(parse_invoice_date("s")).collect()]
    assert got == [dt.datetime(2021, 2, 1, 7, 30), dt.datetime(2021, 2, 1, 7, 30),
                   dt.datetime(2022, 2, 28, 10, 0), None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 0, 0)]


def test_number_cells(spark):
    cells = ["12", " 3", "12 ", "x", "1.5", "1e3", "--", None, "-4"]
    df = one_column(spark, cells, "s string")
    assert [r[0] for r in df.select(integer_text("s")).collect()] == [12, 3, 12, None, None, None, None, None, -4]
    prices = ["1.25", "1,25", "£2.10", " 0.85", ".5", "2.", "1e3", None]
    got = [r[0] for r in one_column(spark, prices, "s string").select(decimal_text("s")).collect()]
    assert got == [1.25, None, None, 0.85, 0.5, 2.0, None, None]
    ids = ["17850.0", "1e3", " 5 ", "abc"]
    assert [r[0] for r in one_column(spark, ids, "s string").select(number_text("s")).collect()] == \
        [17850.0, 1000.0, 5.0, None]


def test_format_spend(spark):
    values = [1400.2, 1.015, 12.0, 12345678.9, 0.1, 99.999, 0.004, 1e16]
    got = [r[0] for r in one_column(spark, values, "x double").select(format_spend("x")).collect()]
    assert got == ["1400.2£", "1.01£", "12.0£", "12345678.9£", "0.1£", "100.0£", "0.0£",
                   "10000000000000000.0£"]


def test_segment_label(spark):
    got = [r[0] for r in one_column(spark, [0, 1, 2, 3, None], "c int").select(segment_label("c")).collect()]
    assert got == ["Casual", "Loyal", "VIP", "Unknown", "Unknown"]


def test_elapsed_days_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 1, 10, 18), dt.datetime(2011, 1, 11, 9)),
                                (dt.datetime(2011, 1, 1, 9), dt.datetime(2011, 1, 3, 9)),
                                (dt.datetime(2011, 1, 8, 12), dt.datetime(2011, 1, 8, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, 2, 0]
    assert df.select(F.lit(1)).count() == 3


def test_bad_invoice_number_fails_also_where_the_number_is_unused(spark):
    # Made-up lines; the second number is no integer.
    lines = spark.createDataFrame([(n, "10", "plate", 1, dt.datetime(2011, 1, 1), 1.0, 1.0, "UK", "past") for n in ("1", "c12")],
                                  INVOICE_LINES)
    assert clean_lines(lines.where("invoiceno = '1'")).select("quantity").count() == 1
    with pytest.raises(Exception, match="c12"):
        clean_lines(lines).select("quantity").collect()
    flagged = lines.withColumn("invoiceno", F.lit("C12"))
    assert clean_lines(flagged).select("quantity").collect() == []
