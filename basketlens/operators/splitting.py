"""From the raw text export to typed lines split into a history side and daily files.

Parsing is lenient: a cell that does not fit its type becomes null and its row
stays. Times are ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` with blanks around
ignored; anything else, impossible dates included, is null. The split point is
the latest parsed time minus 30 days: lines at or before it form the history
(``past``), later ones are named by their day (``YYYY-MM-DD``). Lines without a
time belong to neither side. No cleaning happens here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import decimal_text, integer_text, number_text, parse_invoice_date
from basketlens.operators.cleaning import lowercase_columns

HOLDOUT_DAYS = 30
HISTORY = "past"


def parse_export(raw: DataFrame) -> DataFrame:
    """Type the text columns of the export; text columns stay as they are."""
    raw = lowercase_columns(raw)
    return raw.select(
        F.col("invoiceno").cast("string").alias("invoiceno"),
        F.col("stockcode").cast("string").alias("stockcode"),
        F.col("description").cast("string").alias("description"),
        integer_text("quantity").alias("quantity"),
        parse_invoice_date("invoicedate").alias("invoicedate"),
        decimal_text("unitprice").alias("unitprice"),
        number_text("customerid").alias("customerid"),
        F.col("country").cast("string").alias("country"),
    )


def holdout_split(typed: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``file``: 'past' up to the latest time minus ``days``, else the line's day."""
    latest = typed.agg(F.max("invoicedate")).scalar()
    split_at = latest - F.make_dt_interval(F.lit(days))
    return (typed.where(F.col("invoicedate").isNotNull())
            .withColumn("file", F.when(F.col("invoicedate") <= split_at, F.lit(HISTORY))
                        .otherwise(F.date_format("invoicedate", "yyyy-MM-dd"))))


def distinct_days(split: DataFrame) -> DataFrame:
    """The days that have a daily file, earliest first."""
    return (split.where(F.col("file") != HISTORY).select(F.to_date("file").alias("day"))
            .distinct().orderBy("day"))


def daily_files(split: DataFrame) -> DataFrame:
    """One row per daily file: its day and number of lines, earliest first."""
    return (split.where(F.col("file") != HISTORY).groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.to_date("file").alias("day"), "lines").orderBy("day"))
