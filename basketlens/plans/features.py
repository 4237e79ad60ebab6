"""Customer features over every clean invoice line of a data folder.

Each report reads ``<folder>/invoice_lines.parquet`` (all batches), cleans it,
and computes one table. The SQL constants beside them state the same results
in plain SQL over a view ``invoice_lines``, for checking the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import clv, rfm
from basketlens.operators.cleaning import clean_lines, select_batches
from basketlens.sources.files import read_invoice_lines


def clean_invoice_lines(spark: SparkSession, folder: str,
                        batches: list[str] | None = None) -> DataFrame:
    """Clean lines of the named batches of ``invoice_lines`` (all by default)."""
    return clean_lines(select_batches(read_invoice_lines(spark, folder), batches))


def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and rounded spend of every known customer."""
    return rfm.customer_rfm(clean_invoice_lines(spark, folder))


def rfm_unrounded_table(spark: SparkSession, folder: str) -> DataFrame:
    """RFM with unrounded spend, columns frequency, recency, monetary."""
    return rfm.customer_rfm_unrounded(clean_invoice_lines(spark, folder))


def date_range_table(spark: SparkSession, folder: str) -> DataFrame:
    """First and last invoice time, span in days and the 70% CLV cutoff."""
    return clv.date_range(clean_invoice_lines(spark, folder))


def clv_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Production CLV training rows: lapsed customers and outliers dropped."""
    return clv.clv_training_set(clean_invoice_lines(spark, folder))


def clv_training_with_lapsed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook CLV training rows: lapsed customers kept with a target of 0."""
    return clv.clv_training_set(clean_invoice_lines(spark, folder), keep_lapsed=True)


def clv_features_table(spark: SparkSession, folder: str) -> DataFrame:
    """Features up to the CLV cutoff of every customer seen by it, before any filtering."""
    return clv.clv_features(clean_invoice_lines(spark, folder))


def clv_target_table(spark: SparkSession, folder: str) -> DataFrame:
    """Spend after the CLV cutoff of every customer who bought after it."""
    return clv.clv_target(clean_invoice_lines(spark, folder))


def preview_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five production training rows with the smallest customer numbers."""
    return clv.preview_rows(clv_training_table(spark, folder))


# -- the same results in SQL (DuckDB dialect), over a view named invoice_lines --

CLEAN_LINES_SQL = """
clean AS (
  SELECT CAST(invoiceno AS INTEGER) AS invoiceno, quantity, invoicedate, unitprice,
         CAST(trunc(customerid) AS BIGINT) AS customerid
  FROM invoice_lines
  WHERE invoiceno IS NOT NULL AND invoiceno NOT LIKE '%A%' AND invoiceno NOT LIKE '%C%'
    AND quantity > 0 AND unitprice > 0
)"""

_AMOUNT_SQL = "CAST(quantity AS DECIMAL(20,0)) * CAST(unitprice AS DECIMAL(18,6))"

RFM_CTE_SQL = f"""
{CLEAN_LINES_SQL},
anchor AS (SELECT max(invoicedate) AS anchor FROM clean),
rfm AS (
  SELECT customerid,
         CAST((epoch_us(any_value(anchor)) - epoch_us(max(invoicedate))) // 86400000000 AS BIGINT) AS recency,
         CAST(count(DISTINCT invoiceno) AS BIGINT) AS frequency,
         CAST(round(sum({_AMOUNT_SQL}), 2) AS DOUBLE) AS monetary
  FROM clean, anchor
  WHERE customerid IS NOT NULL
  GROUP BY customerid
)"""

RFM_SQL = f"""
WITH {RFM_CTE_SQL}
SELECT * FROM rfm
"""

RFM_UNROUNDED_SQL = f"""
WITH {CLEAN_LINES_SQL},
anchor AS (SELECT max(invoicedate) AS anchor FROM clean)
SELECT customerid,
       CAST(count(DISTINCT invoiceno) AS BIGINT) AS frequency,
       CAST((epoch_us(any_value(anchor)) - epoch_us(max(invoicedate))) // 86400000000 AS BIGINT) AS recency,
       CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS monetary
FROM clean, anchor
WHERE customerid IS NOT NULL
GROUP BY customerid
"""

DATE_RANGE_CTE_SQL = """
span AS (
  SELECT min(invoicedate) AS first_time, max(invoicedate) AS last_time,
         epoch_us(max(invoicedate)) - epoch_us(min(invoicedate)) AS span_us
  FROM clean
),
cut AS (
  SELECT first_time, last_time, span_us,
         first_time + to_microseconds(CAST(round(CAST(span_us AS DECIMAL(20,0)) * 0.7) AS BIGINT)) AS clv_cutoff
  FROM span
)"""

DATE_RANGE_SQL = f"""
WITH {CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}
SELECT first_time, last_time, CAST(span_us AS DOUBLE) / 86400000000 AS span_days, clv_cutoff
FROM cut
"""

CLV_FEATURES_CTE_SQL = f"""
per AS (
  SELECT customerid,
         count(*) FILTER (WHERE invoicedate <= clv_cutoff) AS frequency,
         trunc((epoch_us(CAST(CAST(any_value(clv_cutoff) AS DATE) AS TIMESTAMP))
                - epoch_us(max(invoicedate) FILTER (WHERE invoicedate <= clv_cutoff))) / 86400000000.0) AS recency,
         sum({_AMOUNT_SQL}) FILTER (WHERE invoicedate <= clv_cutoff) AS monetary,
         count(*) FILTER (WHERE invoicedate > clv_cutoff) AS lines_after,
         sum({_AMOUNT_SQL}) FILTER (WHERE invoicedate > clv_cutoff) AS target
  FROM clean, cut
  WHERE customerid IS NOT NULL
  GROUP BY customerid
),
features AS (
  SELECT customerid, CAST(frequency AS BIGINT) AS frequency, CAST(recency AS BIGINT) AS recency,
         CAST(monetary AS DOUBLE) AS monetary,
         CAST(CASE WHEN lines_after > 0 THEN target END AS DOUBLE) AS target_monetary
  FROM per WHERE frequency > 0
)"""

CLV_TRAINING_SET_SQL = f"""
WITH {CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}, {CLV_FEATURES_CTE_SQL}
SELECT * FROM features WHERE monetary < 40000 AND target_monetary < 40000
"""

CLV_TRAINING_WITH_LAPSED_CTE_SQL = f"""
{CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}, {CLV_FEATURES_CTE_SQL},
training AS (
  SELECT customerid, frequency, recency, monetary, coalesce(target_monetary, 0.0) AS target_monetary
  FROM features
  WHERE monetary < 40000 AND coalesce(target_monetary, 0.0) < 40000
)"""

CLV_TRAINING_WITH_LAPSED_SQL = f"""
WITH {CLV_TRAINING_WITH_LAPSED_CTE_SQL}
SELECT * FROM training
"""

PREVIEW_ROWS_SQL = f"""
WITH {CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}, {CLV_FEATURES_CTE_SQL}
SELECT * FROM features WHERE monetary < 40000 AND target_monetary < 40000
ORDER BY customerid LIMIT 5
"""

CLV_FEATURES_SQL = f"""
WITH {CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}, {CLV_FEATURES_CTE_SQL}
SELECT customerid, frequency, recency, monetary FROM features
"""

CLV_TARGET_SQL = f"""
WITH {CLEAN_LINES_SQL}, {DATE_RANGE_CTE_SQL}
SELECT customerid, CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS target_monetary
FROM clean, cut
WHERE customerid IS NOT NULL AND invoicedate > clv_cutoff
GROUP BY customerid
"""
