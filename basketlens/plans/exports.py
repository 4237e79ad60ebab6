"""Raw export to history and daily CSV files, and the hand-over of tables as CSV.

The files are written with a header and doubled quotes; one folder holds the
history (``file=past``) and one folder per day of the last 30 days
(``file=YYYY-MM-DD``). Only days with lines get a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.operators import rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.splitting import daily_files, holdout_split, parse_export
from basketlens.plans.features import RFM_SQL, rfm_table
from basketlens.session import fresh_dir
from basketlens.sources.files import read_csv_inferred, read_csv_strict, read_table, write_csv
from basketlens.sources.warehouse import Warehouse

SPLIT_FILE = T.StructType([*schemas.LINE_FILE.fields, T.StructField("file", T.StringType())])


def write_history_and_days(split: DataFrame, path: str) -> None:
    """Write the split lines as CSV, one folder per value of ``file``.

    The rows are rebalanced by folder first: a day becomes one file, while the
    history (nearly all rows) is split over as many tasks as its size asks for.
    """
    write_csv(split.hint("rebalance", "file"), path, partition_by="file")


def read_history_and_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the written files back with the declared line schema and their ``file``."""
    lines = read_csv_strict(spark, path, SPLIT_FILE)
    return lines.select(*SPLIT_FILE.fieldNames())


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The written history and daily files as invoice lines, each tagged with its batch."""
    return read_history_and_days(spark, path).withColumnRenamed("file", "batch_name")


def prepare_history_and_days(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Parse and split the export, write the files under ``path``, and return them as read."""
    write_history_and_days(holdout_split(parse_export(raw)), path)
    return read_history_and_days(spark, path)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw text export of the folder, every cell as text."""
    return read_table(spark, folder, "export_lines", schemas.EXPORT_LINES)


def daily_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """The daily files the export split makes: each trading day of the holdout and its lines."""
    return daily_files(holdout_split(parse_export(read_export(spark, folder))))


def prepare_history_and_days_table(spark: SparkSession, folder: str) -> DataFrame:
    """The export's parsed lines as written to the history and daily files."""
    return prepare_history_and_days(spark, read_export(spark, folder), fresh_dir(spark, "prepare"))


def export_rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: split the export into files, load them all as batches, and compute RFM."""
    run = fresh_dir(spark, "export-rfm")
    write_history_and_days(holdout_split(parse_export(read_export(spark, folder))), f"{run}/files")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    warehouse.load_batches(clean_lines(lines_from_files(spark, f"{run}/files")))
    table = rfm.rfm_from_invoice_totals(warehouse.invoice_totals())
    return spark.read.parquet(warehouse.publish("rfm_data", table))


def csv_scan_inferred_table(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table handed over as CSV and read back with inferred column types."""
    path = fresh_dir(spark, "rfm-csv")
    write_csv(rfm_table(spark, folder), path)
    return read_csv_inferred(spark, path)


# -- the same results in SQL (DuckDB dialect), over a view named export_lines --

PARSED_EXPORT_CTE_SQL = """
typed AS (
  SELECT invoiceno, stockcode, description,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity,
         coalesce(try_strptime(trim(invoicedate), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(invoicedate), '%Y-%m-%d %H:%M:%S')) AS invoicedate,
         CASE WHEN regexp_full_match(trim(unitprice), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(unitprice) AS DOUBLE) END AS unitprice,
         CASE WHEN regexp_full_match(trim(customerid), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(customerid) AS DOUBLE) END AS customerid,
         country
  FROM export_lines
),
split AS (
  SELECT t.*, CASE WHEN invoicedate <= latest - INTERVAL 30 DAY THEN 'past'
                   ELSE strftime(invoicedate, '%Y-%m-%d') END AS file
  FROM typed t, (SELECT max(invoicedate) AS latest FROM typed) m
  WHERE invoicedate IS NOT NULL
)"""

PREPARE_HISTORY_AND_DAYS_SQL = f"""
WITH {PARSED_EXPORT_CTE_SQL}
SELECT * FROM split
"""

EXPORT_RFM_SQL = RFM_SQL.replace(
    "WITH ", f"WITH {PARSED_EXPORT_CTE_SQL},\ninvoice_lines AS (SELECT * FROM split),\n", 1)

CSV_SCAN_INFERRED_SQL = """
WITH rfm AS ({rfm})
SELECT CAST(customerid AS INTEGER) AS customerid, CAST(recency AS INTEGER) AS recency,
       CAST(frequency AS INTEGER) AS frequency, monetary
FROM rfm
""".format(rfm=RFM_SQL)

DAILY_FILES_SQL = f"""
WITH {PARSED_EXPORT_CTE_SQL}
SELECT CAST(file AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines
FROM split WHERE file <> 'past'
GROUP BY file ORDER BY day
"""
