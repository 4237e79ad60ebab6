"""What became of every arriving invoice line: counts per outcome, and a quarantine for dropped lines.

Every line has one outcome, the first that applies: ``no_number``, ``flagged`` (an adjustment
or cancellation), ``not_positive`` (quantity or price missing, zero or below), ``bad_number``
(the invoice number is no 32-bit integer, which would stop a load) or ``kept``.

The lines are read once. In the same pass, kept lines shrink to one row per task and batch,
while dropped ones stay whole; the counts and the quarantine both come from that result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.cleaning import lowercase_columns, positive_line, unflagged_invoice
from basketlens.session import fresh_dir, materialize
from basketlens.sources.files import read_invoice_lines
from basketlens.sources.warehouse import Warehouse


def line_outcome() -> Column:
    """The outcome of a line, with the columns and rules that cleaning uses."""
    return (F.when(F.col("invoiceno").isNull(), "no_number")
            .when(~unflagged_invoice(), "flagged")
            .when(~positive_line(), "not_positive")
            .when(F.col("invoiceno").try_cast("int").isNull(), "bad_number")
            .otherwise("kept"))


def _amount() -> Column:
    """Exact quantity times price; 0 where either is missing or beyond what money can be."""
    price = F.col("unitprice").try_cast("decimal(18,6)")
    return F.coalesce(F.col("quantity").cast("decimal(20,0)") * price, F.lit(0)).cast("decimal(38,6)")


def audit_lines(lines: DataFrame) -> DataFrame:
    """Lines and amount per batch and outcome, and for dropped lines also per whole ``line``."""
    lines = lowercase_columns(lines).select(*schemas.INVOICE_LINES.fieldNames())
    judged = lines.withColumn("outcome", line_outcome())
    return (judged.groupBy("batch_name", "outcome",
                           F.when(F.col("outcome") != "kept", F.struct(*schemas.LINE_FIELDS)).alias("line"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(_amount()).alias("amount")))


def load_audit(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Put the dropped lines of each batch into quarantine and return the counts of all outcomes.

    A batch that is audited again replaces its earlier quarantine. Columns:
    batch_name, outcome, lines, amount.
    """
    audited = materialize(audit_lines(lines))
    batches = [r.batch_name for r in audited.select("batch_name").distinct().collect()]
    # Lines that are equal in every column were counted together; each goes into quarantine.
    dropped = (audited.where("outcome <> 'kept'")
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("lines"))))
               .select("line.*", "batch_name", "outcome"))
    warehouse.quarantine.append(dropped, batches)
    return (audited.groupBy("batch_name", "outcome")
            .agg(F.sum("lines").alias("lines"), F.sum("amount").cast("double").alias("amount")))


def load_audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of every batch in the folder, with its dropped lines in a quarantine table."""
    return load_audit(Warehouse(spark, fresh_dir(spark, "audit")), read_invoice_lines(spark, folder))


# -- the same counts in SQL (DuckDB dialect) --

LOAD_AUDIT_SQL = """
SELECT batch_name,
       CASE WHEN invoiceno IS NULL THEN 'no_number'
            WHEN contains(invoiceno, 'A') OR contains(invoiceno, 'C') THEN 'flagged'
            WHEN quantity > 0 AND unitprice > 0 THEN
              CASE WHEN TRY_CAST(invoiceno AS INTEGER) IS NULL THEN 'bad_number' ELSE 'kept' END
            ELSE 'not_positive' END AS outcome,
       count(*) AS lines,
       CAST(sum(coalesce(CAST(quantity AS DECIMAL(18,0)) * CAST(unitprice AS DECIMAL(18,6)), 0)) AS DOUBLE) AS amount
FROM invoice_lines
GROUP BY ALL
"""
