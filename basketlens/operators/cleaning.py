"""Cleaning rules that turn arriving invoice lines into transactions.

A line is kept when its invoice number is present and carries neither an
adjustment flag ``A`` nor a cancellation flag ``C`` anywhere (case-sensitive),
and when both quantity and unit price are above zero. Cancellations are dropped,
not netted against the sale; repeated lines stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def unflagged_invoice(invoiceno: str = "invoiceno") -> Column:
    """True for a present invoice number without 'A' or 'C' in it."""
    c = F.col(invoiceno)
    return c.isNotNull() & ~c.contains("A") & ~c.contains("C")


def positive_line(quantity: str = "quantity", unitprice: str = "unitprice") -> Column:
    """True when quantity and price are both above zero; a null in either is false."""
    return F.coalesce((F.col(quantity) > 0) & (F.col(unitprice) > 0), F.lit(False))


def drop_flagged_invoices(df: DataFrame) -> DataFrame:
    """Lines whose invoice number is present and carries no adjustment or cancellation flag."""
    return df.where(unflagged_invoice())


def keep_positive_lines(df: DataFrame) -> DataFrame:
    """Lines with quantity and unit price both above zero."""
    return df.where(positive_line())


def invoice_number_int(invoiceno: str = "invoiceno") -> Column:
    """Invoice number as a 32-bit integer; a value that is not one fails the job."""
    c = F.col(invoiceno)
    return F.coalesce(
        c.try_cast("int"),
        F.raise_error(F.concat(F.lit("invoice number is not a 32-bit integer: "), c)),
    ).cast("int")


def customer_number(customerid: str = "customerid") -> Column:
    """Customer number written as a float (17850.0) to bigint; null stays null."""
    return F.col(customerid).cast("bigint")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Apply the cleaning rules and type the keys; output has the transactions schema.

    ``lines`` needs the invoice-line columns (any name case); ``batch_name`` is
    kept when present, otherwise it is null.
    """
    lines = lowercase_columns(lines)
    batch = F.col("batch_name") if "batch_name" in lines.columns else F.lit(None).cast("string")
    wanted = unflagged_invoice() & positive_line()
    # Part of the filter, so that a bad number fails the job also where the column itself goes unused.
    numbered = F.when(wanted, invoice_number_int().isNotNull()).otherwise(False)
    return lines.where(wanted & numbered).select(
        invoice_number_int().alias("invoiceno"),
        F.col("stockcode").cast("string").alias("stockcode"),
        F.col("description").cast("string").alias("description"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("invoicedate").cast("timestamp_ntz").alias("invoicedate"),
        F.col("unitprice").cast("double").alias("unitprice"),
        customer_number().alias("customerid"),
        F.col("country").cast("string").alias("country"),
        batch.alias("batch_name"),
    )


def known_customers(df: DataFrame) -> DataFrame:
    """Lines of identified customers only."""
    return df.where(F.col("customerid").isNotNull())


def select_batches(lines: DataFrame, batches: list[str] | None) -> DataFrame:
    """The lines of the named batches (all when ``batches`` is None); pruned at the scan."""
    if batches is None:
        return lines
    return lines.where(F.col("batch_name").isin(list(batches)))


__all__ = [
    "clean_lines",
    "customer_number",
    "drop_flagged_invoices",
    "invoice_number_int",
    "keep_positive_lines",
    "known_customers",
    "lowercase_columns",
    "positive_line",
    "select_batches",
    "unflagged_invoice",
]
