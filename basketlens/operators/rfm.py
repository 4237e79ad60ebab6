"""Recency, frequency and monetary value per customer.

The anchor is the latest invoice time over all clean lines, anonymous ones
included. Recency counts whole 24-hour periods from a customer's last purchase
to the anchor (18:00 to 09:00 next day is 0), frequency counts distinct invoices
and monetary is the exact decimal sum of quantity times price.

Plan: one aggregation keyed on ``customerid`` that keeps the anonymous (null)
group too. Its result, one row per customer, is materialised once; the anchor
is the maximum over those rows, evaluated once as a scalar subquery, so the
lines are scanned and shuffled a single time. Spark plans the
distinct count as a two-step aggregate whose first shuffle is keyed on
(customer, invoice), so a customer holding a large share of the lines is
reduced map-side before it meets one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import elapsed_days, line_amount
from basketlens.session import materialize


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Clean lines reduced to one row per (batch, customer, invoice, time) with their number and exact amount.

    Several times smaller than the lines, this serves RFM and the training rows of the
    spend model alike. Lines of one invoice may have several times and come in several batches.
    """
    return (clean.groupBy("batch_name", "customerid", "invoiceno", "invoicedate")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).cast("decimal(38,6)").alias("amount")))


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer (null = anonymous lines): last purchase, distinct invoices, spend."""
    return clean.groupBy("customerid").agg(
        F.max("invoicedate").alias("last_time"),
        F.countDistinct("invoiceno").alias("frequency"),
        F.sum(line_amount()).alias("spend"),
    )


def rfm_from_totals(totals: DataFrame, scale: int | None = 2) -> DataFrame:
    """RFM rows from per-customer totals; the anchor is the latest time over all of them."""
    anchor = totals.agg(F.max("last_time")).scalar()
    spend = F.round("spend", scale) if scale is not None else F.col("spend")
    return (totals.where(F.col("customerid").isNotNull())
            .select(
                F.col("customerid").cast("bigint").alias("customerid"),
                elapsed_days("last_time", anchor).cast("bigint").alias("recency"),
                F.col("frequency").cast("bigint").alias("frequency"),
                spend.cast("double").alias("monetary"),
            ))


def customer_rfm(clean: DataFrame, scale: int | None = 2) -> DataFrame:
    """RFM of every known customer; ``scale=None`` leaves spend unrounded."""
    return rfm_from_totals(materialize(customer_totals(clean)), scale)


def customer_rfm_unrounded(clean: DataFrame) -> DataFrame:
    """Notebook layout: spend not rounded, columns frequency, recency, monetary."""
    return customer_rfm(clean, scale=None).select("customerid", "frequency", "recency", "monetary")


def totals_of_customers(totals: DataFrame) -> DataFrame:
    """``customer_totals`` from ``invoice_totals`` instead of the lines."""
    return totals.groupBy("customerid").agg(
        F.max("invoicedate").alias("last_time"),
        F.countDistinct("invoiceno").alias("frequency"),
        F.sum("amount").cast("decimal(38,6)").alias("spend"),
    )


def rfm_from_invoice_totals(totals: DataFrame, scale: int | None = 2) -> DataFrame:
    """RFM from ``invoice_totals`` instead of the lines."""
    return rfm_from_totals(materialize(totals_of_customers(totals)), scale)
