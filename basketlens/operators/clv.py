"""Training data of the future-spend (customer lifetime value) model.

The cutoff is the instant a fixed fraction (70%) of the way through the time
span of all clean lines; it is a point in time, not a row quantile. Features
come from each customer's lines at or before the cutoff, the label is the spend
after it:

* frequency counts lines, repeated rows each counted, or distinct invoices on request;
* recency is whole days from the last such purchase to midnight starting the
  cutoff's date, truncated toward zero, so a purchase on the cutoff day gives 0;
* monetary and target_monetary are unrounded sums of quantity times price.

Production drops customers without any line after the cutoff (lapsed), then
drops spend outliers; the notebook variant keeps lapsed customers with a
target of 0. Customers first seen after the cutoff are absent from both.

Plan: lines are reduced once to totals per (customer, invoice time); the cutoff
is a scalar subquery over those, and features and label come from one
conditional aggregation keyed on ``customerid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import elapsed_days, line_amount
from basketlens.functions.columns import add_micros, elapsed_micros
from basketlens.session import materialize

CUTOFF_FRACTION = 0.7
#: Where the training period of a backtest ends, so that both predicted periods are equally long.
BACKTEST_FRACTION = 0.4
SPEND_CAP = 40000.0


def _span(first: str, last: str, fraction: float):
    micros = elapsed_micros(first, last)
    # Exact decimal product, rounded half up to the microsecond.
    offset = F.round(micros * F.lit(fraction).cast("decimal(12,9)"), 0)
    span_days = (micros.cast("double") / (86400 * 1_000_000)).cast("double")
    cutoff = add_micros(first, offset)
    return span_days, cutoff


def date_range(clean: DataFrame, fraction: float = CUTOFF_FRACTION) -> DataFrame:
    """One row: first and last invoice time, the span in days and the cutoff."""
    span = clean.agg(F.min("invoicedate").alias("first_time"),
                     F.max("invoicedate").alias("last_time"))
    span_days, cutoff = _span("first_time", "last_time", fraction)
    return span.select("first_time", "last_time", span_days.alias("span_days"),
                       cutoff.alias("clv_cutoff"))


def purchase_times(clean: DataFrame, *keys: str) -> DataFrame:
    """Lines and spend per (customer, invoice time, further keys), the anonymous customer included.

    Every line of an invoice shares one time, so this is several times smaller
    than the lines and carries all that the cutoff and the training rows need.
    """
    return clean.groupBy("customerid", "invoicedate", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount()).alias("amount"),
    )


def _cutoff(times: DataFrame, fraction: float):
    """The cutoff as a scalar subquery over the per-time totals, evaluated once per query."""
    bounds = times.agg(F.min("invoicedate").alias("first_time"),
                       F.max("invoicedate").alias("last_time"))
    _, cutoff_col = _span("first_time", "last_time", fraction)
    return bounds.select(cutoff_col).scalar()


def features_and_target(clean: DataFrame, fraction: float = CUTOFF_FRACTION,
                        frequency: str = "lines") -> DataFrame:
    """Per customer seen by the cutoff: features before it, spend after it (null if none).

    The per-time totals are materialised once; the cutoff (a one-row aggregate
    over them) is a scalar subquery, and features and label come from one
    conditional aggregation keyed on ``customerid``. ``frequency`` counts "lines"
    or distinct "invoices", as the RFM table does.
    """
    if frequency not in ("lines", "invoices"):
        raise ValueError(f"frequency is 'lines' or 'invoices', not {frequency!r}")
    by_invoice = frequency == "invoices"
    times = materialize(purchase_times(clean, *["invoiceno"] * by_invoice))
    return _split_totals(times, _cutoff(times, fraction), by_invoice)


def _split_totals(times: DataFrame, cutoff: Column, by_invoice: bool = False) -> DataFrame:
    """``features_and_target`` from per-time totals, split at ``cutoff``."""
    before = F.col("invoicedate") <= cutoff
    after = F.col("invoicedate") > cutoff
    per = (times.where(F.col("customerid").isNotNull())
           .groupBy("customerid")
           .agg((F.count_distinct(F.when(before, F.col("invoiceno"))) if by_invoice
                 else F.sum(F.when(before, F.col("lines")))).alias("frequency"),
                F.max(F.when(before, F.col("invoicedate"))).alias("last_before"),
                F.sum(F.when(before, F.col("amount"))).alias("monetary"),
                F.sum(F.when(after, F.col("lines"))).alias("lines_after"),
                F.sum(F.when(after, F.col("amount"))).alias("target")))
    midnight = F.to_date(cutoff).cast("timestamp_ntz")
    return (per.where(F.col("frequency") > 0)
            .select(
                F.col("customerid").cast("bigint").alias("customerid"),
                F.col("frequency").cast("bigint").alias("frequency"),
                elapsed_days("last_before", midnight).cast("bigint").alias("recency"),
                F.col("monetary").cast("double").alias("monetary"),
                F.when(F.col("lines_after") > 0, F.col("target")).cast("double").alias("target_monetary"),
            ))


def backtest_rows(clean: DataFrame, train_fraction: float = BACKTEST_FRACTION,
                  fraction: float = CUTOFF_FRACTION, cap: float = SPEND_CAP) -> tuple[DataFrame, DataFrame]:
    """Training rows as they could be had at the cutoff, and every customer's features then with the spend since.

    The training rows are split at ``train_fraction`` of the span and see no line after the
    cutoff at ``fraction``. Lapsed customers and spend outliers are dropped from training only;
    the judged rows hold every customer seen by the cutoff, with ``target_monetary`` 0 without later lines.
    """
    times = materialize(purchase_times(clean))
    cutoff = _cutoff(times, fraction)
    earlier = _split_totals(times.where(F.col("invoicedate") <= cutoff), _cutoff(times, train_fraction))
    return _for_training(earlier, False, cap), _split_totals(times, cutoff).fillna(0.0, subset=["target_monetary"])


def clv_features(clean: DataFrame, fraction: float = CUTOFF_FRACTION) -> DataFrame:
    """Features up to the cutoff for every customer with a line at or before it."""
    return features_and_target(clean, fraction).select("customerid", "frequency", "recency", "monetary")


def clv_target(clean: DataFrame, fraction: float = CUTOFF_FRACTION) -> DataFrame:
    """Spend after the cutoff for every customer with a line after it."""
    times = materialize(purchase_times(clean))
    return (times.where(F.col("customerid").isNotNull())
            .where(F.col("invoicedate") > _cutoff(times, fraction))
            .groupBy("customerid")
            .agg(F.sum("amount").cast("double").alias("target_monetary")))


def clv_training_set(clean: DataFrame, keep_lapsed: bool = False,
                     fraction: float = CUTOFF_FRACTION, cap: float = SPEND_CAP,
                     frequency: str = "lines") -> DataFrame:
    """Training rows: production rule by default, notebook rule with ``keep_lapsed``."""
    return _for_training(features_and_target(clean, fraction, frequency), keep_lapsed, cap)


def training_set_from_totals(totals: DataFrame, fraction: float = CUTOFF_FRACTION, cap: float = SPEND_CAP) -> DataFrame:
    """The production training rows from stored invoice totals instead of the lines."""
    return _for_training(_split_totals(totals, _cutoff(totals, fraction)), False, cap)


def _for_training(rows: DataFrame, keep_lapsed: bool, cap: float) -> DataFrame:
    """Without spend outliers, and without lapsed customers unless they are to be kept."""
    if keep_lapsed:
        rows = rows.fillna(0.0, subset=["target_monetary"])
    # A null target (lapsed, production rule) fails the comparison and is dropped.
    return rows.where((F.col("monetary") < cap) & (F.col("target_monetary") < cap))


def preview_rows(training: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` training rows with the smallest customer numbers."""
    return training.orderBy("customerid").limit(n)
