"""Property tests: RFM, CLV rows and the holdout split against pandas brute force."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import clv, rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.splitting import holdout_split

START = dt.datetime(2021, 1, 1)

# Made-up invoice lines, including flagged invoices, missing numbers, zero and
# negative amounts and anonymous customers.
line = st.tuples(
    st.sampled_from(["100", "101", "102", "C103", "A104", "105", None]),
    st.integers(min_value=-2, max_value=5),
    st.integers(min_value=0, max_value=60 * 24 * 90),
    st.sampled_from([0.0, 0.5, 1.005, 2.5, 10.0, 0.125]),
    st.sampled_from([1.0, 2.0, 3.0, None]),
)


def frame(spark, lines):
    rows = [(inv, "1", "x", q, START + dt.timedelta(minutes=m), p, c, "UK", "past")
            for inv, q, m, p, c in lines]
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def brute_clean(lines):
    kept = [(inv, q, START + dt.timedelta(minutes=m), p, c) for inv, q, m, p, c in lines
            if inv is not None and "A" not in inv and "C" not in inv and q > 0 and p > 0]
    return pd.DataFrame(kept, columns=["invoiceno", "quantity", "invoicedate", "unitprice", "customerid"])


def amount(q, p):
    return Decimal(q) * Decimal(repr(p))


def brute_rfm(lines):
    df = brute_clean(lines)
    if df.empty:
        return {}
    anchor = df.invoicedate.max()
    out = {}
    for c, g in df.dropna(subset=["customerid"]).groupby("customerid"):
        spend = sum(amount(q, p) for q, p in zip(g.quantity, g.unitprice))
        out[int(c)] = ((anchor - g.invoicedate.max()).days, g.invoiceno.nunique(),
                       float(spend.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=25))
def test_rfm_matches_brute_force(spark, lines):
    got = {r.customerid: (r.recency, r.frequency, r.monetary)
           for r in rfm.customer_rfm(clean_lines(frame(spark, lines))).collect()}
    assert got == brute_rfm(lines)


def brute_clv(lines):
    df = brute_clean(lines)
    if df.empty:
        return {}
    first, last = df.invoicedate.min(), df.invoicedate.max()
    span_us = int((last - first) / pd.Timedelta(microseconds=1))
    offset = int((Decimal(span_us) * Decimal("0.7")).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
    cutoff = first + pd.Timedelta(microseconds=offset)
    midnight = pd.Timestamp(cutoff.date())
    out = {}
    for c, g in df.dropna(subset=["customerid"]).groupby("customerid"):
        before = g[g.invoicedate <= cutoff]
        after = g[g.invoicedate > cutoff]
        if before.empty:
            continue
        seconds = (midnight - before.invoicedate.max()).total_seconds()
        recency = int(seconds / 86400)
        target = float(sum(amount(q, p) for q, p in zip(after.quantity, after.unitprice))) if len(after) else None
        out[int(c)] = (len(before), recency,
                       float(sum(amount(q, p) for q, p in zip(before.quantity, before.unitprice))), target)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=25))
def test_clv_features_match_brute_force(spark, lines):
    got = {r.customerid: tuple(r)[1:]
           for r in clv.features_and_target(clean_lines(frame(spark, lines))).collect()}
    assert got == brute_clv(lines)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=60 * 24 * 120)), min_size=1, max_size=30))
def test_split_sides_are_disjoint_and_cover(spark, minutes):
    rows = [(str(i), None if m is None else START + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "invoiceno string, invoicedate timestamp_ntz")
    split = {r.invoiceno: r.file for r in holdout_split(df).collect()}
    timed = {str(i): START + dt.timedelta(minutes=m) for i, m in enumerate(minutes) if m is not None}
    assert set(split) == set(timed)
    if timed:
        edge = max(timed.values()) - dt.timedelta(days=30)
        for k, t in timed.items():
            assert split[k] == ("past" if t <= edge else t.strftime("%Y-%m-%d"))
    assert df.where(F.col("invoicedate").isNull()).count() == len(minutes) - len(timed)
