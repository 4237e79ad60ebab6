"""RFM and CLV training rows: hand-worked boundary cases and agreement with plain SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import clv, rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.plans import features

from tests.oracle import assert_same, duck


def ts(text):
    return dt.datetime.fromisoformat(text)


# Hand-made lines: each row sits on one boundary of the cleaning, anchor,
# cutoff, rounding or outlier rules.
BOUNDARY_ROWS = [
    ("1001", "10A", '7" frame, red', 2, "2011-01-01T12:00", 2.50, 1.0),
    ("1001", "11", "plate", 1, "2011-01-01T12:00", 10.00, 1.0),
    ("1001", "11", "plate", 1, "2011-01-01T12:00", 10.00, 1.0),
    ("1002", "12", "18 hours before the anchor", 3, "2011-01-10T18:00", 4.00, 1.0),
    ("1003", "13", "lapsed and a rounding tie", 1, "2011-01-03T09:00", 1.005, 2.0),
    ("1004", "14", "exactly at the cutoff", 1, "2011-01-08T12:00", 20.00, 3.0),
    ("1005", "14", "just after the cutoff", 2, "2011-01-08T12:01", 20.00, 3.0),
    ("1006", "15", "exactly the outlier limit", 400, "2011-01-05T10:00", 100.00, 4.0),
    ("1007", "15", "crate", 1, "2011-01-09T10:00", 100.00, 4.0),
    ("1008", "16", "first seen after the cutoff", 1, "2011-01-09T12:00", 7.00, 5.0),
    ("1009", "17", "anonymous but sets the anchor", 1, "2011-01-11T12:00", 3.00, None),
    ("C1010", "11", "cancelled so not the anchor", 1, "2011-01-12T09:00", 10.00, 1.0),
    ("A1011", "B", "adjustment", 1, "2011-01-04T09:00", 500.00, None),
    ("10C12", "11", "flag in the middle", 1, "2011-01-04T09:00", 10.00, 1.0),
    ("1013", "11", "zero quantity", 0, "2011-01-04T09:00", 10.00, 1.0),
    ("1014", "11", "negative quantity", -2, "2011-01-04T09:00", 10.00, 1.0),
    ("1015", "11", "zero price", 1, "2011-01-04T09:00", 0.00, 1.0),
    (None, "11", "no invoice number", 1, "2011-01-04T09:00", 10.00, 1.0),
]


@pytest.fixture()
def boundary_lines(spark):
    rows = [(i, s, d, q, ts(t), p, c, "North", "past") for (i, s, d, q, t, p, c) in BOUNDARY_ROWS]
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_cleaning_keeps_first_eleven(boundary_lines):
    clean = clean_lines(boundary_lines)
    assert clean.count() == 11
    assert clean.schema == schemas.TRANSACTIONS


def test_rfm_boundaries(boundary_lines):
    got = {r.customerid: (r.recency, r.frequency, r.monetary)
           for r in rfm.customer_rfm(clean_lines(boundary_lines)).collect()}
    assert got == {1: (0, 2, 37.0), 2: (8, 1, 1.01), 3: (2, 2, 60.0), 4: (2, 2, 40100.0), 5: (2, 1, 7.0)}


def test_cutoff_and_clv_features(boundary_lines):
    clean = clean_lines(boundary_lines)
    cut = clv.date_range(clean).collect()[0]
    assert cut.last_time == ts("2011-01-11T12:00")
    assert cut.clv_cutoff == ts("2011-01-08T12:00")
    rows = {r.customerid: tuple(r)[1:] for r in clv.features_and_target(clean).collect()}
    assert rows == {1: (3, 6, 25.0, 12.0), 2: (1, 4, 1.005, None),
                    3: (1, 0, 20.0, 40.0), 4: (1, 2, 40000.0, 100.0)}
    production = sorted(r.customerid for r in clv.clv_training_set(clean).collect())
    notebook = {r.customerid: r.target_monetary
                for r in clv.clv_training_set(clean, keep_lapsed=True).collect()}
    assert production == [1, 3]
    assert notebook == {1: 12.0, 2: 0.0, 3: 40.0}


def test_bad_invoice_number_fails(spark):
    # Made-up lines whose invoice numbers pass the flag filter but are not 32-bit integers.
    for bad in ("c12", "3000000000"):
        rows = [(bad, "1", "x", 1, ts("2011-01-01T00:00"), 1.0, 1.0, "N", "past")]
        df = clean_lines(spark.createDataFrame(rows, schemas.INVOICE_LINES))
        with pytest.raises(Exception):
            df.collect()


def test_rfm_ignores_order_and_partitioning(spark, data_root):
    lines = features.read_invoice_lines(spark, f"{data_root}/sf0.001")
    a = rfm.customer_rfm(clean_lines(lines)).toPandas()
    shuffled = lines.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    b = rfm.customer_rfm(clean_lines(shuffled)).toPandas()
    assert_same(a, b, keys=["customerid"], rel=0)
    assert (a.recency >= 0).all()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", [
    (features.rfm_table, features.RFM_SQL, ["customerid"]),
    (features.rfm_unrounded_table, features.RFM_UNROUNDED_SQL, ["customerid"]),
    (features.date_range_table, features.DATE_RANGE_SQL, None),
    (features.clv_training_table, features.CLV_TRAINING_SET_SQL, ["customerid"]),
    (features.clv_training_with_lapsed_table, features.CLV_TRAINING_WITH_LAPSED_SQL, ["customerid"]),
    (features.preview_training_rows, features.PREVIEW_ROWS_SQL, ["customerid"]),
    (features.clv_features_table, features.CLV_FEATURES_SQL, ["customerid"]),
    (features.clv_target_table, features.CLV_TARGET_SQL, ["customerid"]),
])
def test_matches_sql(spark, data_root, folder, query, sql, keys):
    path = f"{data_root}/{folder}"
    got = query(spark, path).toPandas()
    expected = duck(path).execute(sql).df()
    assert_same(got, expected, keys=keys)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_zone(spark, data_root, zone):
    path = f"{data_root}/sf0.001"
    utc = [features.rfm_table(spark, path).toPandas(), features.date_range_table(spark, path).toPandas(),
           features.clv_training_table(spark, path).toPandas()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        local = [features.rfm_table(spark, path).toPandas(), features.date_range_table(spark, path).toPandas(),
                 features.clv_training_table(spark, path).toPandas()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, local):
        assert_same(a, b, keys=["customerid"] if "customerid" in a.columns else None, rel=0)


def test_elapsed_days_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2022, 3, 12, 12, 0), dt.datetime(2022, 3, 13, 12, 30)),
                                    (dt.datetime(2022, 3, 12, 12, 0), dt.datetime(2022, 3, 13, 11, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in df.select(clv.elapsed_days("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1, 0]


def test_bad_invoice_number_fails_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = [("c12", "1", "x", 1, ts("2011-01-01T00:00"), 1.0, 1.0, "N", "past")]
        df = clean_lines(spark.createDataFrame(rows, schemas.INVOICE_LINES))
        with pytest.raises(Exception):
            df.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
