"""The audit of arriving lines: one outcome per line, and dropped lines in quarantine as they came."""

import datetime as dt

import pytest

from basketlens import schemas
from basketlens.operators.cleaning import clean_lines
from basketlens.plans import audit
from basketlens.sources.files import read_invoice_lines
from basketlens.sources.warehouse import Warehouse
from tests.oracle import assert_same, duck

WHEN = dt.datetime(2022, 1, 3, 9)
# Made-up lines, one per rule and border case, with the outcome each must get.
LINES = [
    (None, -1, None, "no_number"), ("C12", 2, 1.5, "flagged"), ("1A2", None, 1.5, "flagged"), ("c12", 0, 1.0, "not_positive"),
    ("12", None, 2.0, "not_positive"), ("12", 3, 0.0, "not_positive"), ("12", -3, 2.0, "not_positive"),
    ("c12", 1, 2.0, "bad_number"), ("2147483648", 1, 2.0, "bad_number"), ("", 1, 2.0, "bad_number"),
    ("2147483647", 2, 2.005, "kept"), ("7", 1, 1e300, "kept"),
]


def made_up(spark, batch, lines=LINES):
    return spark.createDataFrame([(number, "10", None, quantity, WHEN, price, None, "UK", batch)
                                  for number, quantity, price, _ in lines], schemas.INVOICE_LINES)


def test_every_line_has_one_outcome(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = made_up(spark, "past").unionByName(made_up(spark, "2022-01-04", LINES * 2)).repartition(3)
    got = {(r.batch_name, r.outcome): (r.lines, r.amount) for r in audit.load_audit(warehouse, lines).collect()}
    for batch, times in (("past", 1), ("2022-01-04", 2)):
        for outcome in {line[3] for line in LINES}:
            same = [(q or 0) * (p or 0) for _, q, p, o in LINES if o == outcome and (p or 0) < 1e12]
            count = sum(line[3] == outcome for line in LINES)
            assert got[batch, outcome] == (times * count, pytest.approx(times * sum(same))), outcome
    assert sum(n for n, _ in got.values()) == lines.count()


def test_dropped_lines_are_kept_unchanged(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = made_up(spark, "past", LINES * 2)
    for _ in range(2):  # the second audit replaces the first
        audit.load_audit(warehouse, lines)
    stored = warehouse.quarantine.read()
    assert sorted(map(str, (tuple(r)[:-1] for r in stored.collect()))) == sorted(
        str(tuple(r)) for r, line in zip(lines.collect(), LINES * 2) if line[3] != "kept")
    audit.load_audit(warehouse, made_up(spark, "past", LINES[-2:]))
    assert warehouse.quarantine.read().count() == 0


def test_no_lines(spark, scratch):
    assert audit.load_audit(Warehouse(spark, scratch), made_up(spark, "past", [])).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_counts_equal_sql_and_the_load(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = audit.load_audit_table(spark, folder).toPandas()
    assert_same(got, duck(folder).sql(audit.LOAD_AUDIT_SQL).df(), ["batch_name", "outcome"])
    kept = clean_lines(read_invoice_lines(spark, folder)).groupBy("batch_name").count().toPandas()
    assert dict(kept.values.tolist()) == dict(got[got.outcome == "kept"][["batch_name", "lines"]].values.tolist())
