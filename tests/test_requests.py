"""Request bodies: the request schema's acceptance rules and bulk scoring with rejects."""

import datetime as dt

from basketlens.operators import requests as req

# Made-up request bodies covering each acceptance rule.
BODIES = [
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7}', (30, 8.0, 2000.0, 7)),
    ('{"recency": "30", "frequency": 8, "monetary": 2000.0, "customer_id": 7}', (30, 8.0, 2000.0, 7)),
    ('{"recency": 30.0, "frequency": "8.5", "monetary": "2000", "customer_id": 7.0}', (30, 8.5, 2000.0, 7)),
    ('  {"customer_id": 7,\n "monetary": -5, "frequency": 1, "recency": 1}\n', (1, 1.0, -5.0, 7)),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7, "extra": "✓"}',
     (30, 8.0, 2000.0, 7)),
    ('{"recency": 1e7, "frequency": 8, "monetary": 2000.0, "customer_id": 7}', (10000000, 8.0, 2000.0, 7)),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7, "x": 1, "x": 2}', (30, 8.0, 2000.0, 7)),
    ('{"recency": 30.000, "frequency": 8, "monetary": 2000.0, "customer_id": 9007199254740993.0}',
     (30, 8.0, 2000.0, 9007199254740993)),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": -9223372036854775808}',
     (30, 8.0, 2000.0, -9223372036854775808)),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 9223372036854775808.0}', None),
    ('{"recency": "30.0", "frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
    ('{"recency": "30.", "frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7} trailing', None),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7}}', None),
    ('{"recency": 30, "frequency": 8, "monetary": 2000.0, "customer_id": 7}{"recency": 1}', None),
    ('{"recency": 30.5, "frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
    ('{"frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
    ('{"recency": 30, "frequency": 8, "monetary": null, "customer_id": 7}', None),
    ('{"recency": 30, "frequency": 8, "mon', None),
    ('customer_id=7', None),
    ('[1, 2, 3]', None),
    ('{"recency": true, "frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
    ('{"recency": "3x", "frequency": 8, "monetary": 2000.0, "customer_id": 7}', None),
]


def requests_df(spark, bodies):
    start = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(start + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)],
                                 "received_at timestamp_ntz, body string")


def test_validation_rules(spark):
    rows = req.parse_requests(requests_df(spark, [b for b, _ in BODIES])).orderBy("received_at").collect()
    for row, (body, expected) in zip(rows, BODIES):
        if expected is None:
            assert not row.valid and row.recency is None, body
        else:
            assert row.valid, body
            assert (row.recency, row.frequency, row.monetary, row.customer_id) == expected, body


def test_scoring_and_rejects(spark, models):
    bad = '{"recency": 30.5, "frequency": 8, "monetary": 2000.0, "customer_id": 7}'
    bodies = [BODIES[0][0], BODIES[3][0], bad, BODIES[0][0]]
    responses, rejects = req.score_requests(requests_df(spark, bodies), *models)
    got = responses.orderBy("received_at").collect()
    assert [r.customer_id for r in got] == [7, 7]
    assert all(r.segment == "Loyal" for r in got)
    assert all(r.predicted_future_spend.endswith("£") for r in got)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["feature at or below -1", "invalid request body"]
    # What was sent stays visible.
    assert sorted(r.body for r in rejects.collect()) == sorted([BODIES[3][0], bad])
