"""The spend forest judged over time: it may know nothing of the period it predicts."""

import datetime as dt

from basketlens import schemas
from basketlens.operators.clv import backtest_rows
from basketlens.plans import modeling


def backtest_lines(spark, later_price: float):
    """Made-up lines of ten days; customer 7 first buys on the last day, customer 8 lapses."""
    start = dt.datetime(2022, 1, 1, 9)
    rows = [(100 * c + d, "1", None, 1 + c % 3, start + dt.timedelta(days=d), float(5 + c) if d <= 7 else later_price, c, "UK", None)
            for c in range(1, 7) for d in range(0, 11, 1 + c % 2)]
    rows += [(9001, "1", None, 1, start + dt.timedelta(days=10), later_price, 7, "UK", None),
             (9002, "1", None, 1, start, 90_000.0, 8, "UK", None), (9003, "1", None, 1, start, 1.0, None, "UK", None)]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def test_backtest_learns_nothing_from_later_amounts(spark):
    one, two = ({r.customerid: r for r in modeling.backtest_spend_model(backtest_lines(spark, price)).collect()}
                for price in (1.0, 5000.0))
    assert sorted(one) == sorted(two) == [1, 2, 3, 4, 5, 6, 8]
    assert all(one[c].predicted_spend == two[c].predicted_spend for c in one)
    # The cutoff is day 7: day 8 to 10 are predicted, from the lines of day 0 to 7.
    assert one[2].actual_spend == 3 * 3.0 and two[2].actual_spend == 3 * 3 * 5000.0
    assert (one[2].frequency, one[2].recency, one[2].monetary) == (8, 0, 8 * 3 * 7.0)
    assert (one[8].actual_spend, one[8].monetary) == (0.0, 90_000.0)
    training, _ = backtest_rows(backtest_lines(spark, 1.0))
    labels = [r.target_monetary for r in training.collect()]
    assert len(labels) == 6 and all(min(labels) <= r.predicted_spend <= max(labels) for r in one.values())
