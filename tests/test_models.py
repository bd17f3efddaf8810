"""Risk scores reach the required held-out ranking quality; forecasts cover four weeks."""

from datetime import date

from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens.context import FundingData
from fundlens.operators.models import loan_features


def auc(pairs):
    """Area under the ROC curve by counting ordered positive/negative pairs (ties count half)."""
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    if not pos or not neg:
        return None
    import bisect
    wins = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_overdue_scores_rank_held_out_rows(spark, sf_medium):
    scores = E.overdue_risk_scores(spark, sf_medium)
    labels = (loan_features(FundingData(spark, sf_medium).clean)
              .where((F.col("process_dt") == date(2023, 11, 30)) & (F.col("day_past_due") <= 0))
              .select("account_id", "label"))
    rows = scores.join(labels, "account_id").collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert scores.count() == labels.count()
    value = auc([(r["score"], r["label"]) for r in rows])
    assert value is None or value >= 0.60


def test_forecast_covers_four_weeks_per_book(spark, sf_small):
    df = E.forecast_book_balances(spark, sf_small)
    rows = df.collect()
    assert {r["book"] for r in rows} == {"deposit", "loan"}
    assert len(rows) == 56
    assert all(r["lower"] <= r["balance"] <= r["upper"] for r in rows)
