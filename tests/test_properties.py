"""Properties of the published figures that hold on any input."""

from pyspark.sql import functions as F

from fundlens import entrypoints as E


def test_breakdowns_add_up_and_tie_to_source(spark, sf_medium):
    checks = E.reconcile_summary_to_source(spark, sf_medium)
    bad = checks.where(~F.col("ok")).collect()
    assert checks.count() > 0
    assert bad == []


def test_every_published_date_has_every_line(spark, sf_medium):
    per_day = E.data_freshness(spark, sf_medium)
    assert per_day.where(F.col("rows") != 33).count() == 0
    assert per_day.where("is_latest").count() == 1
