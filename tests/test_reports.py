"""Reports over the published summary, checked against reference SQL."""

import pytest

from fundlens import entrypoints as E
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck

VIEW_REPORTS = ["book_size", "loan_to_deposit", "ldr_band", "book_rates", "net_interest_spread",
                "ftp_margins", "casa_ratio", "short_tenor_share", "treasury_kpis_daily", "tenor_mix",
                "segment_mix", "ldr_breach_streaks", "data_freshness", "month_end_funding_pack",
                "as_of_caption", "tag_report_lines"]


@pytest.mark.parametrize("name", VIEW_REPORTS)
def test_report_matches_reference_sql(spark, sf_medium, name):
    df = getattr(E, name)(spark, sf_medium)
    assert_same_rows(df, duck(sf_medium), reference_sql(name))


def test_funding_trend_is_ordered(spark, sf_medium):
    df = E.funding_trend(spark, sf_medium)
    assert_same_rows(df, duck(sf_medium), reference_sql("funding_trend"), ordered=True)


def test_funding_report_in_report_order(spark, sf_medium):
    df = E.funding_report(spark, sf_medium)
    assert_same_rows(df, duck(sf_medium), reference_sql("funding_report"), ordered=True)


def test_report_view_matches_reference_sql(spark, sf_medium):
    df = E.report_view_rows(spark, sf_medium)
    assert_same_rows(df, duck(sf_medium), reference_sql("report_view"))
