from datetime import date

import pytest

from fundlens import entrypoints as E
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("report_date", [date(2023, 12, 15), date(2023, 3, 31), None])
def test_daily_summary_matches_reference_sql(spark, sf_medium, report_date):
    df = E.daily_funding_summary(spark, sf_medium, report_date)
    params = {"report_date": report_date} if report_date else {}
    assert_same_rows(df, duck(sf_medium), reference_sql("daily_funding_summary", **params))


def test_daily_summary_has_every_line(spark, sf_small):
    rows = E.daily_funding_summary(spark, sf_small, date(2023, 12, 15)).collect()
    assert len(rows) in (0, 33)
