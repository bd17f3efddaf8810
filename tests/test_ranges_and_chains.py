"""Hand-made cases: long chains, ranges outside the data, and feeds without rows."""

from datetime import date

import pytest

from fundlens.context import FundingData
from fundlens.operators import quality, summary
from fundlens.operators.components import connected_components


def test_long_chains_come_back_whole(spark):
    links = spark.range(2000).selectExpr("id * 7919 % 2003 AS a", "(id + 1) * 7919 % 2003 AS b")
    found = connected_components(links).collect()
    assert len(found) == 2000 and {r.root for r in found} == {0}


def test_range_after_the_data_publishes_nothing(spark, sf_small):
    data = FundingData(spark, sf_small)
    assert summary.funding_summary(data.clean, data.catalog, start=date(2024, 2, 10)).rows.count() == 0
    with pytest.raises(ValueError):
        summary.funding_summary(data.clean, data.catalog, date(2023, 3, 2), date(2023, 3, 1))


def test_a_feed_without_rows_still_has_its_profile(spark, sf_small):
    raw = FundingData(spark, sf_small).raw.where("book = 'loan'")
    assert {r.book: r.row_count > 0 for r in quality.post_load_checks(raw).collect()} == {"loan": True, "deposit": False}
