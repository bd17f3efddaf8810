"""Terms history, rates of new business, rate bridge, interest outlook and loan vintages."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens.context import FundingData
from fundlens.operators.classify import with_lines
from fundlens.operators.pricing import month_end_rate_bridge, new_business_rates
from fundlens.operators.snapshots import merge_snapshot_corrections
from fundlens.operators.terms import TermsHistory, account_terms_history, rows_not_restored
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, counting_rows, duck, spark_rows


@pytest.mark.parametrize("name", ["account_terms_history", "new_business_rates", "interest_outlook", "loan_vintages"])
@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(E, name)(spark, path), duck(path), reference_sql(name))


def test_history_in_batches_equals_one_pass(spark, odd_dir, scratch_dir):
    data = FundingData(spark, odd_dir)
    history, late = TermsHistory(spark, scratch_dir), F.col("extract_ts") >= "2023-07-01"
    history.update(merge_snapshot_corrections(data.raw.where(~late), data.catalog).clean)
    assert rows_not_restored(data.clean, history.read()).count() > 0
    for _ in range(2):  # the same batch twice changes nothing
        history.update(data.clean, data.raw.where(late))
        assert sorted(spark_rows(history.read()), key=str) == sorted(spark_rows(account_terms_history(data.clean)), key=str)
    assert rows_not_restored(data.clean, history.read()).count() == 0


def test_rate_bridge_adds_up_to_the_change_of_the_book(spark, sf_small):
    data = FundingData(spark, sf_small)
    found = month_end_rate_bridge(data.clean, data.catalog, data.published_summary).collect()
    groups = defaultdict(dict)
    for r in with_lines(data.clean, data.catalog).where("interest_rate IS NOT NULL").groupBy("process_dt", "book", "line_id").agg(
            F.count("*").alias("n"), F.sum("interest_rate").alias("s")).collect():
        groups[r.process_dt, r.book][r.line_id] = (r.n, Fraction(r.s))
    mean = lambda g: sum(s for _, s in g.values()) / sum(n for n, _ in g.values())
    ends = sorted({max(d for d, _ in groups if (d.year, d.month) == month) for month in {(d.year, d.month) for d, _ in groups}})
    expected = {}
    for p, d in zip(ends, ends[1:]):
        for book in ("deposit", "loan"):
            a, b = groups[p, book], groups[d, book]
            middle, total = (mean(a) + mean(b)) / 2, 0
            for line in a.keys() | b.keys():
                old, new = (Fraction(g[line][0], sum(n for n, _ in g.values())) if line in g else Fraction(0) for g in (a, b))
                before, after = ((g if line in g else other)[line] for g, other in ((a, b), (b, a)))
                before, after = before[1] / before[0], after[1] / after[0]
                effects = (old + new) / 2 * (after - before), (new - old) * ((before + after) / 2 - middle)
                total += sum(effects)
                expected[d, book, line] = effects
            assert total == mean(b) - mean(a)
    assert {(r.process_dt, r.book, r.funding_id) for r in found} == expected.keys()
    half = Fraction(1, 2_000_000)
    assert all(abs(Fraction(x) - y) <= half for r in found
               for x, y in zip((r.repricing, r.mix), expected[r.process_dt, r.book, r.funding_id]))


def test_outlook_merges_only_the_rows_of_its_date(spark, sf_small):
    """The filter on the latest date stands right above the feeds, below their merge."""
    nodes, filtered = [E.interest_outlook(spark, sf_small)._jdf.queryExecution().optimizedPlan()], []
    for node in nodes:
        below = [node.children().apply(i) for i in range(node.children().size())]
        nodes += below
        if node.nodeName() == "Filter" and "scalar-subquery" in node.condition().toString():
            filtered += [child.nodeName() for child in below]
    assert filtered and all("Relation" in name for name in filtered)


def test_new_business_merges_the_feeds_once(spark, odd_dir):
    data = FundingData(spark, odd_dir)
    clean, passed = counting_rows(data.clean)
    assert new_business_rates(clean, data.catalog).count() > 0
    assert passed.value == data.clean.count()
