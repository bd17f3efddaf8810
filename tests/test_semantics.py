"""Hand-worked cases for the rules that decide the numbers.

The accounts below are made up for these tests; the expected figures were
worked out by hand from the report's rules.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions import rules
from fundlens.operators import kpis, report, summary
from fundlens.operators.snapshots import merge_snapshot_corrections
from fundlens.sources.lines import LineCatalog
from fundlens.sources.tables import read_table

OPEN = date(2023, 11, 30)
D = date(2023, 12, 3)
DAYS = [date(2023, 11, 30), date(2023, 12, 1), date(2023, 12, 2), date(2023, 12, 3)]

# (account, account_type, tenor, rate, transfer rate, balances on the four days)
DEPOSITS = [
    (1, "Individual", None, "0.30", "5.00", [999, 100, 200, 301]),
    (2, "Business", 180, "6.40", "7.87", [None, 1000, None, 2000]),
    (3, "Individual", 14, "0.50", "5.11", [None, 50, 50, None]),
    (4, None, 0, "6.35", "7.83", [None, None, None, 400]),
    (5, "Business", 195, None, "7.91", [None, None, None, 500]),
]
# (account, product, segment, tenor, rate, transfer rate, balances, days past due on the last day)
LOANS = [
    (11, "OTHER", "Business", 365, "12.05", "13.43", [None, 700, 700, 700], 1),
    (12, "CV CCSTK", "Individual", 2000, "12.10", "13.58", [None, 300, 300, 300], 0),
    (13, "OTHER", "Business", None, "12.52", "13.81", [None, None, 900, 900], 0),
]


def dec(x):
    return None if x is None else Decimal(x)


def raw_rows(drop=()):
    rows = []
    for acc, atype, tenor, rate, vof, bals in DEPOSITS:
        for day, bal in zip(DAYS, bals):
            if bal is None or (acc, day) in drop:
                continue
            mat = None if tenor is None else OPEN + timedelta(days=tenor)
            close = date(2023, 12, 1) if acc == 4 else None
            rows.append(("deposit", day, acc, atype, 100 + acc, "Business", dec(rate), dec(vof), bal, None,
                         OPEN, mat, close, -1, datetime.combine(day + timedelta(days=1), datetime.min.time())))
    for acc, product, seg, tenor, rate, cof, bals, last_dpd in LOANS:
        for day, bal in zip(DAYS, bals):
            if bal is None or (acc, day) in drop:
                continue
            mat = None if tenor is None else OPEN + timedelta(days=tenor)
            dpd = last_dpd if day == D else 0
            rows.append(("loan", day, acc, product, 200 + acc, seg, dec(rate), dec(cof), bal, dpd,
                         OPEN, mat, None, -1, datetime.combine(day + timedelta(days=1), datetime.min.time())))
    return rows


def with_odd_rows(rows):
    """Add an exact repeat, an older version and a conflicting pair, all made up."""
    repeat = rows[0]
    older = list(rows[1])
    older[8] = 123456
    older[14] = older[14] - timedelta(hours=5)
    conflict_a = ("deposit", date(2023, 12, 2), 99, "Business", 199, "Business", Decimal("1.00"),
                  Decimal("2.00"), 5, None, OPEN, None, None, -1, datetime(2023, 12, 3))
    conflict_b = conflict_a[:8] + (6,) + conflict_a[9:]
    return rows + [repeat, tuple(older), conflict_a, conflict_b]


@pytest.fixture(scope="module")
def lines(spark, sf_small):
    return read_table(spark, sf_small, "funding_lines")


def clean_of(spark, rows, lines):
    raw = spark.createDataFrame(rows, schemas.SNAPSHOT)
    return merge_snapshot_corrections(raw, LineCatalog.from_frame(lines)).clean


EXPECTED = {
    # code: (balance, mtd average, accounts, rate, transfer rate, margin)
    "DP": (3201, "1533.67", 4, "4.350000", "7.152500", "2.802500"),
    "DP01001": (301, "200.33", 1, "0.300000", "5.000000", "4.700000"),
    "DP01004": (2500, "1750.00", 2, "6.400000", "7.890000", "1.490000"),
    "DP02001": (2500, "1750.00", 2, "6.400000", "7.890000", "1.490000"),
    "DP010010": (400, "400.00", 1, "6.350000", "7.830000", "1.480000"),
    "DP02002": (701, "367.00", 2, "3.325000", "6.415000", "3.090000"),
    "LN": (1900, "1600.00", 3, "12.223333", "13.606667", "1.383334"),
    "LN01001": (700, "700.00", 1, "12.050000", "13.430000", "1.380000"),
    "LN01002": (300, "300.00", 1, "12.100000", "13.580000", "1.480000"),
    "LN02002": (300, "300.00", 1, "12.100000", "13.580000", "1.480000"),
    "LN01008": (900, "900.00", 1, "12.520000", "13.810000", "1.290000"),
    "LN02001": (1600, "1300.00", 2, "12.285000", "13.620000", "1.335000"),
}
for group, section in (("DP01", "DP"), ("DP02", "DP"), ("LN01", "LN"), ("LN02", "LN")):
    EXPECTED[group] = EXPECTED[section]


def test_hand_worked_day(spark, lines):
    clean = clean_of(spark, with_odd_rows(raw_rows()), lines)
    catalog = LineCatalog.from_frame(lines)
    rows = {r["funding_code"]: r for r in summary.daily_funding_summary(clean, catalog, D).collect()}
    assert len(rows) == 33
    for code, r in rows.items():
        want = EXPECTED.get(code, (0, "0.00", 0, "0.000000", "0.000000", "0.000000"))
        got = (r["balance"], r["avg_balance_mtd"], r["acct_cnt"], r["interest_rate"], r["vof_cof_rate"], r["margin"])
        assert got == (want[0], Decimal(want[1]), want[2], Decimal(want[3]), Decimal(want[4]), Decimal(want[5])), code
    view = report.report_view(summary.daily_funding_summary(clean, catalog, D), lines)
    margins = {r["funding_code"]: r["margin"] for r in view.collect()}
    assert margins["LN"] == Decimal("1.39") and margins["LN02001"] == Decimal("1.33")
    k = kpis.treasury_kpis_daily(view).first()
    assert k["ldr"] == pytest.approx(1900 / 3201) and k["band"] == "green"
    assert k["spread"] == pytest.approx(7.87) and k["casa_share"] == pytest.approx(301 / 3201)


def test_two_days_selected_add_balances(spark, lines):
    clean = clean_of(spark, raw_rows(), lines)
    catalog = LineCatalog.from_frame(lines)
    both = summary.funding_summary(clean, catalog, date(2023, 12, 2), D).rows
    totals = both.groupBy().agg(F.sum(F.when(F.col("funding_code") == "LN", F.col("balance"))).alias("ln"),
                                F.sum(F.when(F.col("funding_code") == "DP", F.col("balance"))).alias("dp")).first()
    assert (totals["ln"], totals["dp"]) == (3800, 3451)


def test_refusals(spark, lines):
    catalog = LineCatalog.from_frame(lines)
    clean = clean_of(spark, raw_rows(), lines)
    status = {r["process_dt"]: r["reason"] for r in
              summary.funding_summary(clean, catalog, DAYS[0], date(2023, 12, 4)).status.collect()}
    assert status[date(2023, 11, 30)] == "no_loans"
    assert status[date(2023, 12, 4)] == "no_input"
    assert status[D] is None
    # without deposit 2 on the day, the 6-month bucket has only a NULL rate
    clean = clean_of(spark, raw_rows(drop={(2, D)}), lines)
    assert summary.daily_funding_summary(clean, catalog, D).count() == 0
    # without the 1-3 week line, two rows of the month stay unclassified
    fewer = LineCatalog.from_frame(lines.where(F.col("funding_code") != "DP01002"))
    clean = clean_of(spark, raw_rows(), lines)
    st = summary.funding_summary(clean, fewer, D, D).status.first()
    assert (st["reason"], st["unclassified_rows"]) == ("unclassified_rows", 2)


def test_merge_keeps_latest_and_rejects_conflicts(spark, lines):
    raw = spark.createDataFrame(with_odd_rows(raw_rows()), schemas.SNAPSHOT)
    merged = merge_snapshot_corrections(raw, LineCatalog.from_frame(lines))
    assert merged.clean.count() == len(raw_rows())
    rejected = merged.rejected.collect()
    assert [(r["account_id"], r["reason"]) for r in rejected] == [(99, "conflicting_versions")]


@pytest.mark.parametrize("tenor,code", [
    (None, "DP01001"), (-5, "DP010010"), (0, "DP010010"), (1, "DP01002"), (24, "DP01002"), (25, "DP01003"),
    (165, "DP01003"), (166, "DP01004"), (195, "DP01004"), (196, "DP01005"), (225, "DP01005"),
    (226, "DP01006"), (345, "DP01006"), (346, "DP01007"), (375, "DP01007"), (376, "DP01008"),
    (405, "DP01008"), (406, "DP01009"), (705, "DP01009"), (706, "DP010010")])
def test_deposit_bucket_edges(spark, tenor, code):
    mat = None if tenor is None else OPEN + timedelta(days=tenor)
    df = spark.createDataFrame([(OPEN, mat)], "open_date date, maturity_date date")
    assert df.select(rules.deposit_bucket_code()).first()[0] == code


def test_deposit_maturity_without_open_date_is_catch_all(spark):
    df = spark.createDataFrame([(None, OPEN)], "open_date date, maturity_date date")
    assert df.select(rules.deposit_bucket_code()).first()[0] == "DP010010"


@pytest.mark.parametrize("tenor,product,dpd,code", [
    (-5, "X", 0, "LN01004"), (0, "X", 0, "LN01004"), (365, "X", 0, "LN01004"), (366, "X", 0, "LN01005"),
    (1825, "X", 0, "LN01005"), (1826, "X", 0, "LN01006"), (3650, "X", 0, "LN01006"), (3651, "X", 0, "LN01007"),
    (5475, "X", 0, "LN01007"), (5476, "X", 0, "LN01008"), (None, "X", 0, "LN01008"),
    (30, "CV CCSTK", 3, "LN01001"), (30, "CV VND LS USD", 0, "LN01003"), (30, "CV CCSTK ", 0, "LN01004"),
    (30, "cv ccstk", 0, "LN01004"), (30, "X", -2, "LN01004")])
def test_loan_bucket_edges(spark, tenor, product, dpd, code):
    mat = None if tenor is None else OPEN + timedelta(days=tenor)
    df = spark.createDataFrame([(OPEN, mat, product, dpd)],
                               "open_date date, maturity_date date, account_type string, day_past_due int")
    assert df.select(rules.loan_bucket_code()).first()[0] == code


@pytest.mark.parametrize("label,code", [("Business", "DP02001"), ("business", "DP02002"), ("", "DP02002"),
                                        (" Business", "DP02002"), ("Business ", "DP02002"), (None, "DP02002")])
def test_segment_labels(spark, label, code):
    df = spark.createDataFrame([("deposit", label, None)], "book string, account_type string, customer_type string")
    assert df.select(rules.segment_code()).first()[0] == code


def test_rounding_tie_is_exact(spark):
    from fundlens.functions.numeric import exact_mean
    rows = [(Decimal("3.01"),)] * 69 + [(Decimal("3.00"),)] * 91
    df = spark.createDataFrame(rows, "r decimal(6,2)")
    got = df.agg(exact_mean(F.sum("r"), F.count("r"), 6)).first()[0]
    assert got == Decimal("3.004313")


def test_ldr_band_edges(spark):
    view = spark.createDataFrame(
        [(date(2023, 1, d), code, bal, Decimal("1.00"), Decimal("2.00"))
         for d, ln in ((1, 8499), (2, 8500), (3, 9000), (4, 9001)) for code, bal in (("DP", 10000), ("LN", ln))],
        "process_dt date, funding_code string, balance bigint, interest_rate decimal(12,2), vof_cof_rate decimal(12,2)")
    bands = {r["process_dt"].day: r["band"] for r in kpis.kpis(view, "band").collect()}
    assert bands == {1: "green", 2: "amber", 3: "amber", 4: "red"}
