"""Customer, liquidity and approximate analytics."""

import pytest

from fundlens import entrypoints as E
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", ["depositor_concentration", "customer_net_position", "maturity_ladder",
                                  "deposit_flows_by_month"])
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same_rows(getattr(E, name)(spark, odd_dir), duck(odd_dir), reference_sql(name))


def test_monthly_active_within_five_percent(spark, odd_dir):
    got = {(r["book"], r["month"]): r["active"] for r in E.approx_monthly_active_accounts(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        "SELECT book, CAST(date_trunc('month', process_dt) AS DATE), count(DISTINCT account_id) "
        f"FROM ({reference_sql('merge_snapshot_corrections')}) GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for book, month, n in exact:
        assert abs(got[(book, month)] - n) <= 0.05 * n


def test_balance_quantiles_within_rank_tolerance(spark, odd_dir):
    got = {(r["process_dt"], r["book"]): r for r in E.approx_balance_quantiles(spark, odd_dir).collect()}
    con = duck(odd_dir)
    rows = con.execute(f"SELECT process_dt, book, list(balance ORDER BY balance) FROM "
                       f"({reference_sql('merge_snapshot_corrections')}) WHERE balance IS NOT NULL GROUP BY ALL").fetchall()
    assert len(rows) == len(got)
    for d, book, values in rows:
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[(d, book)][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_depositors_shares(spark, odd_dir):
    got = {r["customer_id"]: r["share"] for r in E.approx_top_depositors(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        "WITH c AS (SELECT * FROM (" + reference_sql("merge_snapshot_corrections") + ") "
        "WHERE book = 'deposit' AND balance > 0) "
        "SELECT customer_id, sum(balance)::DOUBLE / (SELECT sum(balance)::DOUBLE FROM c) FROM c GROUP BY 1").fetchall()
    for cust, share in exact:
        if share >= 0.01:
            assert abs(got[cust] - share) <= 0.001
        if share < 0.009:
            assert cust not in got


def brute_force_chains(rows):
    """Union-find over every pair of accounts: the slow, obvious definition."""
    latest = {}
    for acc, cust, d, opened, matures in rows:
        if acc not in latest or d > latest[acc][0]:
            latest[acc] = (d, cust, opened, matures)
    parent = {a: a for a in latest}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, (_, ca, _, ma) in latest.items():
        for b, (_, cb, ob, _) in latest.items():
            if a != b and ca == cb and ma is not None and ma == ob:
                parent[find(a)] = find(b)
    comps = {}
    for a in latest:
        comps.setdefault(find(a), []).append(a)
    out = set()
    for members in comps.values():
        if len(members) >= 2:
            opens = [latest[m][2] for m in members if latest[m][2] is not None]
            for m in members:
                out.add((m, min(members), len(members), min(opens) if opens else None))
    return out


def test_rollover_chains_match_brute_force(spark, sf_small):
    from fundlens.context import FundingData
    data = FundingData(spark, sf_small)
    rows = [tuple(r) for r in data.clean.where("book = 'deposit'").select(
        "account_id", "customer_id", "process_dt", "open_date", "maturity_date").collect()]
    got = {tuple(r) for r in E.deposit_rollover_chains(spark, sf_small).collect()}
    assert got == brute_force_chains(rows)


def test_rollover_chains_hub_cases_match_brute_force(spark):
    """Made-up accounts: many renewals of one customer on one day, a zero-tenor account, lone maturities."""
    from datetime import date, datetime

    from fundlens import schemas
    from fundlens.operators.customers import deposit_rollover_chains
    d0, d1, d2 = date(2023, 1, 1), date(2023, 6, 1), date(2023, 9, 1)
    accts = [
        (1, 7, d0, d1), (2, 7, d0, d1), (3, 7, d0, d1),      # three maturing on d1
        (4, 7, d1, d2), (5, 7, d1, None),                    # two opened on d1
        (6, 7, d2, d2),                                      # zero tenor, opened on d2 where 4 matures
        (7, 8, d0, d1), (8, 8, d0, d1),                      # maturities with no renewal
        (9, 9, d1, d1),                                      # alone: opens and matures the same day
        (10, 10, None, d1), (11, 10, d1, None),              # link through a missing open date
    ]
    rows = [("deposit", date(2023, 12, 31), a, None, c, None, None, None, 1, None, o, m, None, -1,
             datetime(2024, 1, 1)) for a, c, o, m in accts]
    clean = spark.createDataFrame(rows, schemas.SNAPSHOT)
    got = {tuple(r) for r in deposit_rollover_chains(clean).collect()}
    want = brute_force_chains([(a, c, date(2023, 12, 31), o, m) for a, c, o, m in accts])
    assert got == want
    assert {r[0] for r in got} == {1, 2, 3, 4, 5, 6, 10, 11}


def test_liquidity_gap_matches_reference_sql(spark, odd_dir):
    assert_same_rows(E.liquidity_gap(spark, odd_dir), duck(odd_dir), reference_sql("liquidity_gap"))
