"""Report-line dimension: validated load and the ordered edits feed."""

import random
from datetime import datetime, timedelta

import pytest

from fundlens import entrypoints as E
from fundlens import schemas
from fundlens.operators import dimension
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck


def test_load_matches_reference_sql(spark, sf_small, scratch_dir):
    df = E.load_report_lines(spark, sf_small, scratch_dir + "/lines")
    assert_same_rows(df, duck(sf_small), reference_sql("load_report_lines"))


def lines_frame(spark, rows):
    """A made-up line dimension for these tests."""
    t = datetime(2023, 1, 1)
    return spark.createDataFrame([(i, c, n, p, lvl, s, t, t) for i, c, n, p, lvl, s in rows], schemas.FUNDING_LINES)


def test_load_adds_unknown_once_and_rejects_bad_dimensions(spark):
    lines = lines_frame(spark, [(1, "DP", "A", None, 0, 1), (3, "DP01", "B", 1, 1, 2)])
    loaded = dimension.load_report_lines(lines)
    assert sorted(r["funding_id"] for r in loaded.collect()) == [-1, 1, 3]
    again = dimension.load_report_lines(loaded)
    assert sorted(r["funding_id"] for r in again.collect()) == [-1, 1, 3]
    with pytest.raises(dimension.DimensionRejected):
        dimension.load_report_lines(lines_frame(spark, [(1, "DP", "A", None, 0, 1), (2, "DP", "B", None, 0, 2)]))
    with pytest.raises(dimension.DimensionRejected):
        dimension.load_report_lines(lines_frame(spark, [(1, "DP", "A", 9, 0, 1)]))


def test_edits_apply_in_order(spark):
    lines = lines_frame(spark, [(1, "DP", "A", None, 0, 1), (3, "DP01", "B", 1, 1, 2)])
    t = [datetime(2023, 2, d) for d in range(1, 7)]
    changes = spark.createDataFrame([
        (10, 3, "DP01", "B renamed", 1, 1, 2, t[0]),
        (11, None, "DP02", "new line", 1, 1, 3, t[1]),
        (12, None, "DP02", "clashing code", 1, 1, 4, t[2]),
        (13, 99, "XX", "unknown id", None, 1, 5, t[3]),
        (14, 3, "DP01", "B renamed", 1, 1, 2, t[4]),
        (9, None, "DP03", "later id order", 1, 1, 6, t[5]),
    ], schemas.FUNDING_LINE_CHANGES)
    result = dimension.apply_line_changes(lines, changes)
    got = {r["funding_id"]: r for r in result.lines.collect()}
    assert got[3]["funding_name"] == "B renamed" and got[3]["rec_updated_dt"] == t[4]
    assert got[4]["funding_code"] == "DP02" and got[4]["rec_created_dt"] == t[1]
    assert got[5]["funding_code"] == "DP03"
    assert {(r["change_id"], r["reason"]) for r in result.skipped.collect()} == {
        (12, "duplicate_code"), (13, "unknown_funding_id")}


def one_by_one(lines, changes):
    """The same edits applied in a plain loop: (id -> (code, name, created, updated), skipped)."""
    start = datetime(2023, 1, 1)
    current, skipped = {i: (c, n, start, start) for i, c, n, *_ in lines}, []
    for change_id, target, code, name, *_, at in sorted(changes, key=lambda e: (e[-1], e[0])):
        if target is not None and target not in current:
            skipped.append((change_id, "unknown_funding_id"))
        elif any(held[0] == code and i != target for i, held in current.items()):
            skipped.append((change_id, "duplicate_code"))
        else:
            target = max(current) + 1 if target is None else target
            current[target] = (code, name, current[target][2] if target in current else at, at)
    return current, sorted(skipped)


@pytest.mark.parametrize("seed", [1, 2])
def test_edits_that_depend_on_each_other_match_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    lines = [(i, f"C{i}", f"line {i}", None, 0, i) for i in range(1, 5)]
    changes = [(n, rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 99]), f"C{rng.randint(1, 9)}", f"edit {n}", None, 0, n,
                datetime(2023, 2, 1) + timedelta(days=rng.randint(0, 20))) for n in range(40)]
    result = dimension.apply_line_changes(lines_frame(spark, lines), spark.createDataFrame(changes, schemas.FUNDING_LINE_CHANGES))
    current, skipped = one_by_one(lines, changes)
    assert {r.funding_id: (r.funding_code, r.funding_name, r.rec_created_dt, r.rec_updated_dt)
            for r in result.lines.collect()} == current
    assert sorted((r.change_id, r.reason) for r in result.skipped.collect()) == skipped
