"""Run-log edge cases: ties at the latest start, second boundaries, empty logs."""

from datetime import date, datetime

from fundlens import schemas
from fundlens.operators import runlog


def log(spark, rows):
    """A run log built from made-up runs."""
    return spark.createDataFrame(rows, schemas.RUN_LOG)


def run(i, name, start, end, ok, dt=None):
    return (i, name, dt, start, end, ok, None if ok else "ERROR: x", start)


def test_latest_status_tie_and_duration(spark):
    t0 = datetime(2023, 1, 2, 6, 0, 0, 900000)
    t1 = datetime(2023, 1, 2, 6, 0, 1, 100000)
    df = log(spark, [run(1, "a", datetime(2023, 1, 1), datetime(2023, 1, 1, 0, 0, 5), True),
                     run(2, "a", t0, t1, True), run(3, "a", t0, None, False)])
    assert runlog.latest_run_status(df).first()["status"] == "FAILED"
    assert runlog.latest_run_duration(df).first()["seconds"] == 1
    assert runlog.failed_run_count(df).first()["failed"] == 1


def test_empty_log(spark):
    df = log(spark, [])
    r = runlog.latest_run_status(df).first()
    assert r["start_time"] is None and r["status"] == "FAILED"
    assert runlog.failed_run_count(df).first()["failed"] is None
    assert runlog.latest_run_duration(df).first()["seconds"] is None


def test_failure_streaks_and_recovery(spark):
    d = [datetime(2023, 1, day) for day in range(1, 8)]
    df = log(spark, [run(1, "a", d[0], d[0], True), run(2, "a", d[1], d[1], False), run(3, "a", d[2], d[2], None),
                     run(4, "a", d[3], d[3], True), run(5, "a", d[4], d[4], False), run(6, "b", d[5], d[5], False)])
    got = {(r["procedure_name"], r["first_log_id"]): (r["last_log_id"], r["runs"], r["recovered_at"])
           for r in runlog.run_failure_streaks(df).collect()}
    assert got == {("a", 2): (3, 2, d[3]), ("a", 5): (5, 1, None), ("b", 6): (6, 1, None)}


def test_history_labels(spark):
    df = log(spark, [run(1, "a", datetime(2023, 1, 1), None, None, date(2023, 1, 1))])
    r = runlog.run_history(df).first()
    assert r["result"] == "Error" and r["seconds"] is None
