"""Publishing jobs: the daily run, a backdate, a backfill of a range and its restart.

Every job computes first, validates every date, and only then writes, so a
failing date never replaces rows already published for it.  The computed
rows are checkpointed to the cluster's shared checkpoint folder before
validation and writing: the write does not recompute the fact stages, and
a lost executor costs a re-read of the checkpoint, not of the feeds.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.positions import position_partials
from fundlens.operators.quality import days_needing_rerun
from fundlens.operators.restatements import FIGURES, as_of_last_run, differs
from fundlens.operators.summary import summary_from_partials, window_rows
from fundlens.plans.store import PUBLISHED, RunRecord, SummaryStore, error_text, new_run_id
from fundlens.session import cut_lineage
from fundlens.sources.lines import LineCatalog
from fundlens.sources.versioned import VersionedStore

DAILY = "funding_summary_daily"
BACKDATE = "funding_summary_backdate"
BACKFILL = "funding_summary_backfill"


class RunFailed(RuntimeError):
    """A publishing run refused a date; the published table is unchanged for it."""


@dataclass
class RunOutcome:
    published: DataFrame
    written_dates: list[date] = field(default_factory=list)
    failed_dates: dict[date, str] = field(default_factory=dict)


def _partials(clean: DataFrame, catalog: LineCatalog, start: date | None, end: date | None) -> DataFrame:
    # the partials are the only stage that reads the facts; once checkpointed, the checks and the
    # rows written are cheap recomputations from them
    return cut_lineage(position_partials(window_rows(clean, start, end), catalog))


def _compute(partials: DataFrame, catalog: LineCatalog, start: date | None, end: date | None):
    result = summary_from_partials(partials, catalog, start, end, require_classified=True)
    rows = result.rows
    status = {r["process_dt"]: (r["reason"], r["unclassified_rows"])
              for r in result.status.collect()}
    return rows, status


def _reason_text(reason: str, unclassified: int, d: date) -> str:
    if reason == "unclassified_rows":
        return error_text(f"{unclassified} rows still have no report line in the month to {d}",
                          "check the classification rules and the line dimension")
    if reason in ("no_input", "no_deposits", "no_loans"):
        return error_text(f"no input for {d}", reason.replace("_", " "))
    return error_text(f"a report line of {d} has only NULL balances or rates", reason)


class RunClock:
    """The time of a run: its start as given, everything later by the time that has passed since."""

    def __init__(self, started: datetime | None = None):
        self.started = started or datetime.now()
        self._begin = time.monotonic()

    def now(self) -> datetime:
        return self.started + timedelta(seconds=time.monotonic() - self._begin)


def publish_range(store: SummaryStore, clean: DataFrame, catalog: LineCatalog, start: date | None,
                  end: date | None, procedure: str, requested: date | None = None,
                  only_dates: set[date] | None = None, now: datetime | None = None,
                  log_each_date: bool = True, logged_failures: dict[date, str] | None = None,
                  clear_refused: set[date] | None = None, partials: DataFrame | None = None) -> RunOutcome:
    """Compute the summary of a range, replace its valid dates and log one run per date.

    Rows and log records become visible together.  Failures already in
    ``logged_failures`` aren't logged again.  A refused date keeps its published
    rows unless it is in ``clear_refused``.  ``partials`` takes the position
    partials of the range's months where they have been worked out already.
    """
    clock = RunClock(now)
    try:
        if partials is None:
            partials = _partials(clean, catalog, start, end)
        rows, status = _compute(window_rows(partials, start, end), catalog, start, end)
        if only_dates is not None:
            status = {d: s for d, s in status.items() if d in only_dates}
        good = sorted(d for d, (reason, _) in status.items() if reason is None)
        failed = {d: _reason_text(reason, n, d) for d, (reason, n) in status.items() if reason is not None}
        kept = (logged_failures or {}).items()
        records = [RunRecord(procedure, d if log_each_date else requested, clock.started, clock.now(), d not in failed,
                             failed.get(d)) for d in sorted(status) if (d, failed.get(d)) not in kept]
        store.publish(rows.where(F.col("process_dt").isin(good)) if good else None, new_run_id(), clock.started,
                      records, drop=(clear_refused or set()) & set(failed))
        return RunOutcome(published=store.read(), written_dates=good, failed_dates=failed)
    except Exception as exc:  # the run fails as a whole: log it, then re-raise
        store.append_log([RunRecord(procedure, requested, clock.started, clock.now(), False,
                                    error_text(str(exc).splitlines()[0] if str(exc) else type(exc).__name__,
                                               None, procedure))])
        raise


def run_daily_funding(store: SummaryStore, clean: DataFrame, catalog: LineCatalog,
                      report_date: date | None = None, now: datetime | None = None,
                      procedure: str = DAILY) -> RunOutcome:
    """Compute one date, replace it in the published table and log the run.

    Without a date the run takes the day before its start.  A refused date is
    logged with its reason, keeps whatever was published for it before, and
    raises ``RunFailed``.
    """
    started = now or datetime.now()
    d = report_date or (started.date() - timedelta(days=1))
    outcome = publish_range(store, clean, catalog, d, d, procedure, requested=report_date, now=started,
                            log_each_date=False)
    if outcome.failed_dates:
        raise RunFailed(outcome.failed_dates[d])
    return outcome


def backdate_funding_day(store: SummaryStore, clean: DataFrame, catalog: LineCatalog, report_date: date,
                         now: datetime | None = None) -> RunOutcome:
    """Re-run a past date; only that date is replaced, later dates keep their figures."""
    return run_daily_funding(store, clean, catalog, report_date, now, procedure=BACKDATE)


def backfill_funding_range(store: SummaryStore, clean: DataFrame, catalog: LineCatalog,
                           start: date | None = None, end: date | None = None,
                           now: datetime | None = None) -> RunOutcome:
    """Publish every valid date of a range in one job; refused dates are listed."""
    return publish_range(store, clean, catalog, start, end, BACKFILL, now=now)


def resume_backfill(store: SummaryStore, clean: DataFrame, catalog: LineCatalog,
                    start: date | None = None, end: date | None = None,
                    now: datetime | None = None) -> RunOutcome:
    """Finish an interrupted backfill: rewrite every date not complete from one run.

    Complete dates (every report line, all rows from a single run) are left
    alone; half-written, mixed or missing dates are recomputed and replaced
    whole, or emptied if they no longer pass their checks.  Restarting after
    success changes nothing, the run log included.
    """
    completeness = {r["process_dt"]: r["complete"] for r in store.date_completeness(catalog.report_ids).collect()}
    done = {d for d, complete in completeness.items() if complete}
    partials = None
    if start is None or end is None:
        # They name every date that has rows, and the dates to do are published from them: the feeds are merged once.
        partials = _partials(clean, catalog, start, end)
        bounds = partials.agg(F.min("process_dt").alias("a"), F.max("process_dt").alias("b")).first()
        if bounds["a"] is None:
            return RunOutcome(published=store.read())
        start, end = start or bounds["a"], end or bounds["b"]
    todo = {start + timedelta(days=i) for i in range((end - start).days + 1)} - done
    if not todo:
        return RunOutcome(published=store.read())
    logged = store.read_log().where((F.col("procedure_name") == BACKFILL) & ~F.col("is_successful"))
    known = {r["process_dt"]: r["error_log"] for r in logged.orderBy("log_id").collect()}
    return publish_range(store, clean, catalog, min(todo), max(todo), BACKFILL, only_dates=todo, now=now,
                         logged_failures=known, clear_refused=set(completeness) - done, partials=partials)


def publish_report_view(view: DataFrame, path: str) -> DataFrame:
    """Publish the reporting view for BI tools; readers see the old version or the new one, never a part."""
    tables = VersionedStore(view.sparkSession, path)
    tables.commit(tables.stage("report_view", view, dated=False))
    return tables.read("report_view", view.schema)


def restore_published(store: SummaryStore, raw: DataFrame, run_log: DataFrame, catalog: LineCatalog,
                      now: datetime | None = None) -> None:
    """Fill a store with the figures that the logged runs published, from the rows extracted by then."""
    sides = as_of_last_run(raw, run_log, catalog).where(F.col("published").isNotNull())
    rows = sides.select("process_dt", "funding_id", catalog.code_column(F.col("funding_id")).alias("funding_code"), "published.*")
    store.replace_dates(rows, new_run_id(), now or datetime.now())


def republish_stale_days(store: SummaryStore, raw: DataFrame, clean: DataFrame, catalog: LineCatalog, run_log: DataFrame,
                         now: datetime | None = None) -> DataFrame:
    """Re-run every date whose published figures are missing or stale, and count the lines that changed.

    Late rows make their own date and the later ones of its month stale.  Each
    date is replaced whole or, if it fails its checks, keeps its rows; all of
    it becomes visible in one step.
    """
    listed = {r["process_dt"]: r["reason"] for r in days_needing_rerun(raw, run_log).collect()}  # at most one row a date
    before, written = store.tables.version(), set()
    if listed:
        outcome = publish_range(store, clean, catalog, min(listed), max(listed), BACKDATE, only_dates=set(listed), now=now)
        written = set(outcome.written_dates)
    old = store.tables.read("summary", PUBLISHED, version=before)
    row = F.struct(*[F.col(c) for c in FIGURES])
    changed = (store.read().select("process_dt", "funding_id", row.alias("new"))
                    .join(old.select("process_dt", "funding_id", row.alias("old")), ["process_dt", "funding_id"], "left")
                    .where(F.col("old").isNull() | differs(F.col("new"), F.col("old")))
                    .groupBy("process_dt").agg(F.count(F.lit(1)).alias("changed")))
    days = store.spark.createDataFrame([(d, reason, "published" if d in written else "refused") for d, reason in sorted(listed.items())],
                                       "process_dt date, reason string, outcome string")
    lines = F.when(F.col("outcome") == "published", F.coalesce("changed", F.lit(0))).otherwise(0)
    return days.join(changed, "process_dt", "left").select("process_dt", "reason", "outcome", lines.cast("bigint").alias("changed_lines"))
