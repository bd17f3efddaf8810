"""Data-quality guards and profiles of the feeds and the published summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import exact_mean, wide_sum
from fundlens.functions.rules import month_start
from fundlens.operators.snapshots import row_rule_failures
from fundlens.schemas import BOOKS, DEPOSIT_BOOK, LOAN_BOOK, MAX_TEXT, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, WIDE_AMOUNT
from fundlens.sources.lines import UNKNOWN_ID, LineCatalog


def _calendar(partials: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last date of the partials."""
    first = partials.select(F.min("process_dt")).scalar()
    last = partials.select(F.max("process_dt")).scalar()
    return partials.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("process_dt"))


def input_presence(partials: DataFrame) -> DataFrame:
    """Clean rows of each book on every calendar date, and whether a run may use the date."""
    per_day = partials.groupBy("process_dt").agg(
        F.sum(F.when(F.col("book") == DEPOSIT_BOOK, F.col("n_rows")).otherwise(0)).alias("deposit_rows"),
        F.sum(F.when(F.col("book") == LOAN_BOOK, F.col("n_rows")).otherwise(0)).alias("loan_rows"))
    out = _calendar(partials).join(per_day, "process_dt", "left").na.fill(0, ["deposit_rows", "loan_rows"])
    dep, loan = F.col("deposit_rows"), F.col("loan_rows")
    status = (F.when((dep > 0) & (loan > 0), F.lit("ok"))
               .when((dep == 0) & (loan == 0), F.lit("no_input"))
               .when(dep == 0, F.lit("no_deposits"))
               .otherwise(F.lit("no_loans")))
    return out.select("process_dt", dep.cast("bigint").alias("deposit_rows"),
                      loan.cast("bigint").alias("loan_rows"), status.alias("status"))


def unclassified_rows(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Rows without a valid report line in each date's month-to-date window, per book."""
    unknown = (F.col("line_id") == UNKNOWN_ID) | ~catalog.is_known_id(F.col("line_id"))
    per_day = partials.groupBy("book", "process_dt").agg(
        F.sum(F.when(unknown, F.col("n_rows")).otherwise(0)).alias("day_unclassified"))
    mtd = (Window.partitionBy("book", month_start("process_dt")).orderBy("process_dt")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select("book", "process_dt",
                          F.sum("day_unclassified").over(mtd).cast("bigint").alias("unclassified"))


def control_totals(partials: DataFrame) -> DataFrame:
    """Clean rows, total balance and mean customer rate per book and calendar date."""
    per_day = partials.groupBy("process_dt", "book").agg(
        F.sum("n_rows").alias("rows"), F.sum("bal_sum").alias("bal_sum"), F.sum("bal_n").alias("bal_n"),
        F.sum("ir_sum").alias("ir_sum"), F.sum("ir_n").alias("ir_n"))
    grid = _calendar(partials).select("process_dt", F.explode(F.array(*[F.lit(b) for b in BOOKS])).alias("book"))
    out = grid.join(per_day, ["process_dt", "book"], "left")
    return out.select(
        "process_dt", "book", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("bal_n") > 0, F.col("bal_sum")).cast(WIDE_AMOUNT).alias("balance"),
        exact_mean(F.col("ir_sum"), F.col("ir_n"), 2, "decimal(8,2)").alias("mean_rate"))


def post_load_checks(raw: DataFrame) -> DataFrame:
    """Profile of each raw feed: counts, date coverage, repeated keys and NULLs."""
    keyed = raw.where(F.col("account_id").isNotNull())
    repeated = (keyed.groupBy("book", "process_dt", "account_id").count().where(F.col("count") > 1)
                     .groupBy("book").agg(F.count(F.lit(1)).alias("duplicate_keys")))

    def nulls(c):
        return F.count_if(F.col(c).isNull()).alias(f"null_{c}")

    profile = raw.groupBy("book").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("process_dt").cast("int").alias("distinct_days"),
        F.min("process_dt").alias("first_date"), F.max("process_dt").alias("last_date"),
        nulls("account_id"), nulls("interest_rate"), nulls("transfer_rate"), nulls("balance"),
        nulls("maturity_date"))
    books = raw.sparkSession.createDataFrame([(b,) for b in BOOKS], "book string")
    return (books.join(profile, "book", "left").join(repeated, "book", "left")
                 .na.fill(0, ["row_count", "distinct_days", "null_account_id", "null_interest_rate", "null_transfer_rate",
                              "null_balance", "null_maturity_date"])
                   .select("book", "row_count", "distinct_days", "first_date", "last_date",
                           F.coalesce(F.datediff("last_date", "first_date") + 1 - F.col("distinct_days"), F.lit(0)).cast("int")
                           .alias("missing_days"),
                           F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
                           "null_account_id", "null_interest_rate", "null_transfer_rate", "null_balance",
                           "null_maturity_date"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once, with their row and distinct-version counts.

    Identical rows are counted first (combined map-side), then versions per
    key, so a flood of copies of one key never lands whole in one task.
    """
    versions = (raw.where(F.col("account_id").isNotNull())
                   .groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy(*SNAPSHOT_KEY)
                    .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                         F.max("extract_ts").alias("latest_extract"))
                    .where(F.col("rows") > 1)
                    .select("book", "process_dt", "account_id", F.col("rows").cast("bigint"),
                            F.col("versions").cast("bigint"), "latest_extract"))


def snapshot_constraint_violations(raw: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Raw rows breaking each table constraint, per book; zero counts included.

    ``repeated_row`` counts rows beyond the first of identical rows and
    ``repeated_key`` the rows whose key, with an account, appears in more than
    one distinct row.
    One shuffle by the key: the identical-row and version counts are both
    taken per key.
    """
    row_rules = [(name, cond) for name, cond in row_rule_failures(catalog)]
    rules = [("null_account_id", F.col("account_id").isNull())] + row_rules
    per_row = raw.select("book", *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in rules])
    totals = per_row.groupBy("book").agg(*[F.sum(name).alias(name) for name, _ in rules])

    # identical rows collapse map-side first, then versions are counted per key; both steps are
    # aggregations, so floods of copies or of versions of one key never land whole in one task
    versions = raw.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("key_versions"),
                                                  F.sum("copies").alias("key_rows"),
                                                  F.sum(F.col("copies") - 1).alias("extra_copies"))
    repeats = per_key.groupBy("book").agg(
        F.sum("extra_copies").alias("repeated_row"),
        F.sum(F.when((F.col("key_versions") > 1) & F.col("account_id").isNotNull(), F.col("key_rows")).otherwise(0)).alias("repeated_key"))
    names = [n for n, _ in rules] + ["repeated_row", "repeated_key"]
    grid = raw.sparkSession.createDataFrame([(b,) for b in BOOKS], "book string")
    joined = grid.join(totals, "book", "left").join(repeats, "book", "left")
    stacked = joined.select("book", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
        for n in names])).alias("r"))
    out = stacked.select("book", "r.rule", "r.violations")
    return out.where((F.col("book") == LOAN_BOOK) | (F.col("rule") != "null_day_past_due"))


def reconcile_summary_to_source(summary: DataFrame, controls: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Check every published date against source control totals and its own breakdowns."""
    def code_id(code):
        return catalog.id_of(code)

    def children(code):
        parent = code_id(code)
        return [l.funding_id for l in catalog.lines if l.funding_parent_id == parent and l.funding_level == 2]

    bal = F.col("balance").cast(WIDE_AMOUNT)
    fid = F.col("funding_id")

    def pick(code, col):
        return F.max(F.when(fid == code_id(code), F.col(col)))

    def child_sum(code):
        ids = children(code)
        cond = fid.isin(ids) if ids else F.lit(False)
        return F.sum(F.when(cond, bal))

    per_day = summary.groupBy("process_dt").agg(
        pick("DP", "balance").alias("DP_bal"), pick("LN", "balance").alias("LN_bal"),
        pick("DP", "acct_cnt").alias("DP_cnt"), pick("LN", "acct_cnt").alias("LN_cnt"),
        child_sum("DP01").alias("DP01_children"), child_sum("DP02").alias("DP02_children"),
        child_sum("LN01").alias("LN01_children"), child_sum("LN02").alias("LN02_children"))
    ctl = controls.groupBy("process_dt").agg(
        F.max(F.when(F.col("book") == DEPOSIT_BOOK, F.col("balance"))).alias("dp_ctl_bal"),
        F.max(F.when(F.col("book") == LOAN_BOOK, F.col("balance"))).alias("ln_ctl_bal"),
        F.max(F.when(F.col("book") == DEPOSIT_BOOK, F.col("rows"))).alias("dp_ctl_rows"),
        F.max(F.when(F.col("book") == LOAN_BOOK, F.col("rows"))).alias("ln_ctl_rows"))
    joined = per_day.join(ctl, "process_dt", "left")

    def check(name, expected, actual):
        return F.struct(F.lit(name).alias("check"), expected.cast(WIDE_AMOUNT).alias("expected"),
                        actual.cast(WIDE_AMOUNT).alias("actual"))

    checks = F.array(
        check("dp_balance", F.col("dp_ctl_bal"), F.col("DP_bal")),
        check("ln_balance", F.col("ln_ctl_bal"), F.col("LN_bal")),
        check("dp_count", F.col("dp_ctl_rows"), F.col("DP_cnt")),
        check("ln_count", F.col("ln_ctl_rows"), F.col("LN_cnt")),
        check("dp_tenor", F.col("DP_bal"), F.col("DP01_children")),
        check("dp_segment", F.col("DP_bal"), F.col("DP02_children")),
        check("ln_tenor", F.col("LN_bal"), F.col("LN01_children")),
        check("ln_segment", F.col("LN_bal"), F.col("LN02_children")))
    return (joined.select("process_dt", F.explode(checks).alias("c"))
                  .select("process_dt", "c.check", "c.expected", "c.actual",
                          F.col("c.expected").eqNullSafe(F.col("c.actual")).alias("ok")))


SUMMARY_PROCEDURES = ["funding_summary_daily", "funding_summary_backdate"]


def run_business_date() -> Column:
    """A run's business date: its process_dt, or the day before its start when NULL."""
    return F.coalesce(F.col("process_dt"), F.date_sub(F.to_date("start_time"), 1))


def last_good_runs(run_log: DataFrame) -> DataFrame:
    """Start of the latest successful summary run of each business date, as (process_dt, last_ok)."""
    return (run_log.where(F.col("procedure_name").isin(SUMMARY_PROCEDURES) & F.col("is_successful"))
                   .groupBy(run_business_date().alias("process_dt"))
                   .agg(F.max("start_time").alias("last_ok")))


def days_needing_rerun(raw: DataFrame, run_log: DataFrame) -> DataFrame:
    """Dates whose published figures are missing or stale after late rows arrived.

    For each date D with raw rows in both books, the latest successful
    summary run is compared with the extract times of the raw rows of D's
    month-to-date window.  The per-date thresholds are one row per date,
    so they are broadcast; each raw row meets at most the dates of its own
    month (31) and the counts are aggregated map-side.
    """
    both = (raw.groupBy("process_dt")
               .agg(F.count_distinct("book").alias("books"))
               .where(F.col("books") == 2).select("process_dt"))
    dates = both.join(last_good_runs(run_log), "process_dt", "left")
    thresholds = F.broadcast(dates.where(F.col("last_ok").isNotNull())
                                  .select(F.col("process_dt").alias("report_dt"), "last_ok",
                                          month_start("process_dt").alias("month")))
    late = (raw.select("process_dt", "extract_ts", month_start("process_dt").alias("month"))
               .join(thresholds, "month")
               .where((F.col("process_dt") <= F.col("report_dt")) & (F.col("extract_ts") > F.col("last_ok")))
               .groupBy("report_dt").agg(F.count(F.lit(1)).alias("late_rows")))
    out = dates.join(late, dates.process_dt == late.report_dt, "left")
    reason = (F.when(F.col("last_ok").isNull(), F.lit("never_published"))
               .when(F.coalesce(F.col("late_rows"), F.lit(0)) > 0, F.lit("late_rows")))
    return (out.withColumn("reason", reason).where(F.col("reason").isNotNull())
               .select("process_dt", "reason", "last_ok",
                       F.when(F.col("reason") == "never_published", F.lit(0))
                        .otherwise(F.col("late_rows")).cast("bigint").alias("late_rows")))


def reconcile_report(actual: DataFrame, expected: DataFrame, keys: list[str], measures: list[str],
                     tolerance: float = 0.0) -> DataFrame:
    """Every difference between a computed report and a control report.

    Rows are matched on ``keys`` with a full outer join; a line missing on
    either side, or a measure differing by more than ``tolerance`` (NULLs
    equal), is listed with both values.
    """
    a = actual.select(*keys, *[F.col(m).alias(f"actual_{m}") for m in measures])
    e = expected.select(*keys, *[F.col(m).alias(f"expected_{m}") for m in measures])
    joined = a.join(e, keys, "full")
    out = None
    for m in measures:
        av, ev = F.col(f"actual_{m}"), F.col(f"expected_{m}")
        same = av.eqNullSafe(ev) if tolerance == 0 else (
            (av.isNull() & ev.isNull()) | (F.abs(av.cast("double") - ev.cast("double")) <= tolerance))
        diff = joined.where(~F.coalesce(same, F.lit(False))).select(
            *keys, F.lit(m).alias("measure"), av.cast("string").alias("actual"), ev.cast("string").alias("expected"))
        out = diff if out is None else out.unionByName(diff)
    return out
