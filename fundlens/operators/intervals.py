"""Reports on the time between snapshots.

A snapshot row holds until the account's next one.  These reports work on such
intervals instead of one row per account and day: a gap of any length costs
the same as a single day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlens.functions import rules
from fundlens.functions.numeric import wide_sum
from fundlens.functions.rules import month_start
from fundlens.operators.classify import with_lines
from fundlens.operators.report import month_end_funding_pack
from fundlens.schemas import DEPOSIT_BOOK, WIDE_AMOUNT
from fundlens.sources.lines import LineCatalog

MONEY = "decimal(38,2)"
DAYS_A_YEAR = 365


def account_window() -> WindowSpec:
    """One account's rows: a task holds single histories, never a whole customer or book."""
    return Window.partitionBy("book", "account_id")


def _wide(name: str) -> Column:
    """An amount column as a wide decimal, with 0 for NULL."""
    return F.coalesce(F.col(name).cast(WIDE_AMOUNT), F.lit(0).cast(WIDE_AMOUNT))


def yearly_to_money(total: Column, places: int = 2) -> Column:
    """Balance times percent times days, as money: divided by 100 and the days of a year, half-up to 2 places.

    Works on whole numbers, because a rounded decimal quotient could tip a tie; `places` are those of the rates.
    """
    unit = 10 ** places
    divisor = F.lit(2 * DAYS_A_YEAR * unit).cast("decimal(12,0)")
    doubled = (F.abs(total) * unit).cast(WIDE_AMOUNT) * 2 + DAYS_A_YEAR * unit
    cents = ((doubled - doubled % divisor) / divisor).cast("decimal(36,0)")
    return (F.when(total < 0, -cents).otherwise(cents) * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY)


def accrued_interest_by_month(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Interest and transfer income accrued per calendar month, book and line.

    Each row accrues from its date to the day before the account's next row,
    cut at month ends; an account's last row accrues for one day.
    """
    rows = with_lines(clean, catalog).select("book", "account_id", "process_dt", "line_id", "balance", "interest_rate",
                                             "transfer_rate")
    following = F.lead("process_dt").over(account_window().orderBy("process_dt"))
    held = rows.withColumn("until", F.coalesce(following, F.date_add("process_dt", 1)))
    months = F.sequence(month_start("process_dt"), month_start(F.date_sub("until", 1)), F.expr("INTERVAL 1 MONTH"))
    parts = held.select("*", F.explode(months).alias("month")).withColumn("days", F.datediff(
        F.least("until", F.add_months("month", 1)), F.greatest("process_dt", "month")))

    def accrued(rate: str) -> Column:
        amount = F.col("balance").cast("decimal(19,0)") * F.col(rate) * F.col("days").cast("decimal(5,0)")
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)

    sums = parts.groupBy("month", "book", F.col("line_id").cast("int").alias("funding_id")).agg(
        F.sum("days").cast("bigint").alias("account_days"),
        accrued("interest_rate").alias("ir"), accrued("transfer_rate").alias("tr"))
    interest, transfer = yearly_to_money(F.col("ir")), yearly_to_money(F.col("tr"))
    return sums.select("month", "book", "funding_id", "account_days", interest.alias("interest"),
                       transfer.alias("transfer"), (transfer - interest).cast(MONEY).alias("margin"))


def skipped_account_balances(clean: DataFrame) -> DataFrame:
    """Per book and calendar date, the accounts that the feed skipped and the balance they had before.

    An account joins the skipped ones on the day after a row and leaves them on
    its next row, so each gap is two entries in a running sum over the dates.
    """
    following = F.lead("process_dt").over(account_window().orderBy("process_dt"))
    rows = clean.select("book", "account_id", "process_dt", "balance").withColumn("until", following)
    gap = F.datediff("until", "process_dt") > 1

    def entry(dt: Column, reported: Column, accounts: Column, balance: Column) -> Column:
        return F.struct(dt.alias("process_dt"), reported.alias("reported"), accounts.alias("accounts"), balance.alias("skipped"))

    none, held = F.lit(0).cast(WIDE_AMOUNT), _wide("balance")
    entries = F.array_compact(F.array(
        entry(F.col("process_dt"), held, F.lit(0), none),
        F.when(gap, entry(F.date_add("process_dt", 1), none, F.lit(1), held)),
        F.when(gap, entry(F.col("until"), none, F.lit(-1), -held))))
    per_day = rows.select("book", F.explode(entries).alias("e")).groupBy("book", "e.process_dt").agg(
        F.sum("e.reported").alias("reported"), F.sum("e.accounts").alias("accounts"), F.sum("e.skipped").alias("skipped"))
    calendar = per_day.groupBy("book").agg(F.min("process_dt").alias("a"), F.max("process_dt").alias("b")).select(
        "book", F.explode(F.sequence("a", "b")).alias("process_dt"))
    so_far = Window.partitionBy("book").orderBy("process_dt").rowsBetween(Window.unboundedPreceding, 0)  # one row a date
    return calendar.join(per_day, ["book", "process_dt"], "left").select(
        "process_dt", "book", F.coalesce("reported", none).cast(WIDE_AMOUNT).alias("reported_balance"),
        F.coalesce(F.sum("accounts").over(so_far), F.lit(0)).cast("bigint").alias("skipped_accounts"),
        F.coalesce(F.sum("skipped").over(so_far), none).cast(WIDE_AMOUNT).alias("skipped_balance"))


BRIDGE = ["opening", "opened", "closed", "moved", "changed", "feed_gap", "closing"]


def month_end_balance_bridge(clean: DataFrame, catalog: LineCatalog, summary: DataFrame) -> DataFrame:
    """What moved each line's balance from one month-end report to the next.

    Every account adds its balance before, its balance after and the causes of
    the change to the lines it stood on, so the causes always add up.
    """
    ends = month_end_funding_pack(summary).select("process_dt").distinct()
    order = Window.orderBy("process_dt")  # one row a month
    ends = ends.select("process_dt", F.lag("process_dt").over(order).alias("before"), F.lead("process_dt").over(order).alias("after"))
    rows = (with_lines(clean, catalog)
            .select("book", "account_id", "process_dt", F.col("line_id").cast("int").alias("line"), _wide("balance").alias("balance"))
            .withColumn("first", F.min("process_dt").over(account_window())).withColumn("last", F.max("process_dt").over(account_window()))
            .join(ends, "process_dt"))
    # A row is the later one of the period that ends on it, and the earlier one of the period that starts with it.
    periods = F.array(F.struct(F.col("process_dt").alias("dt"), F.col("before").alias("since"), F.lit(True).alias("is_end")),
                      F.struct(F.col("after").alias("dt"), F.col("process_dt").alias("since"), F.lit(False).alias("is_end")))
    sides = rows.select("*", F.explode(periods).alias("p")).where(F.col("p.dt").isNotNull() & F.col("p.since").isNotNull())
    state = F.struct("line", "balance")
    accounts = sides.groupBy("book", "account_id", "p.dt", "p.since", "first", "last").agg(
        F.max(F.when(F.col("p.is_end"), state)).alias("b"), F.max(F.when(~F.col("p.is_end"), state)).alias("a"))
    a, b, none = F.col("a"), F.col("b"), F.lit(0).cast(WIDE_AMOUNT)

    def part(line: Column, **amounts: Column) -> Column:
        return F.struct(line.alias("line"), *(amounts.get(n, none).cast(WIDE_AMOUNT).alias(n) for n in BRIDGE))

    new, gone = F.col("first") >= F.col("since"), F.col("last") <= F.col("dt")
    moved = a["line"] != b["line"]
    entries = (F.when(a.isNull(), F.array(part(b["line"], closing=b["balance"], opened=F.when(new, b["balance"]).otherwise(none),
                                               feed_gap=F.when(new, none).otherwise(b["balance"]))))
                .when(b.isNull(), F.array(part(a["line"], opening=a["balance"], closed=F.when(gone, -a["balance"]).otherwise(none),
                                               feed_gap=F.when(gone, none).otherwise(-a["balance"]))))
                .otherwise(F.array(part(a["line"], opening=a["balance"], moved=F.when(moved, -a["balance"]).otherwise(none)),
                                   part(b["line"], closing=b["balance"], changed=b["balance"] - a["balance"],
                                        moved=F.when(moved, a["balance"]).otherwise(none)))))
    return (accounts.select(F.col("dt").alias("process_dt"), "book", F.explode(entries).alias("e"))
                    .groupBy("process_dt", "book", F.col("e.line").alias("funding_id"))
                    .agg(*(F.sum(f"e.{n}").cast(WIDE_AMOUNT).alias(n) for n in BRIDGE)))


def maturing_deposit_outcomes(clean: DataFrame) -> DataFrame:
    """What became of the deposits maturing in each month: withdrawn early, renewed or paid out.

    A deposit is renewed when its customer opened another one on its maturity
    date.  That is read from the number of accounts per customer and opening
    date, so no pairs of accounts are formed.
    """
    rows = clean.where(F.col("book") == DEPOSIT_BOOK)
    described = rows.groupBy("account_id").agg(F.max(F.struct(
        "process_dt", "customer_id", "open_date", "maturity_date", "close_date", "balance")).alias("r")).select("account_id", "r.*")
    span = rows.agg(F.min("process_dt").alias("first"), F.max("process_dt").alias("last"))
    maturing = described.join(F.broadcast(span), F.col("maturity_date").between(F.col("first"), F.col("last")))
    opened = described.groupBy("customer_id", F.col("open_date").alias("maturity_date")).agg(F.count(F.lit(1)).alias("openings"))
    own = F.when(F.col("open_date") == F.col("maturity_date"), 1).otherwise(0)
    outcome = (F.when(F.col("close_date") < F.col("maturity_date"), F.lit("early"))
                .when(F.coalesce("openings", F.lit(0)) > own, F.lit("renewed")).otherwise(F.lit("paid_out")))
    judged = maturing.join(opened, ["customer_id", "maturity_date"], "left").select(
        month_start("maturity_date").alias("month"), rules.deposit_bucket_code().alias("funding_code"), "balance", outcome.alias("outcome"))
    return judged.groupBy("month", "funding_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        *(wide_sum(F.when(F.col("outcome") == name, _wide("balance")).otherwise(F.lit(0))).alias(name)
          for name in ("early", "renewed", "paid_out")))
