"""Rates of new business, what moved a book's average rate, and where interest is heading."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import wide_sum
from fundlens.functions.rules import month_start
from fundlens.operators.classify import with_lines
from fundlens.operators.intervals import yearly_to_money
from fundlens.operators.positions import balance_weighted_rates
from fundlens.operators.report import month_end_funding_pack
from fundlens.operators.summary import reused
from fundlens.schemas import WIDE_AMOUNT
from fundlens.sources.lines import LineCatalog

RATE = "decimal(12,6)"


def new_business_rates(clean: DataFrame, catalog: LineCatalog, weighted: DataFrame | None = None) -> DataFrame:
    """Rates of the accounts opened in each month, per line, beside the rate of the stock at the month's end.

    An account is new in the month of its first row if it was opened in it, and
    counts as that row describes it.  ``weighted`` takes the rates of the stock
    (``balance_weighted_rates``) where they have been worked out already.
    """
    if weighted is None:
        # both the stock and the first rows need every clean row: keep them, so that the feeds are merged once
        clean = reused(clean.drop("customer_id", "close_date", "extract_ts"))
        weighted = reused(balance_weighted_rates(clean, catalog))
    rows = with_lines(clean, catalog)
    first = rows.groupBy("book", "account_id").agg(
        F.min(F.struct("process_dt", "open_date", "line_id", "balance", "interest_rate")).alias("r")).select("book", "r.*")
    amount = F.col("balance").cast("decimal(20,0)")
    rated = F.col("interest_rate").isNotNull()
    new = first.where(month_start("open_date") == month_start("process_dt")).groupBy(
        month_start("process_dt").alias("month"), "book", F.col("line_id").cast("int").alias("funding_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(wide_sum("balance"), F.lit(0)).cast(WIDE_AMOUNT).alias("balance"),
        F.round(F.try_divide(F.sum(F.col("interest_rate") * amount), F.sum(F.when(rated, amount))), 6).cast(RATE).alias("new_rate"))
    # Every date with rows has some in `weighted`, a few dozen, so the ends of the months need no pass over the accounts.
    ends = weighted.groupBy("book", month_start("process_dt").alias("month")).agg(F.max("process_dt").alias("process_dt"))
    stock = weighted.join(F.broadcast(ends), ["book", "process_dt"]).select(
        "month", "book", "funding_id", F.col("weighted_rate").alias("stock_rate"))
    return new.join(stock, ["month", "book", "funding_id"], "left")


def month_end_rate_bridge(clean: DataFrame, catalog: LineCatalog, summary: DataFrame) -> DataFrame:
    """Split the change of each book's mean customer rate between month-end reports into repricing and mix per line.

    Before rounding, both effects of all lines add up to the change of the book's rate.
    """
    order = Window.orderBy("process_dt")  # one row a month
    ends = month_end_funding_pack(summary).select("process_dt").distinct().select(
        "process_dt", F.lag("process_dt").over(order).alias("before"), F.lead("process_dt").over(order).alias("after"))
    sums = with_lines(clean, catalog).where(F.col("interest_rate").isNotNull()).join(F.broadcast(ends), "process_dt").groupBy(
        "process_dt", "before", "after", "book", F.col("line_id").cast("int").alias("funding_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("interest_rate").alias("total"))
    # From here on there is one row per month-end, book and line.
    book = Window.partitionBy("process_dt", "book")
    sides = sums.select("*", (F.col("total") / F.col("n")).cast("double").alias("rate"),
                        (F.col("n") / F.sum("n").over(book)).alias("share"),
                        (F.sum("total").over(book) / F.sum("n").over(book)).cast("double").alias("book_rate"))
    state = F.struct("rate", "share")
    periods = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("process_dt")).alias("dt"), F.lit(True).alias("is_end")),
                      F.struct(F.col("after").alias("dt"), F.lit(False).alias("is_end")))
    both = sides.select("*", F.explode(periods).alias("p")).where("p.dt IS NOT NULL").groupBy("p.dt", "book", "funding_id").agg(
        F.max(F.when(~F.col("p.is_end"), state)).alias("a"), F.max(F.when(F.col("p.is_end"), state)).alias("b"),
        F.max(F.when(~F.col("p.is_end"), F.col("book_rate"))).alias("book_a"), F.max(F.when(F.col("p.is_end"), F.col("book_rate"))).alias("book_b"))
    whole = Window.partitionBy("dt", "book")
    old, new = F.coalesce("a.rate", "b.rate"), F.coalesce("b.rate", "a.rate")
    old_share, new_share = F.coalesce("a.share", F.lit(0.0)), F.coalesce("b.share", F.lit(0.0))
    book_old, book_new = F.max("book_a").over(whole), F.max("book_b").over(whole)
    book_mean = (F.coalesce(book_old, book_new) + F.coalesce(book_new, book_old)) / 2

    def places(value: Column) -> Column:
        # 12 places first, so that a half that binary fractions can't hold still rounds away from zero
        return F.round(F.round(value, 12).cast("decimal(30,12)"), 6).cast(RATE)

    return both.select(
        F.col("dt").alias("process_dt"), "book", "funding_id", places(F.col("a.rate")).alias("rate_before"),
        places(F.col("b.rate")).alias("rate_after"), places(old_share).alias("share_before"), places(new_share).alias("share_after"),
        places((old_share + new_share) / 2 * (new - old)).alias("repricing"),
        places((new_share - old_share) * ((old + new) / 2 - book_mean)).alias("mix"))


def interest_outlook(clean: DataFrame, catalog: LineCatalog, shock: Decimal = Decimal("1.00"), months: int = 12) -> DataFrame:
    """Interest of the coming months per line: rates unchanged, renewed at today's rates on maturity, and with a rise on top.

    Starts from the latest date that both books have.  Accounts of a line that
    mature on the same day behave alike, so they are added up before the
    months are spread out.
    """
    weighted = reused(balance_weighted_rates(clean, catalog))
    dates = weighted.groupBy("process_dt").agg(F.count_distinct("book").alias("books")).where("books = 2")
    today = dates.agg(F.max("process_dt").alias("process_dt"))
    rate, balance = F.col("interest_rate"), F.coalesce(F.col("balance").cast("decimal(20,0)"), F.lit(0))
    start = F.add_months(month_start("process_dt"), 1)
    # maturities before the first day or after the last one need no day of their own
    turn = F.least(F.greatest("maturity_date", start), F.add_months(start, months))
    # a filter by value, unlike a join, is applied before the feeds are merged
    groups = with_lines(clean.where(F.col("process_dt") == today.scalar()), catalog).groupBy(
        "process_dt", "book", F.col("line_id").cast("int").alias("funding_id"),
        F.when(F.col("maturity_date").isNotNull(), turn).alias("turn")).agg(
        F.coalesce(F.sum(balance * rate), F.lit(0)).cast("decimal(38,6)").alias("own"),
        F.coalesce(F.sum(F.when(rate.isNotNull(), balance)), F.lit(0)).cast("decimal(30,0)").alias("held"))
    offered = new_business_rates(clean, catalog, weighted).where("new_rate IS NOT NULL").join(
        F.broadcast(today), F.col("month") <= F.col("process_dt")).groupBy("book", "funding_id").agg(
        F.max(F.struct("month", "new_rate"))["new_rate"].alias("offered"))
    first = F.add_months(month_start("process_dt"), 1)
    spread = groups.join(offered, ["book", "funding_id"], "left").select(
        "*", F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    following = F.add_months("month", 1)
    days = F.datediff(following, "month").cast("decimal(3,0)")
    after = F.greatest(F.lit(0), F.datediff(following, F.greatest(F.coalesce("turn", following), "month"))).cast("decimal(3,0)")
    own = F.col("own")
    renewed = own * (days - after) + F.coalesce((F.col("held") * F.col("offered")).cast("decimal(38,6)"), own) * after
    risen = renewed + F.col("held") * F.lit(shock).cast("decimal(6,2)") * after

    def money(amount: Column) -> Column:
        return yearly_to_money(F.sum(amount.cast("decimal(38,6)")), 6)

    return spread.groupBy("month", "book", "funding_id").agg(
        money(own * days).alias("unchanged"), money(renewed).alias("renewed"), money(risen).alias("shocked"))
