"""Customer and liquidity analytics on clean snapshot rows.

The customer key is skewed by design (one corporate customer can hold a
large share of all rows), so customer-level work always aggregates with
map-side partial aggregation first, and ranking is done in two stages over
salted buckets so that no date's whole customer list lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import wide_sum
from fundlens.functions.rules import month_start
from fundlens.operators.components import connected_components
from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK, WIDE_AMOUNT
from fundlens.session import cut_lineage

TOP_DEPOSITORS = 20
RANK_BUCKETS = 64  # first-stage ranking buckets per date

# Liquidity ladder bands by remaining days to maturity: (label, first day, last day).
MATURITY_BANDS = [("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-180", 91, 180),
                  ("181-365", 181, 365)]


def depositor_concentration(clean: DataFrame, top: int = TOP_DEPOSITORS) -> DataFrame:
    """Top depositors per date by balance and their share of the deposit book."""
    dp = clean.where(F.col("book") == DEPOSIT_BOOK)
    per_customer = dp.groupBy("process_dt", "customer_id").agg(wide_sum("balance").alias("bal"))
    book = per_customer.groupBy("process_dt").agg(F.sum("bal").alias("book_balance"))
    order = [F.col("bal").desc_nulls_last(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(RANK_BUCKETS))
    first = (per_customer.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("process_dt", "_b").orderBy(*order)))
             .where(F.col("_r") <= top))
    ranked = (first.withColumn("rank", F.row_number().over(Window.partitionBy("process_dt").orderBy(*order)))
                   .where(F.col("rank") <= top))
    return (ranked.join(book, "process_dt")
                  .select("process_dt", F.col("rank").cast("int"), "customer_id",
                          F.col("bal").cast("bigint").alias("balance"),
                          F.when(F.col("book_balance") != 0,
                                 F.col("bal").cast("double") / F.col("book_balance").cast("double")).alias("share")))


def customer_net_position(clean: DataFrame) -> DataFrame:
    """Each customer's deposits, loans and net position per date."""
    bal = F.col("balance").cast(WIDE_AMOUNT)
    agg = clean.groupBy("process_dt", "customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("book") == DEPOSIT_BOOK, bal)), F.lit(0).cast(WIDE_AMOUNT)).alias("deposits"),
        F.coalesce(F.sum(F.when(F.col("book") == LOAN_BOOK, bal)), F.lit(0).cast(WIDE_AMOUNT)).alias("loans"),
        F.count(F.lit(1)).alias("accounts"))
    return agg.select("process_dt", "customer_id", F.col("deposits").cast(WIDE_AMOUNT),
                      F.col("loans").cast(WIDE_AMOUNT),
                      (F.col("deposits") - F.col("loans")).cast(WIDE_AMOUNT).alias("net"), "accounts")


def maturity_band() -> F.Column:
    remaining = F.datediff("maturity_date", "process_dt")
    chain = F.when(F.col("maturity_date").isNull(), F.lit("no_maturity")).when(remaining <= 0, F.lit("due"))
    for label, lo, hi in MATURITY_BANDS:
        chain = chain.when(remaining.between(lo, hi), F.lit(label))
    return chain.otherwise(F.lit(">365"))


def maturity_ladder(clean: DataFrame) -> DataFrame:
    """Balances of each book by remaining days to maturity on every date."""
    return (clean.groupBy("process_dt", "book", maturity_band().alias("band"))
                 .agg(F.sum(F.col("balance").cast(WIDE_AMOUNT)).alias("balance"), F.count(F.lit(1)).alias("rows")))


def deposit_flows_by_month(clean: DataFrame) -> DataFrame:
    """New and run-off accounts per book and month with the balances they moved.

    One aggregation per account gives its first and last rows; those are
    then summed per book and date of first or last appearance, which is
    at most a calendar's worth of rows, so finding the overall first and
    last date over them is cheap.  Accounts first seen on the earliest
    date (already open) or last seen on the latest date (still open) are
    not counted as flows.
    """
    life = clean.groupBy("book", "account_id").agg(
        F.min("process_dt").alias("first_dt"), F.max("process_dt").alias("last_dt"),
        F.min_by("balance", "process_dt").alias("first_bal"), F.max_by("balance", "process_dt").alias("last_bal"))
    firsts = life.groupBy("book", F.col("first_dt").alias("dt")).agg(
        F.count(F.lit(1)).alias("opened"), wide_sum("first_bal").alias("opened_balance"))
    lasts = life.groupBy("book", F.col("last_dt").alias("dt")).agg(
        F.count(F.lit(1)).alias("closed"), wide_sum("last_bal").alias("closed_balance"))
    everything = Window.partitionBy()  # a calendar's worth of rows
    per_day = (firsts.join(lasts, ["book", "dt"], "full")
                     .withColumn("_first", F.min("dt").over(everything))
                     .withColumn("_last", F.max("dt").over(everything)))
    zero = F.lit(0).cast(WIDE_AMOUNT)
    counted = per_day.select(
        "book", month_start("dt").alias("month"),
        F.when(F.col("dt") != F.col("_first"), F.coalesce("opened", F.lit(0))).otherwise(0).alias("opened"),
        F.when(F.col("dt") != F.col("_first"), F.coalesce("opened_balance", zero)).otherwise(zero).alias("opened_balance"),
        F.when(F.col("dt") != F.col("_last"), F.coalesce("closed", F.lit(0))).otherwise(0).alias("closed"),
        F.when(F.col("dt") != F.col("_last"), F.coalesce("closed_balance", zero)).otherwise(zero).alias("closed_balance"))
    months = clean.select("book", month_start("process_dt").alias("month")).distinct()
    flows = counted.groupBy("book", "month").agg(*[F.sum(c).alias(c) for c in
                                                   ("opened", "opened_balance", "closed", "closed_balance")])
    return (months.join(flows, ["book", "month"], "left")
                  .select("book", "month",
                          F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                          F.coalesce("opened_balance", zero).cast(WIDE_AMOUNT).alias("opened_balance"),
                          F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
                          F.coalesce("closed_balance", zero).cast(WIDE_AMOUNT).alias("closed_balance")))


def deposit_rollover_chains(clean: DataFrame) -> DataFrame:
    """Chains of term deposits renewed into new accounts of the same customer on maturity.

    Accounts A and B are linked when they share a customer and A's maturity
    date is B's open date.  Rather than pairing every maturing account with
    every account opened that day (a hot customer would multiply them), each
    account is joined to a hub per (customer, date): its maturity hub and its
    opening hub.  A hub counts only when it has an account maturing and an
    account opening there and involves two or more accounts; it then joins
    exactly the accounts the pairwise links would.  Chains are the
    connected components of accounts and hubs, whatever their length.
    """
    accounts = (clean.where(F.col("book") == DEPOSIT_BOOK)
                     .groupBy("account_id")
                     .agg(F.max_by(F.struct("customer_id", "open_date", "maturity_date"), "process_dt").alias("a"))
                     .select("account_id", "a.customer_id", "a.open_date", "a.maturity_date"))
    ends = (accounts.where(F.col("maturity_date").isNotNull())
                    .select("account_id", "customer_id", F.col("maturity_date").alias("dt"), F.lit(1).alias("matures"),
                            F.lit(0).alias("opens"))
                    .unionByName(accounts.where(F.col("open_date").isNotNull())
                                         .select("account_id", "customer_id", F.col("open_date").alias("dt"),
                                                 F.lit(0).alias("matures"), F.lit(1).alias("opens"))))
    hubs = (ends.groupBy("customer_id", "dt")
                .agg(F.max("matures").alias("m"), F.max("opens").alias("o"),
                     F.count_distinct("account_id").alias("n"))
                .where((F.col("m") == 1) & (F.col("o") == 1) & (F.col("n") >= 2))
                .select("customer_id", "dt"))
    hub_node = F.struct(F.lit(1).alias("kind"), F.col("customer_id").alias("id"), F.col("dt").alias("dt"))
    acct_node = F.struct(F.lit(0).alias("kind"), F.col("account_id").alias("id"), F.lit(None).cast("date").alias("dt"))
    member = ends.join(hubs, ["customer_id", "dt"]).select(acct_node.alias("a"), hub_node.alias("h")).distinct()
    member = cut_lineage(member)
    # accounts sort before hubs, so the smallest node of a chain is its smallest account
    roots = connected_components(member, "a", "h")
    members = (member.select(F.col("a").alias("node")).distinct().join(roots, "node", "left")
                     .select(F.col("node.id").alias("account_id"), F.coalesce("root", "node").getField("id").alias("label")))
    sizes = members.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    chained = members.join(sizes, "label").where(F.col("chain_size") >= 2)
    opens = (chained.join(accounts.select("account_id", "open_date"), "account_id")
                    .groupBy("label").agg(F.min("open_date").alias("first_open")))
    return (chained.join(opens, "label")
                   .select("account_id", F.col("label").alias("chain_id"),
                           F.col("chain_size").cast("bigint"), "first_open"))


# Ladder bands in maturity order, for cumulative gaps.
LADDER_ORDER = ["due", "1-7", "8-30", "31-90", "91-180", "181-365", ">365", "no_maturity"]


def liquidity_gap(ladder: DataFrame) -> DataFrame:
    """Funding gap per remaining-maturity band and date: deposits minus loans, and cumulated.

    ``ladder`` is the output of ``maturity_ladder``.  The cumulative gap
    adds the bands in maturity order (due first, no-maturity last); a book
    without rows in a band counts as 0 there.
    """
    order = F.create_map(*[F.lit(x) for i, band in enumerate(LADDER_ORDER) for x in (band, i)])
    zero = F.lit(0).cast(WIDE_AMOUNT)
    per_band = ladder.groupBy("process_dt", "band").agg(
        F.coalesce(F.sum(F.when(F.col("book") == DEPOSIT_BOOK, F.col("balance"))), zero).alias("deposits"),
        F.coalesce(F.sum(F.when(F.col("book") == LOAN_BOOK, F.col("balance"))), zero).alias("loans"))
    running = (Window.partitionBy("process_dt").orderBy(F.try_element_at(order, F.col("band")))
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gap = (F.col("deposits") - F.col("loans")).cast(WIDE_AMOUNT)
    return per_band.select("process_dt", "band", F.col("deposits").cast(WIDE_AMOUNT), F.col("loans").cast(WIDE_AMOUNT),
                           gap.alias("gap"), F.sum(gap).over(running).cast(WIDE_AMOUNT).alias("cumulative_gap"))
