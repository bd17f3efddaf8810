"""Point-in-time positions per tenor bucket, segment and book.

All position queries share one aggregation of the fact rows: additive
partials (row count, balance sum and non-NULL count, sums and non-NULL
counts of both rates) per date, book, resolved line and segment.  That
aggregation is the only fact-sized stage; partial aggregation runs on the
map side, so a hot customer or bucket never lands whole in one task.  The
partials hold at most a few dozen rows per business date; everything
after them is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import exact_mean, wide_sum
from fundlens.functions.rules import month_start
from fundlens.operators.classify import with_lines
from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK, MTD_AVERAGE
from fundlens.sources.lines import LineCatalog, line_side

PARTIAL_KEYS = ["process_dt", "book", "line_id", "segment_code"]
MEASURES = ["n_rows", "bal_sum", "bal_n", "ir_sum", "ir_n", "tr_sum", "tr_n"]


def position_partials(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Additive partial measures per (process_dt, book, line_id, segment_code)."""
    rows = with_lines(clean, catalog)
    return rows.groupBy(*PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        wide_sum("balance").alias("bal_sum"),
        F.count("balance").alias("bal_n"),
        F.sum("interest_rate").alias("ir_sum"),
        F.count("interest_rate").alias("ir_n"),
        F.sum("transfer_rate").alias("tr_sum"),
        F.count("transfer_rate").alias("tr_n"),
    )


def sum_measures() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def finished_measures(rate_name: str = "transfer_rate", count_type: str = "bigint") -> list[Column]:
    """Final position columns from summed partials."""
    return [
        F.when(F.col("bal_n") > 0, F.col("bal_sum")).cast("bigint").alias("balance"),
        F.col("n_rows").cast(count_type).alias("acct_cnt"),
        exact_mean(F.col("ir_sum"), F.col("ir_n"), 6).alias("interest_rate"),
        exact_mean(F.col("tr_sum"), F.col("tr_n"), 6).alias(rate_name),
    ]


def section_id_column(catalog: LineCatalog, book: Column) -> Column:
    """Id of the book's section line (level 0: DP for deposits, LN for loans)."""
    ids = {b: next((l.funding_id for l in catalog.lines
                    if l.funding_level == 0 and line_side(l.funding_code) == b), None)
           for b in (DEPOSIT_BOOK, LOAN_BOOK)}
    return (F.when(book == DEPOSIT_BOOK, F.lit(ids[DEPOSIT_BOOK]))
             .otherwise(F.lit(ids[LOAN_BOOK]))).cast("int")


def tenor_positions(partials: DataFrame) -> DataFrame:
    """Position of every tenor line of each book per date (lines with rows only)."""
    return (partials.groupBy("process_dt", "book", "line_id").agg(*sum_measures())
                    .select("process_dt", "book", F.col("line_id").cast("int").alias("funding_id"),
                            *finished_measures()))


def segment_positions(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Position of the Business and Individual segment of each book per date."""
    return (partials.groupBy("process_dt", "book", "segment_code").agg(*sum_measures())
                    .select("process_dt", "book",
                            catalog.code_to_id(F.col("segment_code")).alias("funding_id"),
                            *finished_measures()))


def book_totals(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Whole-book totals per date, recomputed from accounts."""
    return (partials.groupBy("process_dt", "book").agg(*sum_measures())
                    .select("process_dt", "book", section_id_column(catalog, F.col("book")).alias("funding_id"),
                            *finished_measures()))


def all_positions(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Tenor, segment and book positions stacked (one row per date, book, line)."""
    return (tenor_positions(partials)
            .unionByName(segment_positions(partials, catalog))
            .unionByName(book_totals(partials, catalog)))


def balance_weighted_rates(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Balance-weighted customer and transfer rates per bucket, segment and book."""
    rows = with_lines(clean, catalog).withColumn("segment_id", catalog.code_to_id(F.col("segment_code")))
    bal = F.col("balance").cast("decimal(20,0)")

    def weighted(rate: str):
        both = F.col(rate).isNotNull() & F.col("balance").isNotNull()
        return [F.sum(F.when(both, F.col(rate) * bal)).alias(f"{rate}_num"),
                F.sum(F.when(both, bal)).alias(f"{rate}_den")]

    from fundlens.operators.summary import reused
    parts = reused(rows.groupBy("process_dt", "book", "line_id", "segment_id").agg(
        *weighted("interest_rate"), *weighted("transfer_rate")))
    sums = [F.sum(c).alias(c) for c in ("interest_rate_num", "interest_rate_den",
                                        "transfer_rate_num", "transfer_rate_den")]
    tenor = parts.groupBy("process_dt", "book", F.col("line_id").alias("funding_id")).agg(*sums)
    segment = parts.groupBy("process_dt", "book", F.col("segment_id").alias("funding_id")).agg(*sums)
    book = (parts.groupBy("process_dt", "book").agg(*sums)
                 .withColumn("funding_id", section_id_column(catalog, F.col("book"))))
    stacked = tenor.unionByName(segment).unionByName(book)

    def ratio(rate: str):
        return F.round(F.try_divide(F.col(f"{rate}_num"), F.col(f"{rate}_den")), 6).cast("decimal(12,6)")

    return stacked.select("process_dt", "book", F.col("funding_id").cast("int"),
                          ratio("interest_rate").alias("weighted_rate"),
                          ratio("transfer_rate").alias("weighted_transfer_rate"))


def mtd_average_balances(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Month-to-date average balance of every tenor, segment and book line per date.

    A line's daily total is the sum of its non-NULL balances (NULL when
    none).  For every calendar date D from the first to the last business
    date, a line gets a row once it has a non-NULL total in D's month up to
    D, and keeps it through the month even on dates without rows.
    """
    def totals(keys, line_col):
        return (partials.groupBy("process_dt", *keys)
                        .agg(F.sum("bal_sum").alias("bal_sum"), F.sum("bal_n").alias("bal_n"))
                        .select("process_dt", line_col.cast("int").alias("funding_id"),
                                F.when(F.col("bal_n") > 0, F.col("bal_sum")).alias("total")))

    daily = (totals(["line_id"], F.col("line_id"))
             .unionByName(totals(["segment_code"], catalog.code_to_id(F.col("segment_code"))))
             .unionByName(totals(["book"], section_id_column(catalog, F.col("book")))))
    daily = daily.where(F.col("total").isNotNull())
    last_dt = partials.select(F.max("process_dt")).scalar()
    first_in_month = (daily.groupBy("funding_id", month_start("process_dt").alias("month"))
                           .agg(F.min("process_dt").alias("first_dt")))
    spine = first_in_month.select(
        "funding_id", "month",
        F.explode(F.sequence("first_dt", F.least(F.last_day("month"), last_dt))).alias("process_dt"))
    running = Window.partitionBy("funding_id", "month").orderBy("process_dt") \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(daily, ["funding_id", "process_dt"], "left")
    total_sum = F.sum("total").over(running)
    days = F.count("total").over(running)
    return joined.select(
        "process_dt", "funding_id",
        F.round(F.try_divide(total_sum, days.cast("decimal(20,0)")), 2).cast(MTD_AVERAGE).alias("avg_balance_mtd"),
        days.cast("int").alias("days"))
