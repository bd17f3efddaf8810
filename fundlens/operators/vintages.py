"""Loans followed by the month they were opened in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.rules import month_start
from fundlens.schemas import LOAN_BOOK, WIDE_AMOUNT


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def loan_vintages(clean: DataFrame) -> DataFrame:
    """How many loans of each opening month have ever been overdue, by age in calendar months.

    A loan counts with the balance of its first row.  Loans opened before the
    first snapshot are left out, because their past is unknown.
    """
    rows = clean.where(F.col("book") == LOAN_BOOK)
    span = rows.agg(F.min("process_dt").alias("first"), F.max("process_dt").alias("last"))
    loans = rows.groupBy("account_id").agg(
        F.min(F.struct("process_dt", "open_date", "balance")).alias("r"),
        F.min(F.when(F.col("day_past_due") > 0, F.col("process_dt"))).alias("overdue_on"))
    opened = month_start("r.open_date")
    age = F.greatest(F.lit(0), _month_number(F.col("overdue_on")) - _month_number(F.col("r.open_date")))
    amount = F.coalesce(F.sum(F.col("r.balance").cast(WIDE_AMOUNT)), F.lit(0)).cast(WIDE_AMOUNT)
    parts = loans.join(F.broadcast(span), F.col("r.open_date") >= F.col("first")).groupBy(
        opened.alias("cohort"), F.when(F.col("overdue_on").isNotNull(), age).alias("age"), "last").agg(
        F.count(F.lit(1)).alias("loans"), amount.alias("balance"))
    # From here on there is at most one row per pair of months.
    last_age = _month_number(F.col("last")) - _month_number(F.col("cohort"))
    cohorts = parts.groupBy("cohort", "last").agg(
        F.sum("loans").alias("all_loans"), F.sum("balance").cast(WIDE_AMOUNT).alias("opened_balance")).where(last_age >= 0).select(
        "cohort", F.explode(F.sequence(F.lit(0), last_age)).alias("age"), "all_loans", "opened_balance")
    so_far = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return cohorts.join(parts.select("cohort", "age", "loans", "balance"), ["cohort", "age"], "left").select(
        "cohort", "age", F.col("all_loans").alias("loans"), "opened_balance",
        F.coalesce(F.sum("loans").over(so_far), F.lit(0)).alias("overdue_loans"),
        F.coalesce(F.sum("balance").over(so_far), F.lit(0)).cast(WIDE_AMOUNT).alias("overdue_balance"))
