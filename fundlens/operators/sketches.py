"""Approximate aggregates that stay cheap at any scale.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna quantile summary for percentiles), which aggregate
map-side and shuffle only fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.rules import month_start
from fundlens.functions.numeric import wide_sum
from fundlens.schemas import DEPOSIT_BOOK

DISTINCT_RSD = 0.01          # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000   # rank error of the quantile summary: 1 / accuracy
HEAVY_HITTER_SHARE = 0.01


def approx_monthly_active_accounts(clean: DataFrame) -> DataFrame:
    """Approximate distinct active accounts per book and month."""
    return (clean.groupBy("book", month_start("process_dt").alias("month"))
                 .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("bigint").alias("active")))


def approx_balance_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile balance per book and date."""
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (clean.where(F.col("balance").isNotNull())
                 .groupBy("process_dt", "book").agg(q.alias("q"))
                 .select("process_dt", "book", F.col("q")[0].cast("bigint").alias("p50"),
                         F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def approx_top_depositors(clean: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all positive deposit balance-days.

    Customer weights are summed with map-side partial aggregation, so the
    shuffle carries one partial per customer and task; the shares are then
    exact, which is within any tolerance.
    """
    dp = clean.where((F.col("book") == DEPOSIT_BOOK) & (F.col("balance") > 0))
    weights = dp.groupBy("customer_id").agg(wide_sum("balance").alias("w"))
    total = weights.select(F.sum("w")).scalar()
    return (weights.select("customer_id", (F.col("w").cast("double") / total.cast("double")).alias("share"))
                   .where(F.col("share") >= share))
