"""Forward-looking analytics: overdue risk scores and book balance forecasts.

Features come from per-account windows over each loan's own history (an
account holds at most one row per date, so a window partition stays
small); the model is Spark ML's logistic regression, trained and applied
as distributed jobs.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.rules import BUSINESS_LABEL, LOAN_PRODUCT_CODES, tenor_days
from fundlens.schemas import LOAN_BOOK

HORIZON_DAYS = 30
FEATURES = ["past_overdue_days", "recent_overdue_days", "past_max_dpd", "days_since_overdue",
            "log_balance", "interest_rate_f", "transfer_rate_f", "tenor_f", "remaining_f",
            "business", "savings_secured", "fx_rate_loan", "history_days"]


def loan_features(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per clean loan row: its label (overdue within ``horizon`` days) and history features."""
    loans = clean.where(F.col("book") == LOAN_BOOK).withColumn("_day", F.datediff("process_dt", F.lit(date(1970, 1, 1))))
    acct = Window.partitionBy("account_id").orderBy("_day")
    future = acct.rangeBetween(1, horizon)
    past = acct.rangeBetween(Window.unboundedPreceding, -1)
    recent = acct.rangeBetween(-horizon, -1)
    overdue = F.when(F.col("day_past_due") > 0, 1).otherwise(0)
    products = dict((code, name) for name, code in LOAN_PRODUCT_CODES)
    return loans.select(
        "account_id", "process_dt", "day_past_due",
        F.coalesce(F.max(overdue).over(future), F.lit(0)).alias("label"),
        F.coalesce(F.sum(overdue).over(past), F.lit(0)).cast("double").alias("past_overdue_days"),
        F.coalesce(F.sum(overdue).over(recent), F.lit(0)).cast("double").alias("recent_overdue_days"),
        F.coalesce(F.max("day_past_due").over(past), F.lit(0)).cast("double").alias("past_max_dpd"),
        F.coalesce(F.col("_day") - F.max(F.when(F.col("day_past_due") > 0, F.col("_day"))).over(past),
                   F.lit(9999)).cast("double").alias("days_since_overdue"),
        F.log1p(F.greatest(F.coalesce(F.col("balance"), F.lit(0)), F.lit(0)).cast("double")).alias("log_balance"),
        F.coalesce(F.col("interest_rate"), F.lit(0)).cast("double").alias("interest_rate_f"),
        F.coalesce(F.col("transfer_rate"), F.lit(0)).cast("double").alias("transfer_rate_f"),
        F.coalesce(tenor_days(), F.lit(0)).cast("double").alias("tenor_f"),
        F.coalesce(F.datediff("maturity_date", "process_dt"), F.lit(0)).cast("double").alias("remaining_f"),
        (F.col("customer_type") == BUSINESS_LABEL).cast("double").alias("business"),
        (F.col("account_type") == products["LN01002"]).cast("double").alias("savings_secured"),
        (F.col("account_type") == products["LN01003"]).cast("double").alias("fx_rate_loan"),
        F.coalesce(F.count(F.lit(1)).over(past), F.lit(0)).cast("double").alias("history_days"),
    ).na.fill(0.0, FEATURES)


def overdue_risk_scores(clean: DataFrame, train_before: date, score_date: date,
                        horizon: int = HORIZON_DAYS) -> DataFrame:
    """Chance that a current loan falls overdue within ``horizon`` days, per account.

    Trained on current (not overdue) rows dated before ``train_before``;
    scores every account whose row on ``score_date`` is current.
    """
    feats = loan_features(clean, horizon)
    train = feats.where((F.col("process_dt") < F.lit(train_before)) & (F.col("day_past_due") <= 0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    current = feats.where((F.col("process_dt") == F.lit(score_date)) & (F.col("day_past_due") <= 0))
    return (model.transform(current)
                 .select("account_id", vector_to_array("probability")[1].alias("score")))


def forecast_book_balances(partials: DataFrame, days: int = 28) -> DataFrame:
    """Daily deposit and loan book totals forecast for the next ``days`` days.

    Per book: a least-squares linear trend over the history plus the mean
    residual of each weekday, with a band of two residual standard
    deviations.  The fit needs only sums per book, so it is one aggregation.
    """
    totals = (partials.groupBy("book", "process_dt").agg(F.sum("bal_sum").alias("y"))
                      .where(F.col("y").isNotNull())
                      .select("book", "process_dt", F.col("y").cast("double").alias("y"),
                              F.datediff("process_dt", F.lit(date(1970, 1, 1))).cast("double").alias("t")))
    fit = totals.groupBy("book").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"), F.var_pop("t").alias("vt"), F.max("process_dt").alias("last_dt"))
    fit = fit.withColumn("slope", F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(F.lit(0.0))) \
             .withColumn("icpt", F.col("my") - F.col("slope") * F.col("mt"))
    resid = totals.join(fit.select("book", "slope", "icpt"), "book") \
                  .withColumn("r", F.col("y") - (F.col("icpt") + F.col("slope") * F.col("t")))
    weekday = resid.groupBy("book", F.dayofweek("process_dt").alias("dow")).agg(F.avg("r").alias("season"))
    spread = (resid.withColumn("dow", F.dayofweek("process_dt")).join(weekday, ["book", "dow"])
                   .groupBy("book").agg(F.stddev_pop(F.col("r") - F.col("season")).alias("sigma")))
    ahead = fit.select("book", "slope", "icpt",
                       F.explode(F.sequence(F.date_add("last_dt", 1), F.date_add("last_dt", days))).alias("forecast_dt"))
    out = (ahead.withColumn("dow", F.dayofweek("forecast_dt"))
                .join(weekday, ["book", "dow"], "left")
                .join(spread, "book")
                .select("book", "forecast_dt",
                        (F.col("icpt") + F.col("slope") * F.datediff("forecast_dt", F.lit(date(1970, 1, 1)))
                         + F.coalesce(F.col("season"), F.lit(0.0))).alias("balance"),
                        "sigma"))
    return out.select("book", "forecast_dt", "balance",
                      (F.col("balance") - 2 * F.col("sigma")).alias("lower"),
                      (F.col("balance") + 2 * F.col("sigma")).alias("upper"))
