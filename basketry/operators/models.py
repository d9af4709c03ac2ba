"""Forward-looking models on top of the reports, trained with Spark ML.

* :func:`forecast_daily_sales` - a linear model of the daily sales series
  (trend, day of week and month of year) fitted by distributed least squares,
  forecasting the days after the last observed day with a 95% band from the
  residual spread.
* :func:`next_month_purchase_model` - per buyer and month, recency, frequency
  and spend features from the buyer-month table, and a logistic regression of
  "buys in the next calendar month"; scored at the last observed month.

Both work on reduced tables (one row per day, one row per buyer and month),
built with partial-aggregated group-bys; windows run per buyer over at most
the number of months in the time span.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.schema import AMOUNT, TS, USER
from basketry.session import materialize


@dataclass(frozen=True)
class ForecastFit:
    """Fit summary: residual standard deviation and training days."""

    residual_sd: float
    days: int


def _calendar_features(df: DataFrame, day: str, origin) -> DataFrame:
    return df.select(
        "*",
        F.datediff(F.col(day), F.lit(origin)).cast("double").alias("t"),
        (F.dayofweek(day) - 1).cast("double").alias("dow"),
        (F.month(day) - 1).cast("double").alias("moy"),
    )


def _spine(daily: DataFrame, day: str, value: str) -> DataFrame:
    """Every day between the first and last observed day; missing days are 0."""
    bounds = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias(day))
    return days.join(daily, day, "left").select(day, F.coalesce(F.col(value), F.lit(0.0)).alias(value))


def forecast_daily_sales(
    daily: DataFrame, horizon: int = 28, day: str = TS, value: str = "total_sales"
) -> tuple[DataFrame, ForecastFit]:
    """Forecast ``horizon`` days after the last day of a daily series.

    Returns ``(transaction_date, forecast_sales, lower_95, upper_95)`` and the fit.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    series = _spine(daily.select(day, value), day, value)
    origin = series.agg(F.min(day)).first()[0]
    if origin is None:
        empty = daily.sparkSession.createDataFrame(
            [], "transaction_date date, forecast_sales double, lower_95 double, upper_95 double"
        )
        return empty, ForecastFit(float("nan"), 0)
    train = _calendar_features(series, day, origin)
    encoder = OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t", "dow_v", "moy_v"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=value, solver="normal", regParam=1e-6)
    model = Pipeline(stages=[encoder, assembler, lr]).fit(train)
    summary = model.stages[-1].summary
    n = summary.numInstances
    sd = math.sqrt(summary.meanSquaredError * n / max(n - 1, 1)) if n else float("nan")
    last = series.agg(F.max(day).alias("last"))
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias(day)
    )
    scored = model.transform(_calendar_features(future, day, origin))
    out = scored.select(
        F.col(day).alias("transaction_date"),
        F.col("prediction").alias("forecast_sales"),
        (F.col("prediction") - F.lit(1.96 * sd)).alias("lower_95"),
        (F.col("prediction") + F.lit(1.96 * sd)).alias("upper_95"),
    ).orderBy("transaction_date")
    return out, ForecastFit(sd, int(n))


FEATURES = [
    "active",
    "lines",
    "spend",
    "tenure_months",
    "active_months",
    "total_spend",
    "months_since_active",
    "active_last_3",
]


def buyer_month_features(lines: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """One row per buyer and calendar month from their first month to the last
    month of the data, with features known at the end of that month and
    ``label`` = 1 if the buyer buys in the next month (null for the last month)."""
    month = F.trunc(F.to_date(F.col(ts)), "month")
    per_month = (
        lines.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("spend"))
    )
    last = lines.where(F.col(user).isNotNull()).agg(F.max(month)).first()[0]
    by_user = Window.partitionBy(user).orderBy("month")
    # Each month with purchases is followed by the buyer's months without any up to their next one.
    until = F.coalesce(F.add_months(F.lead("month").over(by_user), -1), F.lit(last).cast("date"))
    months = F.posexplode(F.sequence("bought", "until", F.expr("INTERVAL 1 MONTH"))).alias("idle", "month")
    spells = per_month.withColumn("until", until).withColumnRenamed("month", "bought").select(user, "lines", "spend", months)
    active = F.col("idle") == 0
    grid = spells.select(
        user,
        "month",
        F.lit(last).cast("date").alias("last_month"),
        F.when(active, F.col("lines")).otherwise(0).cast("double").alias("lines"),
        F.when(active, F.coalesce("spend", F.lit(0.0))).otherwise(0.0).alias("spend"),
        active.cast("double").alias("active"),
    )
    to_now = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = by_user.rowsBetween(-2, Window.currentRow)
    last_active = F.max(F.when(F.col("active") > 0, F.col("month"))).over(to_now)
    return grid.select(
        user,
        "month",
        "active",
        "lines",
        "spend",
        (F.row_number().over(by_user) - 1).cast("double").alias("tenure_months"),
        F.sum("active").over(to_now).alias("active_months"),
        F.sum("spend").over(to_now).alias("total_spend"),
        F.months_between("month", last_active).cast("double").alias("months_since_active"),
        F.sum("active").over(last3).alias("active_last_3"),
        F.when(F.col("month") < F.col("last_month"), F.lead("active").over(by_user)).alias("label"),
        (F.col("month") == F.col("last_month")).alias("is_last"),
    )


@dataclass(frozen=True)
class PurchaseModelFit:
    """Held-out area under the ROC curve (last labelled month) and row counts."""

    holdout_auc: float
    train_rows: int
    holdout_rows: int


def _classifier() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4)
    return Pipeline(stages=[assembler, scaler, lr])


def next_month_purchase_model(lines: DataFrame, user: str = USER) -> tuple[DataFrame, PurchaseModelFit]:
    """Train on every labelled buyer-month except the last labelled month, check
    on that month, refit on all labelled months, and score each buyer at the
    last month of the data: ``(user_id, as_of_month, purchase_probability)``."""
    # Every pass of the fits reads the features, so they are built once.
    feats = materialize(buyer_month_features(lines, user=user), "buyer-months")
    labelled = feats.where(F.col("label").isNotNull())
    last_labelled = labelled.agg(F.max("month")).first()[0]
    train = labelled.where(F.col("month") < F.lit(last_labelled))
    holdout = labelled.where(F.col("month") == F.lit(last_labelled))
    auc = float("nan")
    n_train, n_hold = train.count(), holdout.count()
    if n_train and n_hold:
        model = _classifier().fit(train)
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
        auc = evaluator.evaluate(model.transform(holdout))
    final = _classifier().fit(labelled)
    current = feats.where(F.col("is_last"))
    scored = final.transform(current).select(
        F.col(user),
        F.col("month").alias("as_of_month"),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("purchase_probability"),
    )
    return scored, PurchaseModelFit(auc, n_train, n_hold)
