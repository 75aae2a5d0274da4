"""Models trained with Spark ML on the curated table.

* :func:`rejection_risk_model`: probability that a transaction is rejected, learned
  from transactions older than the trailing three-month window and scored on the rest.
* :func:`customer_segments`: k-means segments of customers by activity.
* :func:`monthly_approved_forecast`: trend-and-season regression of the monthly
  approved count and amount, projected forward.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import window_start
from tally.operators.joins import join_dimension
from tally.plans.views import approved_by_month, latest_date

# Smoothing weight of the overall rejection rate in a customer's historical rate.
_PRIOR_WEIGHT = 20.0


def _risk_features(rows: DataFrame, history: DataFrame, overall: float, leave_one_out: bool) -> DataFrame:
    """Row features: log amount, log quantity, log price, buy flag, month of year and the
    customer's smoothed historical rejection rate and activity (from training rows)."""
    joined = join_dimension(rows, history, "customer_id", "left")
    n = F.coalesce(F.col("_hist_n"), F.lit(0.0))
    rej = F.coalesce(F.col("_hist_rej"), F.lit(0.0))
    if leave_one_out:
        n = n - F.lit(1.0)
        rej = rej - F.col("label")
    rate = (rej + F.lit(_PRIOR_WEIGHT * overall)) / (n + F.lit(_PRIOR_WEIGHT))
    return joined.select(
        "transaction_id", "label",
        F.log1p(F.greatest(F.col("transaction_amount"), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.col("qtty")).alias("log_qtty"), F.log1p(F.col("price")).alias("log_price"),
        (F.col("transaction_type") == "buy").cast("double").alias("is_buy"),
        F.month("transaction_date").cast("double").alias("month"),
        rate.alias("customer_rate"), F.log1p(F.greatest(n, F.lit(0.0))).alias("customer_activity"))


def rejection_risk_model(tx: DataFrame, model_path: str, months: int = 3) -> tuple[DataFrame, dict]:
    """Train on rows dated before the trailing ``months`` window, score rows inside it.

    Returns the scores (``transaction_id, rejection_probability``) and metrics holding the
    held-out area under the ROC curve.  The fitted pipeline is saved under
    ``model_path/model`` and the metrics under ``model_path/metrics``."""
    spark = tx.sparkSession
    rows = tx.withColumn("label", (F.col("transaction_status") == "rejected").cast("double"))
    start = window_start(latest_date(tx), months)
    train_rows = rows.where(F.col("transaction_date") < start)
    score_rows = rows.where(F.col("transaction_date") >= start)
    overall = float(train_rows.agg(F.avg("label")).first()[0] or 0.0)
    hist = train_rows.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("_hist_n"),
                                                 F.sum("label").alias("_hist_rej"))
    train = _risk_features(train_rows, hist, overall, leave_one_out=True)
    score = _risk_features(score_rows, hist, overall, leave_one_out=False)
    encoder = OneHotEncoder(inputCols=["month"], outputCols=["month_vec"], dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["log_amount", "log_qtty", "log_price", "is_buy", "month_vec",
                                           "customer_rate", "customer_activity"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = Pipeline(stages=[encoder, assembler, scaler, lr]).fit(train)
    model.write().overwrite().save(f"{model_path}/model")
    scored = model.transform(score)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    metrics = {"held_out_auc": auc, "training_rejection_rate": overall}
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").text(
        f"{model_path}/metrics")
    out = scored.select("transaction_id", vector_to_array("probability")[1].alias("rejection_probability"))
    return out, metrics


def customer_segments(tx: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Segment customers by frequency, volume, rejection rate and buy share with k-means
    on standardized features; ``segment`` is 0 .. k-1."""
    s = F.col("transaction_status")
    feats = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("total_amount"),
        F.log1p(F.count(F.lit(1))).alias("frequency"), F.log1p(F.sum("transaction_amount")).alias("volume"),
        F.avg((s == "rejected").cast("double")).alias("rejection_rate"),
        F.avg((F.col("transaction_type") == "buy").cast("double")).alias("buy_share"))
    assembler = VectorAssembler(inputCols=["frequency", "volume", "rejection_rate", "buy_share"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int"), "transactions", "total_amount", "rejection_rate", "buy_share")


def monthly_approved_forecast(tx: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the approved count and amount of the ``horizon`` months after the last
    month with approvals, from a linear trend plus month-of-year effects fitted on the
    monthly history.  Returns ``month, approved_count_forecast, total_amount_forecast``."""
    spark = tx.sparkSession
    monthly = approved_by_month(tx).withColumn("_d", F.to_date(F.concat("month", F.lit("-01"))))
    first = monthly.agg(F.min("_d")).scalar()
    hist = monthly.select("month", "approved_count", "total_amount",
                          F.months_between("_d", first).cast("double").alias("t"),
                          F.month("_d").cast("double").alias("moy"))
    last = hist.agg(F.max("t").alias("t"), F.max("month").alias("m")).first()
    if last["t"] is None:
        return spark.createDataFrame([], "month string, approved_count_forecast double, total_amount_forecast double")
    base = F.to_date(F.lit(last["m"] + "-01"))
    future = spark.range(1, horizon + 1).select(
        F.date_format(F.add_months(base, F.col("id").cast("int")), "yyyy-MM").alias("month"),
        (F.lit(last["t"]) + F.col("id")).cast("double").alias("t"),
        F.month(F.add_months(base, F.col("id").cast("int"))).cast("double").alias("moy"))
    encoder = OneHotEncoder(inputCols=["moy"], outputCols=["moy_vec"], dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t", "moy_vec"], outputCol="features")
    out = future
    for target, name in (("approved_count", "approved_count_forecast"), ("total_amount", "total_amount_forecast")):
        lr = LinearRegression(featuresCol="features", labelCol=target, predictionCol=name, regParam=0.1)
        model = Pipeline(stages=[encoder, assembler, lr]).fit(hist.withColumn(target, F.col(target).cast("double")))
        out = model.transform(out).drop("moy_vec", "features")
    return out.select("month", F.greatest(F.col("approved_count_forecast"), F.lit(0.0)).alias("approved_count_forecast"),
                      F.greatest(F.col("total_amount_forecast"), F.lit(0.0)).alias("total_amount_forecast"))
