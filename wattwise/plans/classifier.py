"""Churn classifier: learns churn from billing and payment behaviour, with
the customer master's status as the label, and scores every customer.

Features come from the customer profile (bill and payment measures
aggregated separately) plus billing activity; they are assembled and scaled
with Spark ML and fed to a logistic regression, so training and scoring are
distributed like any other stage.  Customers without a status-derived label
are still scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.billing import AS_OF, customer_profile
from wattwise.session import fresh_dir
from wattwise.sources.tables import read_table

FEATURES = (
    "n_bills", "sum_bill", "mean_bill", "bill_days", "n_pay", "sum_paid", "mean_paid", "pay_days",
    "missed_payments", "days_since_last_bill", "pay_ratio", "unbilled",
)


def churn_features(customers: DataFrame, bills: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    profile = customer_profile(customers, bills, payments, as_of)
    status = customers.select("customer_id", "status")
    x = profile.join(status, "customer_id", "left")
    days = F.datediff(F.lit(as_of), F.col("last_bill_date"))
    x = x.select(
        "customer_id", "status",
        F.when(F.col("status") == "Churned", 1.0).otherwise(0.0).alias("label"),
        F.col("n_bills").cast("double").alias("n_bills"),
        F.coalesce(F.col("sum_bill").cast("double"), F.lit(0.0)).alias("sum_bill"),
        F.coalesce(F.col("mean_bill").cast("double"), F.lit(0.0)).alias("mean_bill"),
        F.col("bill_days").cast("double").alias("bill_days"),
        F.col("n_pay").cast("double").alias("n_pay"),
        F.coalesce(F.col("sum_paid").cast("double"), F.lit(0.0)).alias("sum_paid"),
        F.coalesce(F.col("mean_paid").cast("double"), F.lit(0.0)).alias("mean_paid"),
        F.col("pay_days").cast("double").alias("pay_days"),
        F.coalesce(F.col("missed_payments").cast("double"), F.lit(0.0)).alias("missed_payments"),
        F.coalesce(days.cast("double"), F.lit(3650.0)).alias("days_since_last_bill"),
        F.coalesce(F.try_divide(F.col("pay_days").cast("double"), F.col("bill_days").cast("double")),
                   F.lit(0.0)).alias("pay_ratio"),
        F.when(F.col("n_bills") == 0, 1.0).otherwise(0.0).alias("unbilled"),
    )
    return x


def train(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    # the fitted model holds on to the session; the saved one can be sent to any task
    path = fresh_dir(features.sparkSession, "churn-model")
    Pipeline(stages=stages).fit(features).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.select(
        "customer_id", "status", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted_churn"),
    )


def holdout_split(features: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the customer id (test_share percent held out)."""
    bucket = F.abs(F.xxhash64("customer_id")) % 100
    return features.where(bucket >= test_share), features.where(bucket < test_share)


def run_churn_status_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on every labelled customer and score all customers."""
    feats = churn_features(read_table(spark, root, "energy_customers"), read_table(spark, root, "bills"),
                           read_table(spark, root, "payments")).cache()
    return score(train(feats), feats)
