"""A click-probability model: the chance an impression is clicked.

Features are the impression's campaign, its normalized device type (values
outside the domain grouped as ``other``) and its
UTC hour of day, one-hot encoded into a sparse vector; the label is whether
the impression has any click. A logistic regression from Spark MLlib is
fitted on distinct impressions (replays collapsed), so training and scoring
run as distributed jobs over the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.device import in_domain, normalized_device
from adpulse.sources.tables import AdTables

FEATURES = ("campaign_id", "device_type", "hour")


def labeled_impressions(t: AdTables) -> DataFrame:
    """Distinct impressions with their features and a 0/1 ``clicked`` label."""
    clicked = t.clicks.select("impression_id").distinct().withColumn("clicked", F.lit(1.0))
    return (
        t.impressions.dropDuplicates(["impression_id"])
        .select(
            "impression_id",
            "campaign_id",
            F.when(in_domain(normalized_device("device_type")), normalized_device("device_type"))
            .otherwise(F.lit("other"))
            .alias("device_type"),
            F.hour("impression_time").alias("hour"),
        )
        .join(clicked, "impression_id", "left")
        .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0.0)))
    )


def click_pipeline(reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    stages = [
        StringIndexer(inputCols=["campaign_id", "device_type"], outputCols=["campaign_ix", "device_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["campaign_ix", "device_ix", "hour"], outputCols=["campaign_v", "device_v", "hour_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["campaign_v", "device_v", "hour_v"], outputCol="features"),
        LogisticRegression(labelCol="clicked", featuresCol="features", regParam=reg, maxIter=max_iter),
    ]
    return Pipeline(stages=stages)


@dataclass
class ClickModel:
    model: PipelineModel
    test_auc: float | None = None


def fit_click_model(t: AdTables, holdout: float = 0.2, seed: int = 7) -> ClickModel:
    """Fit on a random share of impressions and measure ROC AUC on the rest."""
    data = labeled_impressions(t).withColumn("campaign_id", F.col("campaign_id").cast("string"))
    train, test = data.randomSplit([1 - holdout, holdout], seed)
    model = click_pipeline().fit(train)
    auc = None
    if holdout > 0:
        auc = BinaryClassificationEvaluator(labelCol="clicked", metricName="areaUnderROC").evaluate(model.transform(test))
    return ClickModel(model, auc)


def score_impressions(model: PipelineModel, t: AdTables) -> DataFrame:
    """Every distinct impression with its label and predicted click probability."""
    data = labeled_impressions(t).withColumn("campaign_key", F.col("campaign_id").cast("string"))
    scored = model.transform(data.withColumnRenamed("campaign_id", "campaign_num").withColumnRenamed("campaign_key", "campaign_id"))
    return scored.select(
        "impression_id",
        F.col("campaign_num").alias("campaign_id"),
        "device_type",
        "hour",
        F.col("clicked").cast("int").alias("clicked"),
        vector_to_array("probability")[1].alias("click_probability"),
    )
