"""A tip model for yellow-cab trips, trained and scored with Spark MLlib.

Trips picked up before a cut-off train a gradient-boosted tree regressor;
later trips are scored with it. Tips depend strongly on how a trip was paid
(cash tips are not recorded) and on the fare, an interaction that trees learn
without hand-made cross features. Training and scoring are distributed MLlib
jobs; the fixed seed makes repeated runs give the same predictions.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import datetime_literal, hour_of
from metroflow.plans.trips import fact_trips_frame
from metroflow.sources.sinks import replace_table
from metroflow.sources.storage import run_folder

log = logging.getLogger(__name__)

CUTOFF = dt.datetime(2020, 7, 1)
NUMERIC_FEATURES = [
    "fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "passenger_count", "ratecodeid",
    "payment_type", "vendorid", "pickup_locationid", "dropoff_locationid",
]


def tip_features(trips: DataFrame) -> DataFrame:
    """Numeric features (NULL as -1, which no real value takes) plus the pickup hour and duration."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC_FEATURES]
    minutes = (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / F.lit(60.0)
    return trips.select(
        "tripid",
        "pickup_datetime",
        F.col("tip_amount").cast("double").alias("label"),
        *cols,
        hour_of("pickup_datetime").cast("double").alias("pickup_hour"),
        F.coalesce(minutes, F.lit(-1.0)).alias("minutes"),
    )


def feature_names() -> list[str]:
    return NUMERIC_FEATURES + ["pickup_hour", "minutes"]


def train_tip_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def split_by_time(features: DataFrame, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    edge = datetime_literal(cutoff)
    return features.where(F.col("pickup_datetime") < edge), features.where(F.col("pickup_datetime") >= edge)


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions for ``test`` and a one-row table of model and mean-baseline mean absolute errors."""
    scored = model.transform(test).select("tripid", "label", F.col("prediction").alias("predicted_tip"))
    mean_tip = train.agg(F.avg("label")).first()[0] or 0.0
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted_tip") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.lit(mean_tip) - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("evaluation_rows"),
    )
    return scored.select("tripid", "predicted_tip"), metrics


def tip_amount_model_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train on yellow trips before July 2020, store the model and metrics, return scored later trips."""
    folder = run_folder(spark, "tip_amount_model")
    yellow = fact_trips_frame(spark, data_dir).where(
        (F.col("service_type") == "Yellow") & F.col("tip_amount").isNotNull()
    )
    features = tip_features(yellow)
    replace_table(features, f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    train, test = split_by_time(features)
    model = train_tip_model(train, seed)
    model.write().save(f"{folder}/model")
    predictions, metrics = evaluate(model, train, test)
    replace_table(metrics.coalesce(1), f"{folder}/metrics")
    for row in spark.read.parquet(f"{folder}/metrics").collect():
        log.info("tip model MAE %.4f, mean baseline MAE %.4f over %d trips", row.model_mae, row.baseline_mae, row.evaluation_rows)
    replace_table(predictions, f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")
