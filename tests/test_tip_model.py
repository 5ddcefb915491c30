"""The tip model beats the mean-tip baseline on held-out later trips, repeatably."""

from pyspark.sql import functions as F

from metroflow.plans import tip_model, trips


def test_tip_model_beats_mean_baseline_and_repeats(spark, sf001):
    yellow = trips.fact_trips_frame(spark, sf001).where(
        (F.col("service_type") == "Yellow") & F.col("tip_amount").isNotNull()
    )
    features = tip_model.tip_features(yellow).cache()
    train, test = tip_model.split_by_time(features)
    model = tip_model.train_tip_model(train, seed=42)
    predictions, metrics = tip_model.evaluate(model, train, test)
    m = metrics.first()
    assert m.evaluation_rows == test.count() > 0
    assert m.model_mae <= 0.8 * m.baseline_mae
    again, _ = tip_model.evaluate(tip_model.train_tip_model(train, seed=42), train, test)
    a = {r.tripid: r.predicted_tip for r in predictions.collect()}
    b = {r.tripid: r.predicted_tip for r in again.collect()}
    assert a == b
    features.unpersist()
