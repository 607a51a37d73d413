"""The sport type classifier beats the majority class on held-out activities."""

from pyspark.sql import functions as F

from activity_lake.operators import models
from activity_lake.plans.layers import enriched_activities


def test_classifier_held_out_accuracy(spark, sf001):
    feats = models.classifier_features(enriched_activities(spark, sf001)).where(F.col("sport_type").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = models.train_sport_type_classifier(train)
    scored = models.predict_sport_type(model, test).join(test.select("activity_id", "sport_type"), "activity_id")
    n = scored.count()
    accuracy = scored.where(F.col("predicted_sport_type") == F.col("sport_type")).count() / n
    majority = test.groupBy("sport_type").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.2


def test_training_rows_spread_over_enough_tasks(spark):
    rows = spark.range(1000, numPartitions=1)
    assert models.spread_rows(rows, 100).rdd.getNumPartitions() == 10
    assert models.spread_rows(rows, 1000).rdd.getNumPartitions() == 1
