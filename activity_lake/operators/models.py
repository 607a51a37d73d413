"""Sport type classifier trained with Spark MLlib on enriched activities."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.operators.quality import normalized_sport_type

FEATURES = ["avg_speed_kmh", "distance_km", "moving_time_min", "total_elevation_gain", "elevation_per_km"]

# Activities that a training task holds at most, on average.
ROWS_PER_TASK = 250_000


def classifier_features(silver: DataFrame) -> DataFrame:
    """Numeric features with missing values as 0 (no climbing recorded)."""
    return silver.select(
        "activity_id", "sport_type",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
    )


def spread_rows(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """`rows` over more tasks if some would hold more than `most` of them on average.

    Training keeps its rows in memory, where they take many times their size in files.
    """
    tasks = -(-rows.count() // most)
    return rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows


def train_sport_type_classifier(labelled: DataFrame, trees: int = 40, depth: int = 8,
                                seed: int = 7) -> PipelineModel:
    """Random forest over the features; trees train in parallel on the executors.

    The returned model needs no label column: it maps features to
    `predicted_sport_type` and `probability`.
    """
    indexer = StringIndexer(inputCol="sport_type", outputCol="label", handleInvalid="skip").fit(labelled)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=seed)
    fitted = Pipeline(stages=[assembler, forest]).fit(indexer.transform(labelled))
    return PipelineModel(stages=[*fitted.stages, IndexToString(
        inputCol="prediction", outputCol="predicted_sport_type", labels=indexer.labels)])


def predict_sport_type(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "activity_id", "predicted_sport_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def with_common_spelling(labelled: DataFrame) -> DataFrame:
    """`labelled` with each sport type in its most frequent spelling, so that types
    differing in case or surrounding white space are learnt as one."""
    keyed = labelled.withColumn("_type", normalized_sport_type())
    spelling = keyed.groupBy("_type").agg(F.mode("sport_type", True).alias("sport_type"))
    return keyed.drop("sport_type").join(spelling, "_type").drop("_type")


def label_missing_sport_types(features: DataFrame, seed: int = 7) -> DataFrame:
    """Train on activities with a sport type, then label those without one.

    `features` is read several times: give a written table.
    """
    labelled = with_common_spelling(features.where(F.col("sport_type").isNotNull()))
    model = train_sport_type_classifier(spread_rows(labelled), seed=seed)
    return predict_sport_type(model, features.where(F.col("sport_type").isNull()))
