"""Models over flights: arrival delay regression, cancellation probability, airport clusters.

Training runs on Spark ML estimators, which aggregate gradients or
sufficient statistics across partitions; no training data is collected to
the driver. Features are assembled with built-in transformers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.convert import cancelled_flag, parse_flight_date, to_int
from aerolith.schemas import DELAY_COLUMNS, SOURCE_COLUMN

SPLIT_DATE = dt.date(2022, 7, 1)


def delay_lines(distinct_lines: DataFrame) -> DataFrame:
    """Operated lines with a date, departure delay and arrival delay, plus departure-time features."""
    return distinct_lines.select(
        SOURCE_COLUMN,
        parse_flight_date("FlightDate").alias("FlightDate"),
        "Flight_Number_Marketing_Airline",
        to_int("ArrDelay").alias("ArrDelay"),
        to_int("DepDelay").alias("DepDelay"),
        (to_int("CRSDepTime") / 100).cast("int").alias("dep_hour"),
        to_int("Distance").alias("Distance"),
        to_int("CRSElapsedTime").alias("CRSElapsedTime"),
        F.coalesce(F.col("Operating_Airline"), F.lit("?")).alias("carrier"),
        cancelled_flag("Cancelled").alias("Cancelled"),
    ).where(
        ~F.col("Cancelled")
        & F.col("FlightDate").isNotNull()
        & F.col("ArrDelay").isNotNull()
        & F.col("DepDelay").isNotNull()
    )


def arrival_delay_pipeline() -> Pipeline:
    """Linear model of arrival delay on departure delay, schedule, distance and carrier."""
    carrier_index = StringIndexer(inputCol="carrier", outputCol="carrier_ix", handleInvalid="keep")
    carrier_vec = OneHotEncoder(inputCols=["carrier_ix"], outputCols=["carrier_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["DepDelay", "dep_hour_f", "distance_f", "elapsed_f", "carrier_vec"],
        outputCol="features",
        handleInvalid="keep",
    )
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)
    return Pipeline(stages=[carrier_index, carrier_vec, assemble, model])


def _numeric_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "dep_hour_f": F.coalesce(F.col("dep_hour"), F.lit(0)).cast("double"),
            "distance_f": F.coalesce(F.col("Distance"), F.lit(0)).cast("double"),
            "elapsed_f": F.coalesce(F.col("CRSElapsedTime"), F.lit(0)).cast("double"),
            "label": F.col("ArrDelay").cast("double"),
        }
    )


def fit_arrival_delay(lines: DataFrame, split: dt.date = SPLIT_DATE) -> tuple[PipelineModel, DataFrame]:
    """Train on lines before ``split``; return the model and predictions for the rest."""
    data = _numeric_features(lines)
    train = data.where(F.col("FlightDate") < F.lit(split))
    test = data.where(F.col("FlightDate") >= F.lit(split))
    model = arrival_delay_pipeline().fit(train)
    predicted = model.transform(test).select(
        SOURCE_COLUMN, "FlightDate", "Flight_Number_Marketing_Airline", "ArrDelay", "prediction"
    )
    return model, predicted


def rmse(predictions: DataFrame, label: str = "ArrDelay", prediction: str = "prediction") -> float | None:
    """Root mean squared error of ``prediction`` against ``label``, computed on the cluster."""
    return predictions.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))
    ).first()[0]


def save_model(model: PipelineModel, path: str, measure: str, value: float | None) -> None:
    """Save ``model`` in ``path``, a new folder, and how well it did beside it; print that as well."""
    model.save(f"{path}/model")
    spark = SparkSession.active()
    spark.createDataFrame([(measure, value)], "measure string, value double").coalesce(1).write.parquet(f"{path}/quality")
    print(f"{path}: {measure} {value}")


def cancellation_lines(distinct_lines: DataFrame) -> DataFrame:
    """Lines with a flight date, labelled by the cancellation flag, with schedule features."""
    return distinct_lines.select(
        SOURCE_COLUMN,
        parse_flight_date("FlightDate").alias("FlightDate"),
        "Flight_Number_Marketing_Airline",
        F.coalesce(F.col("Operating_Airline"), F.lit("?")).alias("carrier"),
        F.coalesce(to_int("OriginAirportID"), F.lit(-1)).cast("string").alias("origin"),
        F.coalesce(to_int("DestAirportID"), F.lit(-1)).cast("string").alias("dest"),
        F.coalesce((to_int("CRSDepTime") / 100).cast("int"), F.lit(-1)).cast("double").alias("dep_hour"),
        cancelled_flag("Cancelled").cast("double").alias("label"),
    ).where(F.col("FlightDate").isNotNull()).withColumn(
        "month", F.month("FlightDate").cast("double")
    )


def cancellation_pipeline() -> Pipeline:
    """Logistic model of cancellation on carrier, airports, departure hour and month."""
    cats = ["carrier", "origin", "dest"]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in cats] + ["dep_hour_ix", "month_ix"],
        outputCols=[f"{c}_vec" for c in cats] + ["dep_hour_vec", "month_vec"],
        handleInvalid="keep",
    )
    hour_ix = StringIndexer(inputCol="dep_hour", outputCol="dep_hour_ix", handleInvalid="keep")
    month_ix = StringIndexer(inputCol="month", outputCol="month_ix", handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["dep_hour_vec", "month_vec"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    return Pipeline(stages=[*indexers, hour_ix, month_ix, encoder, assemble, model])


def fit_cancellation(lines: DataFrame, split: dt.date = SPLIT_DATE) -> tuple[PipelineModel, DataFrame, float]:
    """Train before ``split``; return the model, scored later lines and their ROC AUC."""
    train = lines.where(F.col("FlightDate") < F.lit(split))
    test = lines.where(F.col("FlightDate") >= F.lit(split))
    model = cancellation_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    out = scored.select(
        SOURCE_COLUMN,
        "FlightDate",
        "Flight_Number_Marketing_Airline",
        (F.col("label") == 1).alias("Cancelled"),
        vector_to_array("probability")[1].alias("p_cancelled"),
    )
    return model, out, auc


def delay_profile_points(by_airport: DataFrame) -> DataFrame:
    """Origin airports with their five average delays as features (NULL read as 0)."""
    avgs = [F.coalesce(F.col(f"Avg{c}"), F.lit(0.0)).alias(f"Avg{c}") for c in DELAY_COLUMNS]
    points = by_airport.where(F.col("OriginAirportID").isNotNull()).select("OriginAirportID", *avgs)
    return VectorAssembler(
        inputCols=[f"Avg{c}" for c in DELAY_COLUMNS], outputCol="features"
    ).transform(points)


#: Lloyd iterations after which clusters that still change are an error.
MAX_CLUSTER_ROUNDS = 500


def cluster_airports(points: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means clusters of airports by delay profile; k shrinks to the number of distinct points.

    Lloyd iterations run to convergence (no tolerance), so every point ends
    nearest to the mean of its own cluster.
    """
    distinct = points.select("features").distinct().count()
    k = max(1, min(k, distinct))
    if k == 1:
        return points.select(F.col("OriginAirportID").cast("int"), F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, maxIter=MAX_CLUSTER_ROUNDS, tol=0.0, initMode="k-means||").fit(points)
    if model.summary.numIter >= MAX_CLUSTER_ROUNDS:
        raise RuntimeError(f"clusters still change after {MAX_CLUSTER_ROUNDS} rounds")
    return model.transform(points).select(
        F.col("OriginAirportID").cast("int"), F.col("prediction").cast("int").alias("cluster")
    )
