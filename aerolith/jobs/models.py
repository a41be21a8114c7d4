"""Model jobs: arrival delay regression, cancellation probability, airport clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.jobs.analysis import delay_by_origin_airport
from aerolith.jobs.cleaning import dedup_full_row
from aerolith.operators import models
from aerolith.session import work_path
from aerolith.sinks.tables import stored


def arrival_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay predicted for flights from 2022-07-01 by a model trained on earlier flights.

    The fitted model is saved under the shared checkpoint folder, with its error on the predicted flights.
    """
    lines = stored(models.delay_lines(dedup_full_row(spark, tables_dir)), "delay-lines")
    model, predicted = models.fit_arrival_delay(lines)
    models.save_model(model, work_path(spark, "arrival-delay-model"), "rmse", models.rmse(predicted))
    return predicted


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of flights from 2022-07-01, learned from earlier flights.

    The fitted model is saved under the shared checkpoint folder, with its area under the ROC curve.
    """
    lines = stored(models.cancellation_lines(dedup_full_row(spark, tables_dir)), "cancellation-lines")
    model, scored, auc = models.fit_cancellation(lines)
    models.save_model(model, work_path(spark, "cancellation-model"), "auc", auc)
    return scored


def airport_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin airports grouped into five clusters by their delay-cause profile."""
    points = models.delay_profile_points(stored(delay_by_origin_airport(spark, tables_dir), "airport-delays"))
    return models.cluster_airports(points)
