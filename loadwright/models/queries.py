"""Queries that train the models on exported tables, with the final weeks held out."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright.models.cancel_risk import cancel_risk, with_outcomes
from loadwright.models.recommendations import recommend_offers
from loadwright.models.segments import segment_clients
from loadwright.models.volume_forecast import (
    forecast_volume,
    compute_hourly_volume,
    with_actual_volume,
)
from loadwright.sources.dataset import read_table
from loadwright.workspace import Steps

SCORED_MONTH = date(2022, 8, 1)
OUTCOME_MONTH = date(2022, 9, 1)
END_OF_OFFER_HISTORY = datetime(2022, 6, 1)
FIRST_FORECAST_DAY = date(2022, 9, 17)


def cancel_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cancellation risk and observed outcome for each client active in August."""
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    return with_outcomes(cancel_risk(snapshots, SCORED_MONTH), snapshots, OUTCOME_MONTH)


def client_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each client to one of six segments based on the services in their log rows."""
    return segment_clients(read_table(spark, sf_dir, "service_log"))


def soc_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend three offers per client, based on the log before June."""
    return recommend_offers(
        read_table(spark, sf_dir, "service_log"), END_OF_OFFER_HISTORY
    )


def message_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a two-week forecast of hourly message volume per topic, alongside the actuals."""
    messages = read_table(spark, sf_dir, "topic_messages")
    volume_df = Steps(spark).lasting(compute_hourly_volume(messages))
    return with_actual_volume(forecast_volume(volume_df, FIRST_FORECAST_DAY), volume_df)
