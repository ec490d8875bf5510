"""Hourly message volume forecast: the weekday's average volume times the hour's share."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.times import HOUR, truncate_timestamp, timestamp_literal
from loadwright.operators.offsets import deduplicate_offsets

# The weight of a day relative to the same weekday one week later.
WEEKLY_DECAY = 0.7


def compute_hourly_volume(messages: DataFrame) -> DataFrame:
    """Count deduplicated messages per topic and hour. Hours without messages are omitted."""
    deduplicated = deduplicate_offsets(messages, "msg_ts")
    return deduplicated.groupBy(
        "topic", truncate_timestamp("msg_ts", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("messages"))


def forecast_volume(volume: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Compute hourly `forecast_messages` from `start_date` onwards, using only earlier data."""
    start = timestamp_literal(datetime.combine(start_date, time()))
    history = volume.filter(F.col("hour_start") < start)
    hour_start = start + F.col("step") * F.lit(HOUR)
    forecast_hours = (
        history.select("topic")
        .distinct()
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))))
        .select("topic", hour_start.alias("hour_start"))
        .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    )
    return (
        forecast_hours.join(
            _compute_weekday_averages(history, start_date), ["topic", "weekday"], "left"
        )
        .join(_compute_hourly_shares(history), ["topic", "hour"], "left")
        .select(
            "topic",
            "hour_start",
            F.zeroifnull(F.col("level") * F.col("share")).alias("forecast_messages"),
        )
    )


def with_actual_volume(forecast: DataFrame, volume: DataFrame) -> DataFrame:
    """Add `actual_messages` to evaluate a forecast against the observed volume."""
    actual = volume.withColumnRenamed("messages", "actual_messages")
    return forecast.join(actual, ["topic", "hour_start"], "left").fillna(
        0, "actual_messages"
    )


def _compute_weekday_averages(history: DataFrame, start_date: date) -> DataFrame:
    """Compute the exponentially weighted mean volume per topic and weekday.

    Days without messages have no row, so the total weight is computed as a geometric series over
    all weeks since the topic's first message.
    """
    days_back = F.datediff(F.lit(start_date), F.to_date("hour_start")) - 1
    # Decimal sums are order-independent, which keeps the forecast deterministic.
    weight = F.pow(WEEKLY_DECAY, F.floor(days_back / 7)).cast("decimal(10,9)")
    weighted = history.groupBy("topic", F.weekday("hour_start").alias("weekday")).agg(
        F.sum(F.col("messages") * weight).alias("volume"),
        F.max(days_back).alias("days_back"),
    )
    topic_age = F.max("days_back").over(Window.partitionBy("topic"))
    num_weeks = F.floor((topic_age - F.col("days_back") % 7) / 7) + 1
    total_weight = (1 - F.pow(WEEKLY_DECAY, num_weeks)) / (1 - WEEKLY_DECAY)
    return weighted.select(
        "topic", "weekday", (F.col("volume") / total_weight).alias("level")
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    hourly_totals = history.groupBy("topic", F.hour("hour_start").alias("hour")).agg(
        F.sum("messages").alias("messages")
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return hourly_totals.select("topic", "hour", share.alias("share"))
