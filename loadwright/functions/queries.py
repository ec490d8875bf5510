"""Queries that apply individual column functions to a directory of exported tables.

Use these to debug unexpected results by inspecting a single transformation on real data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import dates, times
from loadwright.functions.text import trim_to_null
from loadwright.operators.messages import load_time_utc, with_load_timestamps
from loadwright.schemas import LOAD_SHIFT_HOURS, PAYLOAD_FIELDS, POSITION_COLUMNS
from loadwright.sources.dataset import read_table


def messages_by_load_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages per topic, with the `update_ts` they would get if loaded now."""
    timestamped_df = with_load_timestamps(_read_message_times(spark, sf_dir))
    return timestamped_df.groupBy("topic", "update_ts").agg(
        F.count("*").alias("messages")
    )


def message_times_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format message timestamps as strings, truncated to seconds."""
    return _read_message_times(spark, sf_dir).withColumn(
        "msg_time", times.format_timestamp("msg_ts")
    )


def shifted_message_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift message timestamps forward three hours to match the log's UTC offset."""
    shifted_ts = times.add_hours("msg_ts", LOAD_SHIFT_HOURS)
    return _read_message_times(spark, sf_dir).withColumn("shifted_ts", shifted_ts)


def messages_by_day_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages per topic and daily partition key, derived from the message timestamp."""
    day = dates.day_key("msg_ts").alias("msg_day")
    return (
        _read_message_times(spark, sf_dir)
        .groupBy("topic", day)
        .agg(F.count("*").alias("messages"))
    )


def messages_by_month_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages per topic and monthly partition key, derived from the message timestamp."""
    month = dates.month_key("msg_ts").alias("msg_month")
    return (
        _read_message_times(spark, sf_dir)
        .groupBy("topic", month)
        .agg(F.count("*").alias("messages"))
    )


def stripped_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim the log's payload fields and convert empty strings to null."""
    log_df = read_table(spark, sf_dir, "service_log")
    return log_df.select(
        *(trim_to_null(field).alias(field) for field in PAYLOAD_FIELDS)
    )


def term_start_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each log row's start date as a timestamp, returning null if invalid."""
    log_df = read_table(spark, sf_dir, "service_log")
    return log_df.select(
        "client_id", "start_date", times.parse_timestamp("start_date").alias("start_ts")
    )


def creation_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate creation dates in the daily snapshots to the month, returning null if invalid."""
    month = dates.first_of_month(dates.parse_day("create_date"))
    snapshots_df = read_table(spark, sf_dir, "daily_snapshots")
    return snapshots_df.select("record_id", "create_date", month.alias("create_month"))


def open_ended_delete_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null delete dates in the daily snapshots with the far-future sentinel date."""
    snapshots_df = read_table(spark, sf_dir, "daily_snapshots")
    delete_date = dates.fill_open_end_date("delete_date")
    return snapshots_df.select(
        "record_id", "snapshot_day", delete_date.alias("delete_date")
    )


def closed_month_of_each_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last complete month as of each load, which a monthly backfill would target."""
    loads_df = read_table(spark, sf_dir, "service_log").select("update_ts").distinct()
    return loads_df.withColumn("closed_month", dates.previous_month(load_time_utc()))


def _read_message_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "topic_messages").select(
        *POSITION_COLUMNS, "msg_ts"
    )
