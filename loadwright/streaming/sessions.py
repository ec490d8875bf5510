"""Sessionize messages by key and detect inactivity in topic partitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.dates import day_key
from loadwright.operators.bounded import broadcast_if_small
from loadwright.operators.intervals import merge_time_ranges
from loadwright.schemas import TOPIC_PARTITION
from loadwright.session import cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.merge import replace_rows
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table

SESSION_GAP = timedelta(minutes=30)
SESSION_PARTITIONS = ("end_day",)
SILENCE_THRESHOLD = timedelta(hours=1)
SILENCE_PARTITIONS = ("topic",)
SILENCE_SCHEMA = "topic string, msg_partition int, silent_from timestamp_ntz, resumed_at timestamp_ntz"


def track_sessions(
    messages: DataFrame, sessions: Table, checkpoint: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Maintain session windows per key, ending a session after inactivity longer than `gap`.

    A late row can merge two sessions. The table is partitioned by `end_day`. Each batch is merged
    only with stored sessions that share a key and fall within `gap` of that key's time range in
    the batch. A partition is rewritten only if one of its sessions changes.
    """
    end_day = day_key("session_end")
    stream = messages.filter(F.col("msg_key").isNotNull()).select(
        "msg_key",
        F.col("msg_ts").alias("session_start"),
        F.col("msg_ts").alias("session_end"),
        F.lit(1).cast("long").alias("messages"),
        F.col("msg_value").isNull().cast("long").alias("tombstones"),
    )

    def merge_sessions(df: DataFrame) -> DataFrame:
        return merge_time_ranges(
            df,
            ["msg_key"],
            "session_start",
            "session_end",
            gap,
            ["messages", "tombstones"],
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if sessions.is_done_with(batch_id):
            return
        with cached(merge_sessions(batch_df)) as batch_sessions:
            time_bounds = batch_sessions.groupBy(
                F.col("msg_key").alias("active_key")
            ).agg(
                (F.min("session_start") - F.lit(gap)).alias("since"),
                (F.max("session_end") + F.lit(gap)).alias("until"),
            )
            first_day = time_bounds.agg(day_key(F.min("since"))).first()[0]
            overlaps_bounds = (
                (F.col("msg_key") == F.col("active_key"))
                & (F.col("session_end") >= F.col("since"))
                & (F.col("session_start") <= F.col("until"))
            )
            recent_sessions = sessions.read().filter(F.col("end_day") >= first_day)
            candidates = recent_sessions.join(
                broadcast_if_small(time_bounds), overlaps_bounds, "left_semi"
            )
            merged = merge_sessions(
                batch_sessions.unionByName(candidates.drop("end_day"))
            ).withColumn("end_day", end_day)
            replace_rows(
                sessions, candidates, merged, ["msg_key", "session_start"], batch_id
            )

    sessions.prepare(stream.withColumn("end_day", end_day).schema)
    return StreamJob(stream, checkpoint, write_batch)


def detect_partition_silences(
    messages: DataFrame,
    activity: Table,
    alerts: Table,
    checkpoint: str,
    threshold: timedelta = SILENCE_THRESHOLD,
) -> StreamJob:
    """Maintain an alert for each period a topic partition was inactive for longer than `threshold`.

    `activity` stores each partition's continuous activity intervals, only a few rows regardless of
    message volume. Alerts are recomputed from it after every batch. Both tables are partitioned by
    `topic`, so readers still see the previous alerts while the new ones are written.
    """
    stream = messages.select(
        *TOPIC_PARTITION,
        F.col("msg_ts").alias("active_from"),
        F.col("msg_ts").alias("active_to"),
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        intervals = batch_df.unionByName(activity.read())
        merged = merge_time_ranges(
            intervals, TOPIC_PARTITION, "active_from", "active_to", threshold
        )
        activity.replace(activity.partitions(), merged, batch_id, rebalance=False)
        updated_alerts = _build_silence_alerts(activity.read(), threshold)
        alerts.replace(alerts.partitions(), updated_alerts, batch_id, rebalance=False)

    activity.prepare(stream.schema)
    alerts.prepare(SILENCE_SCHEMA)
    return StreamJob(stream, checkpoint, write_batch)


def _build_silence_alerts(activity: DataFrame, threshold: timedelta) -> DataFrame:
    """Return an alert for each gap in a partition's activity longer than `threshold`.

    A partition's last interval produces an open alert (null `resumed_at`) once another partition
    advances more than `threshold` past its end.
    """
    latest_msg_ts = activity.agg(F.max("active_to")).scalar()
    window = Window.partitionBy(*TOPIC_PARTITION).orderBy("active_from")
    return activity.select(
        *TOPIC_PARTITION,
        F.col("active_to").alias("silent_from"),
        F.lead("active_from").over(window).alias("resumed_at"),
    ).filter(
        F.coalesce("resumed_at", latest_msg_ts)
        > F.col("silent_from") + F.lit(threshold)
    )
