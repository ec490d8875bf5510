"""Standalone examples of each streaming execution mode, run on a directory of exported tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.schemas import POSITION_COLUMNS, SUBSCRIBED_TOPICS, TOPIC_PARTITION
from loadwright.sources.dataset import (
    TABLE_SCHEMAS,
    read_table,
    create_topic_file_source,
    table_path,
)
from loadwright.sources.messages import stream_files
from loadwright.sources.replay import Replay
from loadwright.streaming.job import StreamJob, append_stream, wait_for_available_data
from loadwright.tables.staging import BatchId
from loadwright.workspace import Workspace

MONTH_STARTS = ("2022-08-01", "2022-09-01")
POLL_INTERVAL = timedelta(milliseconds=100)


def stream_source_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw message envelopes from the two subscribed production topics."""
    messages = create_topic_file_source(sf_dir).read(spark, SUBSCRIBED_TOPICS)
    return _drain_to_table(messages, "raw_messages")


def stream_drain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily feed into a table in a single `availableNow` run and return its rows."""
    path = table_path(sf_dir, "daily_snapshots")
    schema = TABLE_SCHEMAS["daily_snapshots"]
    return _drain_to_table(stream_files(spark, path, schema), "raw_daily_feed")


def stream_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the messages read per topic by each of three monthly runs sharing a checkpoint."""
    workspace = Workspace(spark)
    positions_table = workspace.table("positions_read")
    messages = read_table(spark, sf_dir, "topic_messages").select(
        *POSITION_COLUMNS, "msg_ts"
    )
    with Replay.by_time(workspace, messages, "msg_ts", MONTH_STARTS) as replay:
        for delivery_index in replay:
            stream = replay.stream().withColumn("run_no", F.lit(delivery_index + 1))
            append_stream(stream, positions_table, workspace.path("checkpoint")).drain()
    return (
        positions_table.read()
        .groupBy("run_no", "topic")
        .agg(F.count("*").alias("messages"))
    )


def stream_batch_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return traffic per topic partition, summed from aggregates appended by `foreachBatch`."""
    workspace = Workspace(spark)
    traffic = workspace.table("traffic")
    traffic.prepare(
        "topic string, msg_partition int, messages bigint, value_bytes bigint"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("messages", "value_bytes")]
    message_sizes = (
        create_topic_file_source(sf_dir)
        .read(spark, SUBSCRIBED_TOPICS)
        .select(
            *TOPIC_PARTITION,
            F.lit(1).alias("messages"),
            F.zeroifnull(F.octet_length("msg_value")).alias("value_bytes"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        traffic.append_once(
            batch_df.groupBy(*TOPIC_PARTITION).agg(*sum_exprs), batch_id
        )

    StreamJob(message_sizes, workspace.path("checkpoint"), write_batch).drain()
    return traffic.read().groupBy(*TOPIC_PARTITION).agg(*sum_exprs)


def stream_always_on(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's position and timestamp, as written by one long-running query."""
    workspace = Workspace(spark)
    arrivals = workspace.table("arrivals")
    messages = read_table(spark, sf_dir, "topic_messages").select(
        *POSITION_COLUMNS, "msg_ts"
    )
    with Replay.by_time(workspace, messages, "msg_ts", MONTH_STARTS) as replay:
        job = append_stream(replay.stream(), arrivals, workspace.path("checkpoint"))
        with job.running(POLL_INTERVAL) as query:
            for _ in replay:
                wait_for_available_data(query)
    return arrivals.read()


def _drain_to_table(stream: DataFrame, table_name: str) -> DataFrame:
    workspace = Workspace(stream.sparkSession)
    table = workspace.table(table_name)
    append_stream(stream, table, workspace.path("checkpoint")).drain()
    return table.read()
