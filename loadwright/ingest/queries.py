"""Queries that run ingestion jobs on exported tables. Each call writes to its own workspace."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.drills import expect_planned_stop, inject_failure_before_commit
from loadwright.functions.times import timestamp_literal
from loadwright.ingest.journal import aggregate_journal, ingest_with_journal
from loadwright.ingest.log import IngestionConfig, ingest_all_messages
from loadwright.ingest.positions import resume_from_offsets
from loadwright.ingest.quarantine import (
    ACCEPTED,
    LENIENT_RULES,
    ingest_valid_messages,
    reprocess_quarantine,
)
from loadwright.ingest.reload import ingest_new_payloads
from loadwright.operators.messages import with_payload_fields
from loadwright.operators.rows import anti_join_on_keys
from loadwright.schemas import (
    LOAD_TIMESTAMP_COLUMNS,
    LOG_PARTITIONS,
    PAYLOAD_SCHEMA,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    SUBSCRIBED_TOPICS,
)
from loadwright.sources.dataset import (
    create_log_copy,
    read_table,
    create_topic_file_source,
    read_subscribed_messages,
)
from loadwright.sources.messages import FileSource, MessageSource
from loadwright.sources.replay import Replay
from loadwright.streaming.job import wait_for_available_data
from loadwright.tables.partitions import build_partition_filter
from loadwright.workspace import Workspace

JULY_RUN = "2022-07-31 21:00:00.900"
MID_AUGUST_RUN = "2022-08-16 03:00:00"
AUGUST_RUN = "2022-09-01 03:00:00"
SEPTEMBER_RUN = "2022-10-01 03:00:00"
SEPTEMBER_RETRY = "2022-10-01 03:50:00"
IDLE_RUN = "2022-10-02 03:00:00"
RELEASE_RUN = "2022-10-02 09:00:00"
POLL_INTERVAL = timedelta(milliseconds=100)
MIN_CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 2000


def create_ingestion_config(
    workspace: Workspace, source: MessageSource
) -> IngestionConfig:
    """Create a config that ingests the subscribed topics into the workspace's log table."""
    log = workspace.table("service_log")
    return IngestionConfig(
        workspace.spark,
        source,
        SUBSCRIBED_TOPICS,
        log.name,
        log.path,
        workspace.path("checkpoint"),
    )


def ingest_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the subscribed topics into a new log in one run, using the current load time."""
    config = create_ingestion_config(Workspace(spark), create_topic_file_source(sf_dir))
    ingest_all_messages(config).drain()
    return config.log.read()


def ingest_log_scheduled_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the existing log after four scheduled incremental runs that share a checkpoint."""
    workspace = Workspace(spark)
    log = create_log_copy(workspace, sf_dir)
    messages = read_subscribed_messages(spark, sf_dir)
    with Replay.by_time(
        workspace, messages, "msg_ts", [JULY_RUN, AUGUST_RUN]
    ) as replay:
        config = create_ingestion_config(workspace, FileSource(replay.landing.uri))
        for run_index, load_time in enumerate(
            (JULY_RUN, AUGUST_RUN, SEPTEMBER_RUN, IDLE_RUN)
        ):
            replay.deliver(run_index)
            ingest_all_messages(
                replace(config, clock=timestamp_literal(load_time))
            ).drain()
    return log.read()


def ingest_log_crash_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log after recovering from an injected failure between write and offset commit."""
    workspace = Workspace(spark)
    messages = read_subscribed_messages(spark, sf_dir)
    with Replay.by_time(workspace, messages, "msg_ts", [MID_AUGUST_RUN]) as replay:
        config = create_ingestion_config(workspace, FileSource(replay.landing.uri))
        replay.deliver(0)
        ingest_all_messages(
            replace(config, clock=timestamp_literal(MID_AUGUST_RUN))
        ).drain()
        replay.deliver(1)
        with expect_planned_stop():
            job = ingest_all_messages(
                replace(config, clock=timestamp_literal(SEPTEMBER_RUN))
            )
            inject_failure_before_commit(job).drain()
        ingest_all_messages(
            replace(config, clock=timestamp_literal(SEPTEMBER_RETRY))
        ).drain()
    return config.log.read()


def ingest_log_always_on(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log written by a long-running streaming query, partitioned by message time."""
    workspace = Workspace(spark)
    with Replay.as_arrived(
        workspace, read_subscribed_messages(spark, sf_dir)
    ) as replay:
        config = create_ingestion_config(workspace, FileSource(replay.landing.uri))
        job = ingest_all_messages(
            replace(config, clock=F.col("msg_ts")), rebalance=True
        )
        with job.running(POLL_INTERVAL) as query:
            for _ in replay:
                wait_for_available_data(query)
    return config.log.read()


def ingest_widened_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log after a restart that adds `channel` to the payload schema."""
    workspace = Workspace(spark)
    runs = (
        (AUGUST_RUN, PAYLOAD_SCHEMA),
        (SEPTEMBER_RUN, f"{PAYLOAD_SCHEMA}, channel string"),
    )
    messages = read_subscribed_messages(spark, sf_dir)
    with Replay.by_time(workspace, messages, "msg_ts", [AUGUST_RUN]) as replay:
        config = create_ingestion_config(workspace, FileSource(replay.landing.uri))
        for run_index in replay:
            load_time, schema = runs[run_index]
            run_config = replace(
                config, clock=timestamp_literal(load_time), payload_schema=schema
            )
            ingest_all_messages(run_config).drain()
    return config.log.read().select(*PAYLOAD_FIELDS, "channel", *LOAD_TIMESTAMP_COLUMNS)


def ingest_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's validation verdict from the log and quarantine tables."""
    workspace = Workspace(spark)
    config = create_ingestion_config(workspace, create_topic_file_source(sf_dir))
    quarantine = workspace.table("quarantine", LOG_PARTITIONS)
    ingest_valid_messages(config, quarantine).drain()
    columns = (*POSITION_COLUMNS, "client_id", "verdict")
    accepted_df = config.log.read().withColumn("verdict", F.lit(ACCEPTED))
    return accepted_df.select(*columns).union(quarantine.read().select(*columns))


def quarantine_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's final verdict and log date after reprocessing with lenient rules."""
    workspace = Workspace(spark)
    config = create_ingestion_config(workspace, create_topic_file_source(sf_dir))
    quarantine = workspace.table("quarantine", LOG_PARTITIONS)
    ingest_valid_messages(
        replace(config, clock=timestamp_literal(SEPTEMBER_RUN)), quarantine
    ).drain()
    reprocess_quarantine(
        quarantine, config.log, LENIENT_RULES, timestamp_literal(RELEASE_RUN)
    )
    accepted_df = config.log.read().withColumn("verdict", F.lit(ACCEPTED))
    quarantined_df = with_payload_fields(
        quarantine.read().drop("client_id", "update_date"), *PAYLOAD_FIELDS
    )
    combined_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(
        *POSITION_COLUMNS, *PAYLOAD_FIELDS, "verdict", "update_date"
    )


def ingest_from_saved_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows ingested when resuming from committed offsets after checkpoint loss."""
    workspace = Workspace(spark)
    commits = workspace.table_of(
        "consumer_commits", read_table(spark, sf_dir, "consumer_commits")
    )
    config = create_ingestion_config(workspace, create_topic_file_source(sf_dir))
    resume_from_offsets(config, commits, "log_loader")
    return config.log.read().select(*POSITION_COLUMNS, *PAYLOAD_FIELDS)


def ingest_new_payloads_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows added to the existing log by rereading topics from the earliest offsets."""
    workspace = Workspace(spark)
    log = create_log_copy(workspace, sf_dir)
    config = create_ingestion_config(workspace, create_topic_file_source(sf_dir))
    ingest_new_payloads(replace(config, clock=timestamp_literal(SEPTEMBER_RUN))).drain()
    load_date_filter = build_partition_filter(
        LOG_PARTITIONS, [("2022-10-01", "2022-10-01")]
    )
    existing_df = read_table(spark, sf_dir, "service_log").filter(load_date_filter)
    return anti_join_on_keys(
        log.read().filter(load_date_filter), existing_df, PAYLOAD_FIELDS
    )


def ingest_catch_up_journal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return journal totals after one run processes the backlog in size-limited batches."""
    workspace = Workspace(spark)
    journal = workspace.table("load_journal")
    with Replay.by_time(
        workspace, read_subscribed_messages(spark, sf_dir), "msg_ts"
    ) as replay:
        replay.deliver_all()
        backlog_file_count = len(replay.landing.names(depth=2))
        files_per_batch = min(
            backlog_file_count // MIN_CATCH_UP_BATCHES or 1, MAX_FILES_PER_BATCH
        )
        source = FileSource(replay.landing.uri, max_files_per_batch=files_per_batch)
        ingest_with_journal(create_ingestion_config(workspace, source), journal).drain()
    return aggregate_journal(journal.read())
