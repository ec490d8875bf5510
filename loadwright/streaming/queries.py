"""Run the streaming jobs on a replay of exported tables. Each call uses its own target tables."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.backfill.versions import MART_KEY, VERSION_ORDER, get_active_versions
from loadwright.functions.dates import is_month_key
from loadwright.operators.rows import get_latest_per_key
from loadwright.schemas import (
    BILLING_TOPIC,
    MART_PARTITIONS,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
)
from loadwright.session import to_struct_type
from loadwright.sources.dataset import read_table, read_subscribed_messages
from loadwright.sources.messages import FileSource
from loadwright.sources.replay import Replay
from loadwright.streaming import aggregates, confirmations, dedup, enrich, sessions
from loadwright.streaming.job import StreamJob
from loadwright.streaming.subscriptions import current_terms, upsert_subscriptions
from loadwright.tables.merge import BUCKET
from loadwright.workspace import Workspace


def stream_dedup_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return messages deduplicated across batches and runs."""
    workspace = Workspace(spark)
    table = workspace.table("unique_messages", dedup.PARTITIONS)
    with _create_topic_replay(workspace, sf_dir) as replay:
        _run_job_per_delivery(
            replay,
            dedup.deduplicate(replay.stream(), table, workspace.path("checkpoint")),
        )
    return table.read().select(*dedup.DEDUP_KEYS, "msg_partition", "msg_offset")


def stream_hourly_service_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return message counts per event-time hour and service, including late messages."""
    workspace = Workspace(spark)
    counts = workspace.table("hourly_counts", aggregates.HOURLY_PARTITIONS)
    with _create_topic_replay(workspace, sf_dir) as replay:
        checkpoint = workspace.path("checkpoint")
        _run_job_per_delivery(
            replay,
            aggregates.count_by_hour_and_service(replay.stream(), counts, checkpoint),
        )
    return counts.read().drop(*counts.partition_by)


def stream_key_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the session windows for each message key."""
    workspace = Workspace(spark)
    table = workspace.table("key_sessions", sessions.SESSION_PARTITIONS)
    with _create_topic_replay(workspace, sf_dir) as replay:
        _run_job_per_delivery(
            replay,
            sessions.track_sessions(
                replay.stream(), table, workspace.path("checkpoint")
            ),
        )
    return table.read().drop(*table.partition_by)


def stream_partition_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods in which a topic partition had no messages for more than an hour."""
    workspace = Workspace(spark)
    activity = workspace.table("partition_activity", sessions.SILENCE_PARTITIONS)
    alerts = workspace.table("silence_alerts", sessions.SILENCE_PARTITIONS)
    messages = read_subscribed_messages(spark, sf_dir).select(
        *POSITION_COLUMNS, "msg_ts"
    )
    with Replay.as_arrived(workspace, messages) as replay:
        checkpoint = workspace.path("checkpoint")
        _run_job_per_delivery(
            replay,
            sessions.detect_partition_silences(
                replay.stream(), activity, alerts, checkpoint
            ),
        )
    return alerts.read().select("topic", "msg_partition", "silent_from", "resumed_at")


def stream_subscription_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current term per client and offer after applying all updates and tombstones."""
    workspace = Workspace(spark)
    terms = current_terms(
        workspace.table("current_terms", [BUCKET]),
        workspace.table("term_changes", [BUCKET]),
    )
    with _create_topic_replay(workspace, sf_dir) as replay:
        _run_job_per_delivery(
            replay,
            upsert_subscriptions(replay.stream(), terms, workspace.path("checkpoint")),
        )
    return terms.read().select(
        "client_id", "soc", "service", "start_date", "expiration_date", "msg_ts"
    )


def stream_enrich_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message enriched with its client's latest active snapshot for that month."""
    workspace = Workspace(spark)
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    versions = get_active_versions(snapshots).filter(is_month_key("mondate"))
    latest_versions = get_latest_per_key(versions, MART_KEY, VERSION_ORDER)
    mart = workspace.table_of("client_lookup", latest_versions, MART_PARTITIONS).read()
    table = workspace.table("enriched_messages", MART_PARTITIONS)
    with _create_topic_replay(workspace, sf_dir) as replay:
        checkpoint = workspace.path("checkpoint")
        _run_job_per_delivery(
            replay, enrich.enrich_with_clients(replay.stream(), mart, table, checkpoint)
        )
    return table.read().select(*to_struct_type(enrich.ENRICHED_SCHEMA).names)


def stream_match_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order with its billing confirmation time, or null if none is within an hour."""
    workspace = Workspace(spark)
    orders = workspace.table("orders", confirmations.PARTITIONS)
    with _create_topic_replay(workspace, sf_dir) as replay:
        source = FileSource(replay.landing.uri)
        job = confirmations.match_confirmations(
            source.read(spark, [ORDERS_TOPIC]),
            source.read(spark, [BILLING_TOPIC]),
            orders,
            workspace.table("confirmations", confirmations.PARTITIONS),
            workspace.path("checkpoint"),
        )
        _run_job_per_delivery(replay, job)
    return orders.read().drop("start_date", *orders.partition_by)


def stream_monthly_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly mart built from a snapshot stream with late-arriving corrections."""
    workspace = Workspace(spark)
    mart = workspace.table("live_mart", MART_PARTITIONS)
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    with Replay.by_time(workspace, snapshots, "snapshot_timestamp") as replay:
        checkpoint = workspace.path("checkpoint")
        _run_job_per_delivery(
            replay, aggregates.maintain_monthly_mart(replay.stream(), mart, checkpoint)
        )
    return mart.read().select(
        *MART_KEY, "bon", "snapshot_timestamp", "create_date", "active_rows"
    )


def _create_topic_replay(workspace: Workspace, sf_dir: str) -> Replay:
    return Replay.as_arrived(
        workspace, read_subscribed_messages(workspace.spark, sf_dir)
    )


def _run_job_per_delivery(replay: Replay, job: StreamJob) -> None:
    """Run the job once per delivery, so that it stops and resumes from its checkpoint."""
    for _ in replay:
        job.drain()
