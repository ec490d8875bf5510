"""Report queries that run on a directory of exported tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.backfill.job import Backfill
from loadwright.ingest.log import ingest_all_messages
from loadwright.ingest.queries import create_ingestion_config
from loadwright.reports import clients, estimates, log, snapshots, subscriptions, topics
from loadwright.reports.bundles import frequent_bundles
from loadwright.reports.sampling import Sample, count_rows_per_client, sample_by_client
from loadwright.reports.schema_drift import field_census
from loadwright.schemas import CLIENT_MART_SCHEMA, MART_PARTITIONS
from loadwright.sources.dataset import (
    read_table,
    create_topic_file_source,
    register_table,
)
from loadwright.workspace import Workspace


def compact_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest message for each non-deleted key, as a compacted base for reloads."""
    return topics.compacted(read_table(spark, sf_dir, "topic_messages"))


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ranges of missing offsets."""
    return topics.missing_offsets(read_table(spark, sf_dir, "topic_messages"))


def late_message_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the lateness of out-of-order messages per topic and day."""
    return topics.lateness_by_day(read_table(spark, sf_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each consumer's lag per partition, in messages and bytes."""
    commits = read_table(spark, sf_dir, "consumer_commits")
    return topics.reader_backlogs(read_table(spark, sf_dir, "topic_messages"), commits)


def committed_batch_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of each committed batch and any consumer offset rewinds."""
    commits = read_table(spark, sf_dir, "consumer_commits")
    return topics.batch_sizes(read_table(spark, sf_dir, "topic_messages"), commits)


def payload_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the fields and JSON types that producers send, and whether the log stores them."""
    return field_census(read_table(spark, sf_dir, "topic_messages"))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys that account for roughly 1% or more of their topic's keyed messages."""
    return estimates.dominant_keys(read_table(spark, sf_dir, "topic_messages"))


def log_distinct_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log's distinct payloads with their load counts and timestamps."""
    return log.distinct_payloads(read_table(spark, sf_dir, "service_log"))


def log_volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report log volume and distinct clients by month, day and service, with subtotals."""
    return log.volume_rollup(read_table(spark, sf_dir, "service_log"))


def log_load_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily load status, showing missing loads, multiple loads and volume anomalies."""
    return log.load_calendar(read_table(spark, sf_dir, "service_log"))


def log_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each payload field per load month."""
    return log.column_profile(read_table(spark, sf_dir, "service_log"))


def top_socs_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three offers by client count per service and load month."""
    return log.top_offers(read_table(spark, sf_dir, "service_log"))


def approx_rolling_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct clients per service from stored daily sketches."""
    sketches = estimates.build_daily_client_sketches(
        read_table(spark, sf_dir, "service_log")
    )
    sketch_table = Workspace(spark).table_of("client_sketches", sketches)
    return estimates.estimate_rolling_clients(sketch_table.read())


def approx_load_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail latency from term start to message load."""
    return estimates.load_delay_quantiles(read_table(spark, sf_dir, "service_log"))


def ingest_and_backfill_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ingestion and backfill, then report how much of the resulting log the mart covers."""
    workspace = Workspace(spark)
    ingestion = replace(
        create_ingestion_config(workspace, create_topic_file_source(sf_dir)),
        clock=F.col("msg_ts"),
    )
    ingest_all_messages(ingestion, rebalance=True).drain()

    mart = workspace.table("client_mart", MART_PARTITIONS)
    mart.prepare(CLIENT_MART_SCHEMA)
    if months := sorted({month for month, _ in ingestion.log.partitions()}):
        source = register_table(workspace, sf_dir, "client_snapshots")
        Backfill(spark, source, mart.name, mart.path).load_months(months)
    return log.mart_coverage(ingestion.log.read(), mart.read())


def snapshot_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the snapshot rows that a backfill would drop, merge or misplace, per period."""
    return snapshots.quality_by_period(read_table(spark, sf_dir, "client_snapshots"))


def snapshot_doubtful_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find mart records whose selected version is ambiguous or was followed by a cancellation."""
    return snapshots.doubtful_winners(read_table(spark, sf_dir, "client_snapshots"))


def client_history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the snapshots to an SCD Type 2 history with validity intervals."""
    return clients.history_intervals(read_table(spark, sf_dir, "client_snapshots"))


def client_active_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's periods of consecutive active months, with actual delete dates."""
    return clients.active_spells(read_table(spark, sf_dir, "client_snapshots"))


def monthly_client_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a change feed between consecutive mart months."""
    return clients.monthly_changes(read_table(spark, sf_dir, "client_snapshots"))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly client cohort in each mart month."""
    return clients.retention_by_cohort(read_table(spark, sf_dir, "client_snapshots"))


def linked_client_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group clients linked by shared account codes to find households and duplicate identities."""
    return clients.linked_groups(read_table(spark, sf_dir, "client_snapshots"))


def log_client_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each log row to its client's account code and cancel flag as of its load time."""
    columns = ("client_id", "soc", "start_date", "update_ts")
    service_log = read_table(spark, sf_dir, "service_log").select(*columns)
    joined = clients.with_client_state(
        service_log, read_table(spark, sf_dir, "client_snapshots")
    )
    return joined.select(*columns, "bon", "is_cancel", "snapshot_timestamp")


def sample_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic 10% client sample to two tables and count the rows per client."""
    workspace = Workspace(spark)
    sample = sample_by_client(
        read_table(spark, sf_dir, "client_snapshots"),
        read_table(spark, sf_dir, "service_log"),
    )
    stored_sample = Sample(
        workspace.table_of("sample_snapshots", sample.snapshots).read(),
        workspace.table_of("sample_log", sample.log).read(),
    )
    return count_rows_per_client(stored_sample)


def subscription_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge subscription terms into continuous periods per client and offer."""
    return subscriptions.continuous_spans(read_table(spark, sf_dir, "service_log"))


def daily_active_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clients with an active subscription term per day and service."""
    return subscriptions.subscribers_by_day(read_table(spark, sf_dir, "service_log"))


def renewal_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of expiring terms renewed within a week, per offer and month."""
    return subscriptions.renewals_by_month(read_table(spark, sf_dir, "service_log"))


def soc_switches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report client transitions between offers within a service."""
    return subscriptions.offer_switches(read_table(spark, sf_dir, "service_log"))


def frequent_soc_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offer pairs and triples that frequently co-occur for the same client."""
    return frequent_bundles(read_table(spark, sf_dir, "service_log"))
