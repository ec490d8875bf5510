"""Queries that run the maintenance jobs on isolated copies of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.text import hash_bucket
from loadwright.maintenance.archive import archive_old_days, read_archive
from loadwright.maintenance.compaction import compact
from loadwright.maintenance.erasure import get_departed_clients, erase_clients
from loadwright.maintenance.mart import (
    refresh_stale_months,
    repair_duplicate_keys,
    source_differences,
)
from loadwright.maintenance.replays import remove_replayed_loads
from loadwright.maintenance.typed_log import TYPED_PARTITIONS, typed_log
from loadwright.schemas import LOG_PARTITIONS, PAYLOAD_FIELDS
from loadwright.session import cached
from loadwright.sources.dataset import create_log_copy, create_mart_copy, read_table
from loadwright.workspace import Workspace

RETENTION_RUN_DATE = date(2022, 7, 1)
RETENTION_DAYS = 90
ERASURE_DATE = date(2022, 10, 31)
SMALL_APPENDS = 4


def log_remove_replayed_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log after removing loads that were duplicated by a retry."""
    workspace = Workspace(spark)
    log = create_log_copy(workspace, sf_dir)
    remove_replayed_loads(log, workspace.table("removed_loads"))
    return log.read()


def log_compact_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the log in small appends, compact it, and return daily row, payload and file counts."""
    source_df = read_table(spark, sf_dir, "service_log")
    log = Workspace(spark).table("service_log", LOG_PARTITIONS)
    payload = F.struct(*PAYLOAD_FIELDS)
    for bucket in range(SMALL_APPENDS):
        log.append(source_df.filter(hash_bucket(payload, SMALL_APPENDS) == bucket))
    file_counts_df = compact(log)
    row_counts_df = (
        log.read()
        .groupBy(*LOG_PARTITIONS)
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct(payload).alias("payload_count"),
        )
    )
    return row_counts_df.join(file_counts_df, list(LOG_PARTITIONS))


def log_archive_old_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply retention and return all archived and live log rows with their storage `tier`."""
    workspace = Workspace(spark)
    log = create_log_copy(workspace, sf_dir)
    archive_old_days(log, workspace.path("archive"), RETENTION_RUN_DATE, RETENTION_DAYS)
    live_df = log.read()
    archived_df = read_archive(spark, workspace.path("archive"), live_df.schema)
    return archived_df.withColumn("tier", F.lit("archive")).unionByName(
        live_df.withColumn("tier", F.lit("live"))
    )


def log_typed_by_start_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log with typed columns, partitioned by term start month."""
    typed_df = typed_log(read_table(spark, sf_dir, "service_log"))
    return Workspace(spark).table_of("typed_log", typed_df, TYPED_PARTITIONS).read()


def erase_deleted_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase departed clients from the log and the mart, and return the combined audit."""
    workspace = Workspace(spark)
    snapshots = read_table(spark, sf_dir, "daily_snapshots")
    with cached(get_departed_clients(snapshots, ERASURE_DATE)) as clients:
        log_audit = erase_clients(
            create_log_copy(workspace, sf_dir), clients, "service_log"
        )
        mart_audit = erase_clients(
            create_mart_copy(workspace, sf_dir), clients, "client_mart"
        )
    return log_audit.unionByName(mart_audit)


def mart_source_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clients whose mart rows differ from the current source."""
    mart = read_table(spark, sf_dir, "client_mart")
    return source_differences(mart, read_table(spark, sf_dir, "client_snapshots"))


def mart_refresh_stale_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full mart after reloading its stale months."""
    mart = create_mart_copy(Workspace(spark), sf_dir)
    refresh_stale_months(mart, read_table(spark, sf_dir, "client_snapshots"))
    return mart.read()


def mart_repair_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full mart, deduplicated to one row per client and month."""
    mart = create_mart_copy(Workspace(spark), sf_dir)
    repair_duplicate_keys(mart)
    return mart.read()
