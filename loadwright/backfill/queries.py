"""Run the backfill jobs on a directory of exported tables. Each call uses isolated targets."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.backfill import versions
from loadwright.backfill.current import CurrentClients, forward_fill_active_clients
from loadwright.backfill.job import Backfill
from loadwright.drills import expect_planned_stop, inject_failure_at_row
from loadwright.functions.dates import fill_open_end_date
from loadwright.functions.times import timestamp_literal
from loadwright.operators.rows import get_latest_per_key
from loadwright.plans.overview import period_overview
from loadwright.plans.periods import Period, month_periods, source_months
from loadwright.schemas import MART_PARTITIONS
from loadwright.sources.dataset import create_mart_copy, read_table, register_table
from loadwright.tables.merge import BUCKET
from loadwright.tables.table import Table
from loadwright.workspace import Workspace

REQUESTED_MONTHS = (
    "2022-04-01",
    "2022-05-01",
    "2022-06-01",
    "2022-07-01",
    "2022-08-01",
)
REPORTED_MONTHS = ("2021-12-01", *(f"2022-{month:02}-01" for month in range(1, 12)))
HISTORY_START = date(2022, 1, 1)
MONTHLY_RUN_TIMES = (
    datetime(2022, 1, 10, 3),
    datetime(2022, 3, 31, 23, 59, 59),
    datetime(2022, 10, 1),
)
DAILY_FEED_START = date(2022, 10, 1)
DAILY_PATTERNS = {"source_pattern": "yyyyMMdd", "target_pattern": "yyyy-MM-dd"}


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mart rows for the requested months without writing them."""
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    return versions.monthly_mart_rows(snapshots, month_periods(REQUESTED_MONTHS))


def number_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank distinct active versions per client and period, latest first."""
    return versions.rank_active_versions(read_table(spark, sf_dir, "client_snapshots"))


def latest_per_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's latest daily snapshot with all columns, including nested ones."""
    snapshots = read_table(spark, sf_dir, "daily_snapshots")
    latest = get_latest_per_key(
        snapshots, ["record_id"], ["snapshot_timestamp", "delete_date"]
    )
    return latest.withColumn("delete_date", fill_open_end_date("delete_date"))


def partition_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source and target row counts per month, flagging requested and loaded months."""
    snapshots = read_table(spark, sf_dir, "client_snapshots")
    return period_overview(
        snapshots, read_table(spark, sf_dir, "client_mart"), REQUESTED_MONTHS
    )


def backfill_missing_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill any requested months that are missing and return the full mart."""
    workspace = Workspace(spark)
    mart = create_mart_copy(workspace, sf_dir)
    _create_monthly_backfill(workspace, sf_dir, mart).load_months(REQUESTED_MONTHS)
    return mart.read()


def backfill_new_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the requested months into a new target table and return the run report."""
    workspace = Workspace(spark)
    logging_table = workspace.table("backfill_runs")
    mart = workspace.table("client_mart", MART_PARTITIONS)
    _create_monthly_backfill(workspace, sf_dir, mart, logging_table).load_months(
        REQUESTED_MONTHS
    )
    return logging_table.read().select("mondate", "status", "rows_written")


def backfill_previous_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows appended by three scheduled runs, each loading its last closed month."""
    workspace = Workspace(spark)
    mart = create_mart_copy(workspace, sf_dir)
    backfill = _create_monthly_backfill(workspace, sf_dir, mart)
    results = [
        r
        for run_time in MONTHLY_RUN_TIMES
        for r in backfill.load_previous_month(run_time)
    ]
    return mart.read(
        [(result.period,) for result in results if result.status == "loaded"]
    )


def backfill_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log of two identical runs on a mart with a registered but empty June partition."""
    workspace = Workspace(spark)
    mart = create_mart_copy(workspace, sf_dir)
    mart.register([("2022-06-01",)])
    logging_table = workspace.table("backfill_runs")
    backfill = _create_monthly_backfill(workspace, sf_dir, mart, logging_table)
    backfill.load_months(REPORTED_MONTHS)
    backfill.load_months(REPORTED_MONTHS)
    return logging_table.read()


def backfill_history_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject a failure in the second month of a full load, rerun the load and return the mart."""
    workspace = Workspace(spark)
    mart = workspace.table("client_mart", MART_PARTITIONS)
    backfill = _create_monthly_backfill(workspace, sf_dir, mart)
    active_snapshots = spark.table(backfill.source_table).filter(versions.is_active())

    if months := source_months(active_snapshots, HISTORY_START):
        failure_month = months[:2][-1]
        failure_month_snapshots = active_snapshots.filter(
            F.col("snapshot_month") == failure_month
        )
        max_client_id = failure_month_snapshots.agg(F.max("record_id")).first()[0]
        is_failure_row = (F.col("mondate") == failure_month) & F.col(
            "client_id"
        ).eqNullSafe(max_client_id)

        def build_rows_with_failure(
            source: DataFrame, periods: Sequence[Period]
        ) -> DataFrame:
            return inject_failure_at_row(
                versions.monthly_mart_rows(source, periods), is_failure_row
            )

        with expect_planned_stop():
            per_month_backfill = replace(backfill, periods_per_commit=1)
            per_month_backfill.load(
                month_periods(months), "mondate", build_rows_with_failure
            )

    backfill.load_history(HISTORY_START)
    return mart.read()


def backfill_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily mart after one run at the end of October and another five days later."""
    workspace = Workspace(spark)
    target = workspace.table("daily_mart", ["load_day"])
    daily_table = register_table(workspace, sf_dir, "daily_snapshots")
    snapshot_ts = F.col("snapshot_timestamp")
    october_view = workspace.table_name("daily_snapshots_in_october")
    spark.table(daily_table).filter(
        snapshot_ts.isNull() | (snapshot_ts < timestamp_literal("2022-11-01"))
    ).createTempView(october_view)
    for source_table, last_day in (
        (october_view, date(2022, 10, 31)),
        (daily_table, date(2022, 11, 5)),
    ):
        backfill = Backfill(spark, source_table, target.name, target.path)
        backfill.load_days(DAILY_FEED_START, last_day, **DAILY_PATTERNS)
    return target.read()


def mart_carry_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a mart without gaps by forward-filling each client's state until cancellation."""
    rows = forward_fill_active_clients(
        read_table(spark, sf_dir, "client_snapshots"), REQUESTED_MONTHS
    )
    mart = Workspace(spark).table_of("month_end_mart", rows, MART_PARTITIONS)
    return mart.read().select(*rows.columns)


def client_current_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the monthly feed and three batches of the daily feed and return the current clients."""
    workspace = Workspace(spark)
    clients = CurrentClients(
        workspace.table("current_clients", [BUCKET]),
        workspace.table("client_changes", [BUCKET]),
    )
    clients.merge(read_table(spark, sf_dir, "client_snapshots"), "monthly")
    clients.fold()
    daily_snapshots = read_table(spark, sf_dir, "daily_snapshots")
    day = F.col("snapshot_day")
    batch_id_col = F.when(day < "20221013", 0).when(day < "20221025", 1).otherwise(2)
    for batch_id in range(3):
        clients.merge(daily_snapshots.filter(batch_id_col == batch_id), "daily")
    return clients.read()


def _create_monthly_backfill(
    workspace: Workspace, sf_dir: str, mart: Table, logging_table: Table | None = None
) -> Backfill:
    source_table = register_table(workspace, sf_dir, "client_snapshots")
    return Backfill(workspace.spark, source_table, mart.name, mart.path, logging_table)
