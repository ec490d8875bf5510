"""Queries that read and append through the catalog, using a folder of exported tables as input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.schemas import LOG_PARTITIONS, MART_PARTITIONS
from loadwright.sources.dataset import read_table, register_table
from loadwright.tables.table import Table
from loadwright.workspace import Workspace


def snapshots_by_table_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the snapshots in place as an external table and read it by name."""
    return spark.table(register_table(Workspace(spark), sf_dir, "client_snapshots"))


def append_month_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the log to month/day partitions in two batches, the second into an existing month."""
    table = Workspace(spark).table("service_log", LOG_PARTITIONS)
    df = read_table(spark, sf_dir, "service_log")
    return _append_in_two_batches(table, df, F.col("update_date") < "2022-05-15")


def append_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the client mart in two batches: the months before 2022, then the rest."""
    table = Workspace(spark).table("client_mart", MART_PARTITIONS)
    df = read_table(spark, sf_dir, "client_mart")
    return _append_in_two_batches(table, df, F.col("mondate") < "2022-01-01")


def append_legacy_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the daily snapshots in two batches, in the legacy Parquet format for older readers."""
    table = Workspace(spark).table(
        "published_snapshots", ["snapshot_day"], legacy_parquet=True
    )
    df = read_table(spark, sf_dir, "daily_snapshots")
    published_df = _append_in_two_batches(table, df, F.col("snapshot_day") < "20221101")
    return published_df.select(
        "record_id", "snapshot_timestamp", "balance", "socs", "home", "snapshot_day"
    )


def _append_in_two_batches(
    table: Table, df: DataFrame, in_first_batch: Column
) -> DataFrame:
    in_first_batch = in_first_batch.eqNullSafe(True)
    table.append(df.filter(in_first_batch))
    table.append(df.filter(~in_first_batch))
    return table.read()
