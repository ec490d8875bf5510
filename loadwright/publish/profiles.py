"""Denormalized client profiles, so analysts do not need to join the log with the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_profiles(log: DataFrame, mart: DataFrame) -> DataFrame:
    """Build one row per client with log totals, the latest term per offer, and mart months.

    IDs are compared as exact strings. Both inputs are aggregated to one row per element of `offers`
    or `months` before the arrays are collected, so memory per client scales with the profile size
    rather than the full history.
    """
    latest_term = F.max(
        F.struct("update_ts", "start_date", "expiration_date", "service")
    )
    offer = F.struct("soc", "last.service", "last.start_date", "last.expiration_date")
    offers = (
        log.groupBy("client_id", "soc")
        .agg(F.count("*").alias("log_rows"), latest_term.alias("last"))
        .withColumn("offer", F.when(F.col("soc").isNotNull(), offer))
        .select("client_id", "log_rows", "last.update_ts", "offer")
    )
    months = (
        mart.groupBy(F.col("client_id").cast("string").alias("client_id"), "mondate")
        .agg(F.max(F.struct("snapshot_timestamp", "bon")).alias("last"))
        .select("client_id", F.struct("mondate", "last.bon").alias("month"))
    )
    return (
        offers.unionByName(months, allowMissingColumns=True)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.zeroifnull(F.sum("log_rows")).alias("log_rows"),
            F.max("update_ts").alias("last_update_ts"),
            _collect_sorted("offer").alias("offers"),
            _collect_sorted("month").alias("months"),
        )
    )


def _collect_sorted(column: str) -> Column:
    return F.sort_array(F.collect_list(column))
