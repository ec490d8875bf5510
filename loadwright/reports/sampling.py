"""Deterministic client sampling to build small test datasets for ingestion and backfill."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.skew import salted_join

_HASH_BUCKETS = 1_000_000


class Sample(NamedTuple):
    snapshots: DataFrame
    log: DataFrame


def sample_by_client(
    snapshots: DataFrame, log: DataFrame, fraction: float = 0.1, seed: int = 0
) -> Sample:
    """Return all rows for about `fraction` of the clients, selected by a hash of ID and seed.

    The same hash filters the log before the join, so only sampled rows are shuffled.
    """

    def is_sampled(client_id: Column) -> Column:
        return (
            F.pmod(F.xxhash64(client_id, F.lit(seed)), F.lit(_HASH_BUCKETS))
            < fraction * _HASH_BUCKETS
        )

    record_id_str = F.col("record_id").cast("string")
    sampled_snapshots = snapshots.filter(
        record_id_str.isNotNull() & is_sampled(record_id_str)
    )
    sampled_ids = sampled_snapshots.select(record_id_str.alias("client_id")).distinct()
    filtered_log = log.filter(is_sampled(F.col("client_id")))
    sampled_log = salted_join(filtered_log, sampled_ids, ["client_id"], "left_semi")
    return Sample(sampled_snapshots, sampled_log.select(*log.columns))


def count_rows_per_client(sample: Sample) -> DataFrame:
    """Count the snapshot rows and log rows for each client in a sample."""
    client_rows = sample.snapshots.select(
        F.col("record_id").alias("client_id"), F.lit(True).alias("is_snapshot")
    ).union(sample.log.select(F.col("client_id").cast("long"), F.lit(False)))
    return client_rows.groupBy("client_id").agg(
        F.count_if("is_snapshot").alias("snapshot_rows"),
        F.count_if(~F.col("is_snapshot")).alias("log_rows"),
    )
