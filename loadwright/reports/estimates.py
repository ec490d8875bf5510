"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.dates import parse_day
from loadwright.functions.times import SECOND, time_bucket_index
from loadwright.operators.messages import load_time_utc

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per day and service.
CLIENT_SKETCH_BITS = 14
# This many counters keep a key's count error below 0.1% of the topic's rows.
TRACKED_KEYS = 4096
# A topic's per-task sketches are combined into this many groups before the final merge.
SKETCH_MERGE_GROUPS = 256
# Gives a relative rank error of about 1 / 2000.
QUANTILE_ACCURACY = 2000


def build_daily_client_sketches(log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct clients per load day and service."""
    # Hash the ID because the sketch ignores empty strings.
    client_hash = F.when(F.col("client_id").isNotNull(), F.xxhash64("client_id"))
    return log.groupBy(F.to_date("update_ts").alias("load_day"), "service").agg(
        F.count("*").alias("log_rows"),
        F.hll_sketch_agg(client_hash, CLIENT_SKETCH_BITS).alias("clients"),
    )


def estimate_rolling_clients(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct client counts using only the daily sketches."""
    rolling_window = (
        Window.partitionBy("service")
        .orderBy(F.unix_date("load_day"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return sketches.select(
        "load_day",
        "service",
        "log_rows",
        F.hll_sketch_estimate("clients").alias("clients_day"),
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(rolling_window)).alias(
            f"clients_{days}d"
        ),
    )


def dominant_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find hot keys with at least `share` of their topic's keyed rows, plus some just below it."""
    threshold = 0.75 * share
    top_k = ceil(1 / threshold)
    num_counters = F.lit(max(TRACKED_KEYS, 30 * top_k))
    sketch = F.call_function("approx_top_k_accumulate", F.hex("msg_key"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("topic", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("keyed_rows"))
        .groupBy("topic")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "keys"
            ),
            F.sum("keyed_rows").alias("keyed_rows"),
        )
        .select(
            "topic", F.inline("keys").alias("key_hex", "estimated_rows"), "keyed_rows"
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("keyed_rows"))
    )


def load_delay_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from term start to load, per load month and service."""
    start_ts = parse_day("start_date").cast("timestamp_ntz")
    delay = time_bucket_index(load_time_utc(), SECOND) - time_bucket_index(
        start_ts, SECOND
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        log.select("update_month", "service", delay.alias("delay"))
        .groupBy("update_month", "service")
        .agg(
            F.count("delay").alias("log_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("delay").alias("max_delay"),
        )
        .filter(F.col("log_rows") > 0)
    )
