"""Health reports for Kafka topics and their consumer groups.

A topic has a few large partitions, so window computations over a topic partition are split into
blocks of offsets.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import DAY, HOUR, MINUTE
from loadwright.ingest.positions import get_committed_offsets
from loadwright.operators.bounded import broadcast_if_small
from loadwright.operators.offsets import (
    pack_offsets,
    deduplicate_offsets,
    unpack_offsets,
)
from loadwright.operators.rows import get_latest_per_key
from loadwright.operators.running import (
    Ordering,
    running_max_exclusive,
    running_sum,
    with_previous_row,
)
from loadwright.schemas import POSITION_COLUMNS, TOPIC_PARTITION

# A block spans 2^12 offsets, packs of offsets, or batches.
BLOCK_BITS = 12
CONSUMER_PARTITION = ("consumer_group", *TOPIC_PARTITION)


def compacted(messages: DataFrame) -> DataFrame:
    """Return the latest message per key in each topic partition, unless it is a tombstone."""
    keyed_messages = messages.filter(F.col("msg_key").isNotNull())
    latest_messages = get_latest_per_key(
        keyed_messages, [*TOPIC_PARTITION, "msg_key"], ["msg_offset"]
    )
    return latest_messages.filter(F.col("msg_value").isNotNull()).select(
        *POSITION_COLUMNS, "msg_key", "msg_value", "msg_ts"
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return each offset gap with the timestamps of the messages before and after it."""
    unique_messages = unpack_offsets(pack_offsets(messages, "msg_ts"), "msg_ts")
    # A message can only border a gap if an adjacent offset is missing from its pack.
    prev_missing, next_missing = (
        F.get("packed", F.col("place") + step).isNull() for step in (-1, 1)
    )
    gap_candidates = unique_messages.filter(prev_missing | next_missing).withColumn(
        "may_end_gap", prev_missing
    )
    candidates_with_prev = with_previous_row(
        gap_candidates, _partition_ordering("msg_offset"), "before", ["msg_ts"]
    )
    offset = F.col("msg_offset")
    prev_offset = F.col("before.msg_offset")
    return candidates_with_prev.filter(
        F.col("may_end_gap") & (offset - prev_offset > 1)
    ).select(
        *TOPIC_PARTITION,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("before.msg_ts").alias("before_ts"),
        F.col("msg_ts").alias("after_ts"),
    )


def lateness_by_day(messages: DataFrame) -> DataFrame:
    """Summarize lateness per topic and day, relative to each partition's running max timestamp."""
    packs = pack_offsets(messages, "msg_ts")
    packs = running_max_exclusive(
        packs, _partition_ordering("pack"), before_pack=F.array_max("packed")
    )
    running_max_ts = F.greatest(
        "before_pack", F.array_max(F.slice("packed", 1, F.col("place") + 1))
    )
    with_lateness = unpack_offsets(packs, "msg_ts").withColumn(
        "lateness", running_max_ts - F.col("msg_ts")
    )
    lateness = F.col("lateness")
    return with_lateness.groupBy("topic", F.to_date("msg_ts").alias("msg_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(lateness > F.lit(timedelta(0))).alias("late_messages"),
        F.count_if(lateness > F.lit(MINUTE)).alias("over_minute"),
        F.count_if(lateness > F.lit(HOUR)).alias("over_hour"),
        F.count_if(lateness > F.lit(DAY)).alias("over_day"),
        (F.max(lateness).cast("decimal(20,6)") * 1000)
        .cast("long")
        .alias("max_late_ms"),
    )


def reader_backlogs(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes."""
    group_topics = broadcast_if_small(
        commits.select("consumer_group", "topic").distinct()
    )
    committed_offsets = broadcast_if_small(get_committed_offsets(commits))
    is_pending = F.col("msg_offset") >= F.coalesce("next_offset", "msg_offset")
    message_columns = ("msg_offset", "msg_ts", "body_bytes")
    return (
        messages.select(*POSITION_COLUMNS, "msg_ts", _body_bytes())
        .join(group_topics, "topic")
        .join(committed_offsets, list(CONSUMER_PARTITION), "left")
        # Null out consumed messages so they deduplicate to one row per group and partition.
        .withColumns(
            {name: F.when(is_pending, F.col(name)) for name in message_columns}
        )
        .distinct()
        .groupBy(*CONSUMER_PARTITION, "next_offset")
        .agg(
            F.count("msg_offset").alias("pending_messages"),
            F.zeroifnull(F.sum("body_bytes")).alias("pending_bytes"),
            F.min("msg_ts").alias("oldest_pending_ts"),
        )
    )


def batch_sizes(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the messages and bytes between consecutive committed offsets.

    Batch boundaries are unioned with the messages to get the running totals at each boundary.
    Batch size is the end total minus the start total, so overlapping ranges add no extra work.
    """
    batch_ordering = Ordering(
        CONSUMER_PARTITION, ["batch_id"], F.shiftright("batch_id", BLOCK_BITS)
    )
    batches = with_previous_row(
        commits, batch_ordering, "before", ["next_offset"]
    ).select(
        "consumer_group",
        "batch_id",
        *TOPIC_PARTITION,
        F.col("before.next_offset").alias("from_offset"),
        "next_offset",
    )
    offsets_by_sign = F.create_map(F.lit(-1), "from_offset", F.lit(1), "next_offset")
    boundaries = batches.select(
        "*", F.explode(offsets_by_sign).alias("sign", "msg_offset")
    )
    unique_messages = deduplicate_offsets(
        messages.select(*POSITION_COLUMNS, _body_bytes()), "body_bytes"
    )
    # A boundary has null body_bytes and nulls sort first, so it precedes the message at its offset.
    running_totals = running_sum(
        unique_messages.unionByName(
            boundaries.dropna(subset="msg_offset"), allowMissingColumns=True
        ),
        _partition_ordering("msg_offset", "body_bytes"),
        messages=F.col("body_bytes").isNotNull().cast("int"),
        value_bytes=F.zeroifnull("body_bytes"),
    )

    def compute_batch_total(metric: str) -> Column:
        return F.greatest(F.sum(F.col("sign") * F.col(metric)), F.lit(0)).alias(metric)

    return (
        running_totals.filter(F.col("sign").isNotNull())
        .groupBy(*batches.columns)
        .agg(compute_batch_total("messages"), compute_batch_total("value_bytes"))
        .withColumn(
            "is_rewind", (F.col("next_offset") < F.col("from_offset")).eqNullSafe(True)
        )
    )


def _partition_ordering(order_column: str, *tie_breakers: str) -> Ordering:
    return Ordering(
        TOPIC_PARTITION,
        [order_column, *tie_breakers],
        F.shiftright(order_column, BLOCK_BITS),
    )


def _body_bytes() -> Column:
    return F.zeroifnull(F.octet_length("msg_value")).alias("body_bytes")
