"""Match orders to their billing confirmations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.as_of import join_as_of
from loadwright.operators.messages import with_payload_fields
from loadwright.operators.rows import Sieve, digest_of
from loadwright.session import cached
from loadwright.streaming.job import StreamJob
from loadwright.tables.merge import replace_rows
from loadwright.tables.partitions import Partition, get_partitions
from loadwright.tables.staging import BatchId
from loadwright.tables.table import Table
from loadwright.workspace import Steps

CONFIRMATION_TIMEOUT = timedelta(hours=1)
PARTITIONS = ("msg_day",)
TERM_KEYS = ("client_id", "soc", "start_date")
ORDER_COLUMNS = ("msg_partition", "msg_offset", *TERM_KEYS, "order_ts", "msg_day")
CONFIRMATION_COLUMNS = (*TERM_KEYS, "confirmed_ts", "msg_day")

_TERM_SCHEMA = "client_id string, soc string, start_date string"
CONFIRMATION_SCHEMA = f"{_TERM_SCHEMA}, confirmed_ts timestamp_ntz, msg_day date"
ORDER_SCHEMA = (
    f"msg_partition int, msg_offset bigint, {_TERM_SCHEMA}, order_ts timestamp_ntz, "
    "confirmed_ts timestamp_ntz, msg_day date"
)


def match_confirmations(
    order_messages: DataFrame,
    billing_messages: DataFrame,
    orders: Table,
    confirmations: Table,
    checkpoint: str,
    limit: timedelta = CONFIRMATION_TIMEOUT,
) -> StreamJob:
    """Store each order with the timestamp of its first confirmation within `limit`, or null.

    Either side may arrive first or arbitrarily late. Both tables are partitioned by `msg_day`. Each
    batch scans them once, for the join keys of messages that could match in an existing partition.
    New orders are appended; a partition is rewritten only if a stored `confirmed_ts` changes.
    """
    stream = with_payload_fields(
        _union_orders_and_confirmations(order_messages, billing_messages), *TERM_KEYS
    ).select("is_order", "msg_partition", "msg_offset", *TERM_KEYS, "msg_ts")
    msg_ts = F.col("msg_ts")
    is_order = F.col("is_order")
    min_order_ts = F.when(is_order, msg_ts).otherwise(msg_ts - F.lit(limit))

    def extract_confirmations(df: DataFrame) -> DataFrame:
        return (
            df.filter(~is_order)
            .withColumn("confirmed_ts", msg_ts)
            .select(*CONFIRMATION_COLUMNS)
        )

    def read_match_candidates(df: DataFrame) -> DataFrame:
        days = _get_day_partitions(df, min_order_ts, msg_ts)
        key_digest = digest_of(*TERM_KEYS)
        stored_rows = _union_orders_and_confirmations(
            orders.read(days), confirmations.read(_get_confirmation_days(days, limit))
        )
        return Sieve(df, key_digest).narrow(stored_rows, key_digest)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if orders.is_done_with(batch_id):
            return
        batch_df = batch_df.dropna(subset=TERM_KEYS).withColumn(
            "msg_day", F.to_date(msg_ts)
        )
        with cached(batch_df), Steps(orders.spark) as steps:
            stored_days = orders.partitions() | confirmations.partitions()
            overlaps = _overlaps_any_day(
                stored_days, min_order_ts, min_order_ts + F.lit(limit)
            )
            overlapping = steps.temporary(batch_df.filter(overlaps))
            candidates = steps.temporary(read_match_candidates(overlapping))
            stored_orders = candidates.filter(is_order).drop("is_order")
            stored_confirmations = candidates.filter(~is_order).select(
                *CONFIRMATION_COLUMNS
            )
            confirmations.append_once(
                extract_confirmations(batch_df).distinct(), batch_id
            )

            incoming_orders = batch_df.filter(is_order).withColumn("order_ts", msg_ts)
            new_orders = _match_new_orders(
                incoming_orders,
                stored_orders,
                stored_confirmations.union(extract_confirmations(batch_df)),
                limit,
            )
            updated_orders = _match_confirmations(
                stored_orders.select(*ORDER_COLUMNS),
                stored_confirmations.union(extract_confirmations(overlapping)),
                limit,
            )
            replace_rows(
                orders,
                stored_orders,
                updated_orders,
                ["msg_partition", "msg_offset"],
                batch_id,
                new=new_orders,
            )

    orders.prepare(ORDER_SCHEMA)
    confirmations.prepare(CONFIRMATION_SCHEMA)
    return StreamJob(stream, checkpoint, write_batch)


def _union_orders_and_confirmations(
    orders: DataFrame, confirmations: DataFrame
) -> DataFrame:
    return orders.withColumn("is_order", F.lit(True)).unionByName(
        confirmations.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )


def _match_confirmations(
    orders: DataFrame, confirmations: DataFrame, limit: timedelta
) -> DataFrame:
    order_ts = F.col("order_ts")
    confirmed_ts = F.col("confirmed_ts")
    matched = join_as_of(
        orders, confirmations, TERM_KEYS, order_ts, ["confirmed_ts"], forward=True
    )
    valid_confirmed_ts = F.when(confirmed_ts <= order_ts + F.lit(limit), confirmed_ts)
    return matched.withColumn("confirmed_ts", valid_confirmed_ts)


def _match_new_orders(
    incoming_orders: DataFrame,
    stored_orders: DataFrame,
    confirmations: DataFrame,
    limit: timedelta,
) -> DataFrame:
    """Return the distinct incoming orders not yet stored, with their confirmation timestamps.

    Matching already co-locates an order's redeliveries and stored row, so no anti join is needed.
    """
    orders = incoming_orders.select(*ORDER_COLUMNS, F.lit(True).alias("is_new")).union(
        stored_orders.select(*ORDER_COLUMNS, F.lit(False))
    )
    grouped = _match_confirmations(orders, confirmations, limit).groupBy(
        *ORDER_COLUMNS, "confirmed_ts"
    )
    return (
        grouped.agg(F.every("is_new").alias("is_new")).filter("is_new").drop("is_new")
    )


def _overlaps_any_day(days: set[Partition], start: Column, end: Column) -> Column:
    dates = [date.fromisoformat(day) for (day,) in days if day]
    date_range = F.sequence(F.to_date(start), F.to_date(end))
    return F.exists(date_range, lambda day: day.isin(dates)) if dates else F.lit(False)


def _get_day_partitions(df: DataFrame, start: Column, end: Column) -> set[Partition]:
    day = F.explode(F.sequence(F.to_date(start), F.to_date(end)))
    return get_partitions(df.select(day.alias("msg_day")), PARTITIONS)


def _get_confirmation_days(days: set[Partition], limit: timedelta) -> set[Partition]:
    """Return the day partitions that may hold confirmations for orders placed on `days`."""
    offsets = [timedelta(days=offset) for offset in range(limit.days + 2)]
    return {
        (str(date.fromisoformat(day) + offset),)
        for (day,) in days
        for offset in offsets
    }
