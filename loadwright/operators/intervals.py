"""Merge overlapping or nearby intervals into continuous spans (gaps and islands).

Intervals that start within one gap of each other always belong to the same span, so they are
pre-aggregated. The window's input is then bounded by the number of time buckets rather than by
the number of rows per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.times import time_bucket_index


def merge_day_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge inclusive date ranges that overlap or are adjacent."""
    return _merge_ranges(
        df, keys, start, end, sum_columns, slot=F.col(start), gap=F.lit(1)
    )


def merge_time_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge time ranges that are at most `gap` apart. `gap` must be at least one second."""
    return _merge_ranges(
        df,
        keys,
        start,
        end,
        sum_columns,
        slot=time_bucket_index(start, gap),
        gap=F.lit(gap),
    )


def _merge_ranges(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sum_columns: Sequence[str],
    slot: Column,
    gap: Column,
) -> DataFrame:
    def aggregate_ranges(ranges: DataFrame, group: Column) -> DataFrame:
        return (
            ranges.withColumn("_group", group)
            .groupBy(*keys, "_group")
            .agg(
                F.min(start).alias(start),
                F.max(end).alias(end),
                *(F.sum(name).alias(name) for name in sum_columns),
            )
            .drop("_group")
        )

    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = aggregate_ranges(df, slot).withColumn(
        "_opens_span", F.col(start) > previous_max_end + gap
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return aggregate_ranges(flagged, F.count_if("_opens_span").over(cumulative_window))
