"""Data quality checks for snapshots that a backfill would drop, deduplicate or tie-break."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.backfill.versions import MART_KEY, select_mart_columns, is_active
from loadwright.functions.aggregates import sum_where
from loadwright.functions.dates import is_month_key, month_key
from loadwright.schemas import ACTIVE, CANCELLED


def quality_by_period(snapshots: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and inconsistent rows for each raw `snapshot_month` value."""
    month = F.col("snapshot_month")
    snapshot_ts = F.col("snapshot_timestamp")
    is_valid_month = is_month_key(month).eqNullSafe(True)
    has_valid_flag = F.col("is_cancel").isin(ACTIVE, CANCELLED).eqNullSafe(True)
    outside_month_count = sum_where("count", month_key(snapshot_ts) != month)
    return (
        snapshots.groupBy(*snapshots.columns)
        .count()
        .groupBy(month)
        .agg(
            is_valid_month.alias("is_valid_month"),
            F.sum("count").alias("source_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            sum_where("count", F.col("record_id").isNull()).alias("null_ids"),
            sum_where("count", snapshot_ts.isNull()).alias("null_timestamps"),
            sum_where("count", ~has_valid_flag).alias("odd_flags"),
            F.when(is_valid_month, outside_month_count)
            .otherwise(0)
            .alias("outside_month"),
            sum_where("count", F.col("create_date") > F.to_date(snapshot_ts)).alias(
                "created_later"
            ),
        )
    )


def doubtful_winners(snapshots: DataFrame) -> DataFrame:
    """Find mart keys whose latest active version ties with a different one or was later cancelled."""
    snapshot_ts = F.col("snapshot_timestamp")
    is_cancelled = F.col("is_cancel") == CANCELLED
    distinct_versions = (
        select_mart_columns(snapshots, "is_cancel")
        .filter(F.col("mondate").isNotNull())
        .groupBy(*MART_KEY, "bon", "create_date")
        .agg(
            F.bool_or(is_active()).alias("was_active"),
            F.max(F.when(is_active(), snapshot_ts)).alias("latest_active_ts"),
            F.max(F.when(is_cancelled, snapshot_ts)).alias("cancelled_at"),
        )
    )
    last_cancellation = F.max("cancelled_at").alias("cancelled_at")
    latest_per_key = (
        distinct_versions.groupBy(*MART_KEY, "latest_active_ts")
        .agg(F.count_if("was_active").alias("tied_versions"), last_cancellation)
        .groupBy(*MART_KEY)
        .agg(
            F.max(F.struct("latest_active_ts", "tied_versions")).alias("top"),
            last_cancellation,
        )
    )
    cancelled_at = F.col("cancelled_at")
    latest_active_ts = F.col("top.latest_active_ts")
    cancelled_later = F.coalesce(
        cancelled_at > latest_active_ts, cancelled_at.isNotNull()
    )
    tied_version_count = F.col("top.tied_versions")
    return latest_per_key.filter(
        (tied_version_count > 1) | ((tied_version_count == 1) & cancelled_later)
    ).select(*MART_KEY, "top.*", cancelled_later.alias("cancelled_later"))
