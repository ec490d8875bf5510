"""Detect and repair mart inconsistencies caused by skipping already loaded months."""

from logging import getLogger

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.backfill.versions import MART_KEY, VERSION_ORDER, monthly_mart_rows
from loadwright.operators.rows import get_latest_per_key, diff_row_counts
from loadwright.plans.periods import Period
from loadwright.schemas import MART_PARTITIONS
from loadwright.tables.partitions import build_partition_filter, get_partitions
from loadwright.tables.table import Table

logger = getLogger(__name__)


def source_differences(mart: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find `missing`, `extra`, `doubled` or `changed` clients in months common to both tables.

    Both sides are unioned and compared in one aggregation, so null IDs match like any other key.
    """
    version = F.struct(*VERSION_ORDER)
    months = _get_common_months(mart, snapshots)
    expected_df = monthly_mart_rows(snapshots, months).select(
        *MART_KEY, version.alias("expected")
    )
    stored_df = _filter_by_months(mart, months).select(
        *MART_KEY, version.alias("stored")
    )
    comparison_df = (
        expected_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*MART_KEY)
        .agg(
            F.max("expected").alias("expected"),
            F.max("stored").alias("stored"),
            F.count("stored").alias("mart_rows"),
        )
    )
    finding = (
        F.when(F.col("mart_rows") == 0, "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.col("mart_rows") > 1, "doubled")
        .when(F.col("stored") != F.col("expected"), "changed")
    )
    return comparison_df.filter(finding.isNotNull()).select(
        *MART_KEY,
        finding.alias("finding"),
        "mart_rows",
        F.col("expected.bon").alias("expected_bon"),
        F.col("expected.snapshot_timestamp").alias("expected_ts"),
    )


def refresh_stale_months(mart: Table, snapshots: DataFrame) -> dict[str, str]:
    """Reload months that differ from the source and report each month as `replaced` or `kept`.

    Months no longer in the source are retained, and no new months are added.
    """
    mart.recover()
    loaded_partitions = mart.partitions()
    months = _get_common_months(mart.read(), snapshots)
    diff_df = diff_row_counts(
        monthly_mart_rows(snapshots, months), _filter_by_months(mart.read(), months)
    )
    if stale_partitions := get_partitions(diff_df, MART_PARTITIONS):
        refreshed_df = monthly_mart_rows(
            snapshots, [m for m in months if (m.target_key,) in stale_partitions]
        )
        mart.replace(stale_partitions, refreshed_df)

    report = {
        key[0]: "replaced" if key in stale_partitions else "kept"
        for key in sorted(loaded_partitions, key=str)
    }
    for month, status in report.items():
        logger.info("%s, %s: %s", mart.name, month, status)
    return report


def repair_duplicate_keys(mart: Table) -> list[str]:
    """Deduplicate to the latest row per client and month, and return the repaired months."""
    mart.recover()
    duplicates_df = mart.read().groupBy(*MART_KEY).count().filter(F.col("count") > 1)
    if months := get_partitions(duplicates_df, MART_PARTITIONS):
        order_by = [*VERSION_ORDER, "delete_date", "row_number"]
        mart.replace(months, get_latest_per_key(mart.read(months), MART_KEY, order_by))
    repaired_months = sorted((month for (month,) in months), key=str)
    logger.info("%s: repaired %s", mart.name, repaired_months)
    return repaired_months


def _get_common_months(mart: DataFrame, snapshots: DataFrame) -> list[Period]:
    loaded_partitions = get_partitions(mart, MART_PARTITIONS) - {(None,)}
    common_df = snapshots.filter(
        build_partition_filter(["snapshot_month"], loaded_partitions)
    )
    return [
        Period(month, month)
        for (month,) in get_partitions(common_df, ["snapshot_month"])
    ]


def _filter_by_months(mart: DataFrame, months: list[Period]) -> DataFrame:
    return mart.filter(F.col("mondate").isin([month.target_key for month in months]))
