"""A dry run of the monthly backfill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.schemas import ACTIVE
from loadwright.session import create_local_dataframe


def period_overview(
    snapshots: DataFrame, mart: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Count rows for every period in the source, target or request, including malformed periods.

    A period is considered loaded if the target has at least one row for it.
    """
    period_rows = (
        snapshots.select(
            F.col("snapshot_month").alias("mondate"),
            F.lit(True).alias("in_source"),
            (F.col("is_cancel") == ACTIVE).alias("is_active"),
        )
        .unionByName(mart.select("mondate", F.lit(True).alias("in_target")), True)
        .unionByName(
            create_local_dataframe(mart.sparkSession, zip(months), "mondate string"),
            True,
        )
    )
    return period_rows.groupBy("mondate").agg(
        F.count_if("in_source").alias("source_rows"),
        F.count_if("is_active").alias("active_rows"),
        F.count_if("in_target").alias("target_rows"),
        F.col("mondate").isin(*months).eqNullSafe(True).alias("is_requested"),
        (F.count_if("in_target") > 0).alias("is_loaded"),
    )
