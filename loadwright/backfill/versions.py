"""Deduplicate client snapshot versions to one mart row per client and period.

Cancelled versions are dropped before the latest is selected, so a client whose latest version is
a cancellation still appears with their last active version. Null ids are grouped as one client.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.dates import first_of_month, fill_open_end_date, parse_day
from loadwright.functions.times import MINUTE, time_bucket_index
from loadwright.operators.rows import get_latest_per_key
from loadwright.operators.running import Ordering, with_row_number
from loadwright.operators.skew import build_hot_key_condition
from loadwright.plans.periods import Period
from loadwright.schemas import ACTIVE, CANCELLED

MART_KEY = ("mondate", "client_id")
# Latest first. The remaining columns are deterministic tie-breakers for equal timestamps.
VERSION_ORDER = ("snapshot_timestamp", "bon", "create_date")
DAILY_VERSION_ORDER = ("snapshot_timestamp", "delete_date", "bon", "create_date")


def is_active() -> Column:
    return F.col("is_cancel") == ACTIVE


def filter_valid_client_states(snapshots: DataFrame) -> DataFrame:
    """Return active or cancelled rows with a non-null `record_id`, renamed to `client_id`."""
    is_valid = F.col("record_id").isNotNull() & F.col("is_cancel").isin(
        ACTIVE, CANCELLED
    )
    return snapshots.filter(is_valid).withColumnRenamed("record_id", "client_id")


def select_mart_columns(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Map monthly snapshots to the mart's columns, truncating `create_date` to the month."""
    return snapshots.select(
        F.col("record_id").alias("client_id"),
        "bon",
        "snapshot_timestamp",
        first_of_month(F.col("create_date").try_cast("date")).alias("create_date"),
        F.col("snapshot_month").alias("mondate"),
        *extra_columns,
    )


def get_active_versions(snapshots: DataFrame) -> DataFrame:
    return select_mart_columns(snapshots.filter(is_active()))


def add_null_delete_date(versions: DataFrame) -> DataFrame:
    """Add a null `delete_date` to match the mart schema, since the monthly source lacks one."""
    return versions.withColumn("delete_date", F.lit(None).cast("string"))


def monthly_mart_rows(snapshots: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the latest active version per client and month, computing all months in one pass."""
    period_snapshots = snapshots.filter(
        F.col("snapshot_month").isin([p.source_key for p in periods])
    )
    latest_versions = get_latest_per_key(
        get_active_versions(period_snapshots), MART_KEY, VERSION_ORDER
    )
    return _to_mart_rows(add_null_delete_date(latest_versions), "mondate")


def daily_mart_rows(snapshots: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the latest active version per client and day from the loosely typed daily feed."""
    source_keys = [period.source_key for period in periods]
    target_keys = [period.target_key for period in periods]
    partition_key_map = F.map_from_arrays(F.lit(source_keys), F.lit(target_keys)).cast(
        "map<string,string>"
    )
    versions = snapshots.filter(
        is_active() & F.col("snapshot_day").isin(source_keys)
    ).select(
        F.col("record_id").alias("client_id"),
        "bon",
        "snapshot_timestamp",
        first_of_month(parse_day("create_date")).alias("create_date"),
        "delete_date",
        partition_key_map[F.col("snapshot_day")].alias("load_day"),
    )
    latest_versions = get_latest_per_key(
        versions, ["load_day", "client_id"], DAILY_VERSION_ORDER
    )
    return _to_mart_rows(latest_versions, "load_day")


def rank_active_versions(snapshots: DataFrame) -> DataFrame:
    """Assign row numbers to distinct active versions per period and client, latest first."""
    versions = get_active_versions(snapshots).filter(F.col("mondate").isNotNull())
    snapshot_ts = F.col("snapshot_timestamp")
    latest_first = Ordering(
        MART_KEY,
        VERSION_ORDER,
        # Versions with a null timestamp sort by account code, so their blocks do too.
        block=F.struct(
            time_bucket_index(snapshot_ts, MINUTE),
            F.when(snapshot_ts.isNull(), F.left("bon", F.lit(5))),
        ),
        split=build_hot_key_condition(versions, MART_KEY),
        descending=True,
    )
    return with_row_number(versions.distinct(), latest_first, "row_number").select(
        *MART_KEY,
        F.col("row_number").cast("int"),
        "bon",
        "snapshot_timestamp",
        "create_date",
    )


def _to_mart_rows(latest_versions: DataFrame, partition_column: str) -> DataFrame:
    """Project to the mart schema, filling the sentinel end date last so it can't affect ranking."""
    return latest_versions.select(
        "client_id",
        "bon",
        "snapshot_timestamp",
        "create_date",
        fill_open_end_date("delete_date").alias("delete_date"),
        F.lit(1).alias("row_number"),
        partition_column,
    )
