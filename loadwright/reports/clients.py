"""Client histories derived from the snapshots.

Monthly windows run after deduplicating to one row per client and month, so their size is bounded
by the number of months. Windows over a client's versions are unbounded and are split into blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.backfill.versions import (
    MART_KEY,
    get_active_versions,
    filter_valid_client_states,
)
from loadwright.functions.dates import is_month_key, month_key, month_index
from loadwright.functions.times import HOUR, timestamp_literal, time_bucket_index
from loadwright.operators.as_of import join_as_of
from loadwright.operators.components import connected_components
from loadwright.operators.messages import load_time_utc
from loadwright.operators.rows import get_latest_per_key
from loadwright.operators.running import Ordering, with_previous_row
from loadwright.operators.skew import build_hot_key_condition, salted_join
from loadwright.schemas import OPEN_ENDED_DATE
from loadwright.workspace import Steps

STATE_COLUMNS = ("is_cancel", "bon")


def history_intervals(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each client's account code and cancel flag."""
    states = filter_valid_client_states(snapshots).select(
        "client_id", F.col("snapshot_timestamp").alias("valid_from"), *STATE_COLUMNS
    )
    states = states.filter(F.col("valid_from").isNotNull())
    time_ordering = Ordering(
        ["client_id"],
        ["valid_from"],
        block=time_bucket_index("valid_from", HOUR),
        split=build_hot_key_condition(states, ["client_id"]),
    )
    versions = get_latest_per_key(states, ["client_id", "valid_from"], STATE_COLUMNS)
    is_unchanged = F.struct(*STATE_COLUMNS) == F.struct(
        *(F.col(f"before.{name}") for name in STATE_COLUMNS)
    )
    changes = (
        with_previous_row(versions, time_ordering, "before", STATE_COLUMNS)
        .filter(~is_unchanged)
        .drop("before")
    )
    return with_previous_row(changes, time_ordering.reversed(), "after").select(
        "client_id",
        "valid_from",
        F.coalesce("after.valid_from", timestamp_literal(OPEN_ENDED_DATE)).alias(
            "valid_to"
        ),
        "bon",
        "is_cancel",
        F.col("after").isNull().alias("is_current"),
    )


def with_client_state(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each log row to its client's latest snapshot as of the row's load time."""
    states = filter_valid_client_states(snapshots).withColumn(
        "client_id", F.col("client_id").cast("string")
    )
    return join_as_of(
        log,
        states,
        ["client_id"],
        load_time_utc(),
        ["snapshot_timestamp", *STATE_COLUMNS],
    )


def active_spells(snapshots: DataFrame) -> DataFrame:
    """Return each client's periods of consecutive active months, with their delete dates."""
    months = _get_monthly_versions(snapshots).select(*MART_KEY).distinct()
    max_month = months.agg(F.max("mondate")).scalar()
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy("mondate"))
    last_month = F.col("last_month")
    end_date = F.when(last_month < max_month, month_key(F.add_months(last_month, 1)))
    return (
        months.withColumn("spell", month_index("mondate") - rank)
        .groupBy("client_id", "spell")
        .agg(
            F.min("mondate").alias("first_month"),
            F.max("mondate").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
        )
        .withColumn("delete_date", end_date.otherwise(OPEN_ENDED_DATE))
        .drop("spell")
    )


def monthly_changes(snapshots: DataFrame) -> DataFrame:
    """Classify monthly client changes as `joined`, `returned`, `left` or `moved` (new account)."""
    versions = _get_monthly_versions(snapshots)
    months = versions.select("mondate").distinct()
    month_bounds = months.agg(F.array(F.min("mondate"), F.max("mondate"))).scalar()
    first_month = month_bounds[0]
    last_month = month_bounds[1]
    latest_versions = get_latest_per_key(
        versions, MART_KEY, ["snapshot_timestamp", "bon"]
    )
    client_window = Window.partitionBy("client_id").orderBy("mondate")
    current_index = month_index("mondate")
    transitions = latest_versions.withColumns(
        {
            "months_back": current_index - F.lag(current_index).over(client_window),
            "months_ahead": F.lead(current_index).over(client_window) - current_index,
            "earlier_bon": F.lag("bon").over(client_window),
        }
    )

    def build_change(
        month: Column, kind: Column, old_bon: Column, new_bon: Column
    ) -> Column:
        return F.struct(
            month.alias("mondate"),
            kind.alias("change_kind"),
            old_bon.alias("old_bon"),
            new_bon.alias("new_bon"),
        )

    bon = F.col("bon")
    is_retained = F.col("months_back") == 1
    current_month_kind = (
        F.when(F.col("months_back").isNull(), "joined")
        .when(~is_retained, "returned")
        .when(~bon.eqNullSafe(F.col("earlier_bon")), "moved")
    )
    next_month_kind = F.when(~F.col("months_ahead").eqNullSafe(1), "left")
    changes = F.array(
        build_change(
            F.col("mondate"),
            current_month_kind,
            F.when(is_retained, F.col("earlier_bon")),
            bon,
        ),
        build_change(
            month_key(F.add_months("mondate", 1)),
            next_month_kind,
            bon,
            F.lit(None).cast("string"),
        ),
    )
    mondate = F.col("mondate")
    return (
        transitions.select("client_id", F.inline(changes))
        .filter(
            F.col("change_kind").isNotNull()
            & (mondate > first_month)
            & (mondate <= last_month)
        )
        .select(*MART_KEY, "change_kind", "old_bon", "new_bon")
    )


def retention_by_cohort(snapshots: DataFrame) -> DataFrame:
    """Compute the share of each creation-month cohort that is active in each mart month."""
    clients = (
        _get_monthly_versions(snapshots)
        .groupBy(*MART_KEY)
        .agg(F.min("create_date").alias("create_date"))
    )
    client_window = Window.partitionBy("client_id")
    counts = (
        clients.withColumns(
            {
                "cohort_month": F.min("create_date").over(client_window),
                "is_first_month": F.col("mondate")
                == F.min("mondate").over(client_window),
            }
        )
        .groupBy("cohort_month", "mondate")
        .agg(
            F.count("*").alias("active_clients"),
            F.count_if("is_first_month").alias("newcomers"),
        )
    )
    cohort_clients = F.sum("newcomers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "mondate",
        "active_clients",
        cohort_clients.alias("cohort_clients"),
    ).withColumn("active_share", F.col("active_clients") / F.col("cohort_clients"))


def linked_groups(snapshots: DataFrame) -> DataFrame:
    """Group clients into connected components based on shared account codes.

    Clients sharing a code are linked to the one with the lowest ID rather than pairwise.
    """
    with Steps(snapshots.sparkSession) as steps:
        return steps.lasting(_find_linked_groups(snapshots, steps))


def _find_linked_groups(snapshots: DataFrame, steps: Steps) -> DataFrame:
    valid_records = snapshots.select(F.col("record_id").alias("node"), "bon").dropna(
        subset="node"
    )
    client_accounts = steps.temporary(valid_records.distinct())
    valid_accounts = client_accounts.filter(F.col("bon") != "")
    shared_accounts = (
        valid_accounts.groupBy("bon")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = salted_join(valid_accounts, shared_accounts, ["bon"]).select(
        "node", "neighbour"
    )

    members = steps.temporary(connected_components(edges, steps))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_assignments = salted_join(members, groups, ["component"])
    return (
        client_accounts.select("node")
        .distinct()
        .join(group_assignments, "node", "left")
        .select(
            F.col("node").alias("client_id"),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _get_monthly_versions(snapshots: DataFrame) -> DataFrame:
    """Return active versions with a non-null client ID and a valid month key."""
    return get_active_versions(snapshots).filter(
        F.col("client_id").isNotNull() & is_month_key("mondate")
    )
