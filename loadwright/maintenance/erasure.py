"""Erase departed clients from the tables that reference them."""

from datetime import date
from logging import getLogger

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.dates import parse_day
from loadwright.operators.skew import salted_join
from loadwright.schemas import CANCELLED
from loadwright.session import create_local_dataframe
from loadwright.tables.partitions import count_by_partition
from loadwright.tables.table import Table

logger = getLogger(__name__)

AUDIT_COUNTS = ("rows_before", "rows_removed", "rows_after")
AUDIT_SCHEMA = "table_name string, partition_key string, " + ", ".join(
    f"{name} bigint" for name in AUDIT_COUNTS
)


def get_departed_clients(daily_snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct IDs of cancelled clients with a delete date on or before `as_of`."""
    is_departed = (F.col("is_cancel") == CANCELLED) & (
        parse_day("delete_date") <= F.lit(as_of)
    )
    ids_df = daily_snapshots.filter(is_departed).select(
        F.col("record_id").alias("client_id")
    )
    return ids_df.dropna().distinct()


def erase_clients(
    table: Table, clients: DataFrame, audit_name: str | None = None
) -> DataFrame:
    """Delete the clients' rows from every partition and return a row count audit.

    String IDs match only in their canonical decimal form. The audit groups by the last partition
    column and computes `rows_after` by re-reading the table. A warning is logged for orphaned
    staging files that other runs left next to the table.
    """
    table.recover()
    join_keys = ["client_id"]
    df = table.read()
    ids_df = clients.select(F.col("client_id").cast(df.schema["client_id"].dataType))

    counts_before = table.row_counts()
    counts_removed = count_by_partition(
        salted_join(df, ids_df, join_keys, "left_semi"), table.partition_by
    )
    if counts_removed:
        table.replace(
            counts_removed,
            salted_join(table.read(counts_removed), ids_df, join_keys, "left_anti"),
        )
    counts_after = table.row_counts()
    for folder in table.leftovers():
        logger.warning(
            "%s is from a run that died, and may still hold erased clients", folder
        )

    audit_rows = [
        (
            audit_name or table.name,
            p[-1],
            count,
            counts_removed.get(p, 0),
            counts_after.get(p, 0),
        )
        for p, count in counts_before.items()
    ]
    return (
        create_local_dataframe(table.spark, audit_rows, AUDIT_SCHEMA)
        .groupBy("table_name", "partition_key")
        .agg(*(F.sum(name).alias(name) for name in AUDIT_COUNTS))
    )
