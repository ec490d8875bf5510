"""Compact the small files produced by frequent appends."""

from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.bounded import collect_bounded
from loadwright.session import create_local_dataframe
from loadwright.tables.partitions import Partition, sql_name
from loadwright.tables.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


class FileStats(NamedTuple):
    count: int
    total_bytes: int


def get_file_statistics(table: Table) -> dict[Partition, FileStats]:
    """Return the file count and total size per partition without reading any data columns."""
    partition_cols = [F.col(column).cast("string") for column in table.partition_by]
    files_df = (
        table.read()
        .select(*partition_cols, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    totals_df = files_df.groupBy(*table.partition_by).agg(
        F.count("*"), F.sum("file_size")
    )
    return {
        tuple(row[:-2]): FileStats(*row[-2:])
        for row in collect_bounded(totals_df)
        if row[-1]
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have at least twice the target file count for their size.

    Returns `files_before` and `files_after` per partition. Merged files compress better than
    their inputs, so sizes are re-measured after each pass until no partition is fragmented.
    """
    table.recover()
    initial_stats = current_stats = pending_stats = get_file_statistics(table)
    while target_counts := _plan_compaction(pending_stats, target_bytes):
        table.replace(
            target_counts,
            _repartition_for_compaction(table, target_counts),
            rebalance=False,
        )
        previous_stats, current_stats = current_stats, get_file_statistics(table)
        pending_stats = {
            key: current_stats[key]
            for key in target_counts
            if current_stats[key].count < previous_stats[key].count
        }

    partition_ddl = "".join(
        f"{sql_name(column)} string, " for column in table.partition_by
    )
    counts = [
        (*key, stats.count, current_stats[key].count)
        for key, stats in initial_stats.items()
    ]
    return create_local_dataframe(
        table.spark, counts, f"{partition_ddl}files_before bigint, files_after bigint"
    )


def _plan_compaction(
    statistics: dict[Partition, FileStats], target_bytes: int
) -> dict[Partition, int]:
    """Return the target file count for each fragmented partition."""
    target_counts = {
        key: ceil(stats.total_bytes / target_bytes) for key, stats in statistics.items()
    }
    return {
        key: count
        for key, count in target_counts.items()
        if statistics[key].count >= 2 * count
    }


def _repartition_for_compaction(
    table: Table, target_counts: dict[Partition, int]
) -> DataFrame:
    """Distribute each partition evenly over its own tasks by hashing source file and row index."""
    task_offsets = accumulate(target_counts.values(), initial=0)
    plan_df = create_local_dataframe(
        table.spark,
        zip(map(list, target_counts), target_counts.values(), task_offsets),
        "_partition array<string>, _files int, _first_task int",
    )
    df = table.read(target_counts).withColumns(
        {
            "_partition": F.array(
                *(F.col(c).cast("string") for c in table.partition_by)
            ),
            "_place": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
        }
    )
    task_id = (F.col("_first_task") + F.pmod("_place", "_files")).cast("int")
    # Safe to broadcast: one row per partition, and `collect_bounded` has checked that count.
    joined_df = df.join(F.broadcast(plan_df), "_partition")
    return joined_df.select(
        *table.read().columns, task_id.alias("_task")
    ).repartitionById(sum(target_counts.values()), "_task")
