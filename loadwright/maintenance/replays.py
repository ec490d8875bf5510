"""Remove loads from the log that were duplicated by a retry.

Only loaders that do not record commit receipts produce these duplicates. A load is the set of rows
sharing an `update_ts`. A retry is a superset of the original load, which distinguishes it from
messages that were actually sent twice.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.bounded import broadcast_if_small
from loadwright.operators.running import Ordering, with_previous_row
from loadwright.schemas import PAYLOAD_FIELDS
from loadwright.tables.partitions import Partition, get_partitions
from loadwright.tables.table import Table
from loadwright.workspace import Steps

RETRY_WINDOW = timedelta(hours=2)
REPORT_SCHEMA = "table_name string, update_ts timestamp_ntz, log_rows bigint"


def remove_replayed_loads(
    log: Table, report: Table, retry_window: timedelta = RETRY_WINDOW
) -> None:
    """Delete each load whose rows are all repeated by the next load within `retry_window`.

    Before deletion, each such load is recorded exactly once in `report` with its row count.
    """
    log.recover()
    report.prepare(REPORT_SCHEMA)
    with Steps(log.spark) as steps:
        loads_df = steps.temporary(
            log.read().groupBy("update_ts", *log.partition_by).count()
        )
        candidates_df = broadcast_if_small(
            steps.temporary(_find_replay_candidates(loads_df, retry_window))
        )

        def get_load_partitions(timestamps_df: DataFrame) -> set[Partition]:
            return get_partitions(
                loads_df.join(timestamps_df, "update_ts", "left_semi"), log.partition_by
            )

        # Read payloads only from partitions with consecutive loads inside the retry window.
        comparison_df = log.read(get_load_partitions(candidates_df)).join(
            candidates_df, "update_ts"
        )
        replayed_df = steps.temporary(_filter_replayed_loads(comparison_df))
        if partitions := get_load_partitions(replayed_df):
            entries_df = replayed_df.select(F.lit(log.name).alias("table_name"), "*")
            report.append_once(
                entries_df.subtract(report.read().select(*entries_df.columns))
            )
            deduplicated_df = log.read(partitions).join(
                broadcast_if_small(replayed_df), "update_ts", "left_anti"
            )
            log.replace(partitions, deduplicated_df)


def _find_replay_candidates(loads_df: DataFrame, retry_window: timedelta) -> DataFrame:
    """Return two rows per candidate: its `update_ts` with `sign` 1 and the next load's with -1."""
    latest_first = Ordering([], ["update_ts"], F.to_date("update_ts"), descending=True)
    load_ts = F.col("update_ts")
    next_ts = F.col("next_load.update_ts")
    signed_timestamps = F.explode(F.create_map(F.lit(1), load_ts, F.lit(-1), next_ts))
    return (
        with_previous_row(
            loads_df.select(load_ts).distinct(), latest_first, "next_load"
        )
        .filter(next_ts <= load_ts + F.lit(retry_window))
        .select(load_ts.alias("suspect"), signed_timestamps.alias("sign", "load"))
        .withColumnRenamed("load", "update_ts")
    )


def _filter_replayed_loads(comparison_df: DataFrame) -> DataFrame:
    """Return the candidate loads whose payloads all occur at least as often in the next load."""
    return (
        comparison_df.groupBy("suspect", *PAYLOAD_FIELDS)
        .agg(
            F.sum("sign").alias("surplus"),
            F.count_if(F.col("sign") > 0).alias("copies"),
        )
        .groupBy(F.col("suspect").alias("update_ts"))
        .agg(F.max("surplus").alias("surplus"), F.sum("copies").alias("log_rows"))
        .filter(F.col("surplus") <= 0)
        .drop("surplus")
    )
