"""Data profiling and load monitoring reports for the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.aggregates import sum_where
from loadwright.operators.messages import is_blank
from loadwright.schemas import LOG_PARTITIONS, PAYLOAD_FIELDS

GRAINS = ("service", "day", "month", "all")


def distinct_payloads(log: DataFrame) -> DataFrame:
    """Deduplicate payloads, adding row and load counts and the first and last load timestamps."""
    per_load = log.groupBy(*PAYLOAD_FIELDS, "update_ts").count()
    return per_load.groupBy(*PAYLOAD_FIELDS).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("loads"),
        F.min("update_ts").alias("first_update_ts"),
        F.max("update_ts").alias("last_update_ts"),
    )


def volume_rollup(log: DataFrame) -> DataFrame:
    """Count rows, blank rows and exact distinct clients by service-day, day, month and overall."""
    rollup_columns = (*LOG_PARTITIONS, "service")
    count_columns = ("log_rows", "blank_rows", "client_count")
    totals = (
        log.select(*rollup_columns, "client_id", is_blank().alias("is_blank"))
        .rollup(*rollup_columns)
        .agg(
            F.lit(list(GRAINS))[F.bit_count(F.grouping_id())].alias("grain"),
            F.count("*").alias("log_rows"),
            F.count_if("is_blank").alias("blank_rows"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )
    # A rollup over empty input has no grand total, so add a row of zeros if the log is empty.
    zero_count = log.limit(1).groupBy().count().filter(F.col("count") == 0)
    zero_totals = zero_count.select(
        F.lit("all").alias("grain"), *(F.col("count").alias(c) for c in count_columns)
    )
    return totals.unionByName(zero_totals, allowMissingColumns=True).select(
        "grain", *rollup_columns, *count_columns
    )


def load_calendar(log: DataFrame, usual_days: int = 7) -> DataFrame:
    """Compare volume to the trailing median for every day from the first load to the last."""
    per_load = log.groupBy("update_ts").count()
    per_day = per_load.groupBy(F.to_date("update_ts").alias("load_day")).agg(
        F.count("*").alias("loads"), F.sum("count").alias("log_rows")
    )
    calendar = per_day.agg(
        F.sequence(F.min("load_day"), F.max("load_day")).alias("days")
    ).select(F.explode("days").alias("load_day"))
    daily_volume = calendar.join(per_day, "load_day", "left").fillna(0)
    # Each day's volume contributes to the baseline of the next `usual_days` days.
    following_days = F.explode(
        F.sequence(F.col("load_day") + 1, F.col("load_day") + usual_days)
    )
    baseline = (
        daily_volume.select(following_days.alias("load_day"), "log_rows")
        .groupBy("load_day")
        .agg(F.median("log_rows").alias("usual_rows"))
    )
    status = F.when(F.col("loads") == 0, "missing").when(F.col("loads") == 1, "single")
    return daily_volume.join(baseline, "load_day", "left").select(
        "load_day",
        "loads",
        "log_rows",
        status.otherwise("several").alias("status"),
        "usual_rows",
        F.try_divide("log_rows", "usual_rows").alias("volume_ratio"),
    )


def column_profile(log: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Profile fields per load month: null/empty/padded counts, cardinality, max length and mode."""
    unpivoted = log.unpivot("update_month", list(fields), "field_name", "value")
    value, count = F.col("value"), F.col("count")
    return (
        unpivoted.groupBy("update_month", "field_name", "value")
        .count()
        .groupBy("update_month", "field_name")
        .agg(
            F.sum(count).alias("log_rows"),
            sum_where(count, value.isNull()).alias("null_rows"),
            sum_where(count, value == "").alias("empty_rows"),
            sum_where(count, value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
        )
    )


def top_offers(log: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` offers by distinct client count per load month and service."""
    client_counts = (
        log.dropna(subset=["service", "soc", "client_id"])
        .groupBy("update_month", "service", "soc")
        .agg(F.count_distinct("client_id").alias("client_count"))
    )
    rank_window = Window.partitionBy("update_month", "service").orderBy(
        F.desc("client_count"), "soc"
    )
    return (
        client_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("update_month", "service", "place", "soc", "client_count")
    )


def mart_coverage(log: DataFrame, mart: DataFrame) -> DataFrame:
    """Count log rows and clients that match the same month's mart, per load month and service."""
    mart_clients = mart.select(
        F.col("mondate").alias("update_month"),
        F.col("client_id").cast("string"),
        F.lit(True).alias("is_listed"),
    ).distinct()
    per_client = log.groupBy("update_month", "service", "client_id").count()
    is_matched = F.col("is_listed").isNotNull()
    return (
        per_client.join(mart_clients, ["update_month", "client_id"], "left")
        .groupBy("update_month", "service")
        .agg(
            F.sum("count").alias("log_rows"),
            sum_where("count", is_matched).alias("matched_rows"),
            F.count_if(is_matched).alias("matched_clients"),
            F.count_if(~is_matched & F.col("client_id").isNotNull()).alias(
                "unknown_clients"
            ),
        )
    )
