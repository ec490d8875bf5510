"""A typed copy of the raw text log, for queries that filter by term start month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.dates import (
    month_key,
    fill_open_end_date,
    parse_day_leniently,
)
from loadwright.functions.text import is_client_number, trim_to_null
from loadwright.schemas import PAYLOAD_FIELDS

TYPED_PARTITIONS = ("start_month",)


def typed_log(log: DataFrame) -> DataFrame:
    """Parse each log row's client ID and dates into typed columns. Invalid values become null.

    A missing expiration date denotes an open-ended term; an unparseable one does not.
    """
    trimmed_df = log.withColumns(
        {field: trim_to_null(field) for field in PAYLOAD_FIELDS}
    )
    typed_df = trimmed_df.select(
        "service",
        "soc",
        F.when(
            is_client_number("client_id"), F.col("client_id").try_cast("long")
        ).alias("client_id"),
        parse_day_leniently("start_date").alias("start_date"),
        parse_day_leniently(fill_open_end_date("expiration_date")).alias(
            "expiration_date"
        ),
        "update_ts",
    )
    return typed_df.withColumn(
        "start_month", F.coalesce(month_key("start_date"), F.lit("unknown"))
    )
