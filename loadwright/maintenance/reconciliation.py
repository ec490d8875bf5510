"""Reconcile a log that stores no message offsets against its source topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.messages import with_payload_fields
from loadwright.operators.offsets import find_redelivery_candidates
from loadwright.schemas import PAYLOAD_FIELDS, POSITION_COLUMNS


def reconcile(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return payloads with fewer (`missing`) or more (`surplus`) copies in the log than were sent.

    Redeliveries count once. The comparison is null-safe, so tombstones and malformed bodies are
    grouped as one payload. Counting all deliveries and then subtracting the duplicates avoids
    shuffling every message.
    """
    delivered_df = with_payload_fields(messages, *PAYLOAD_FIELDS)
    candidates_df = with_payload_fields(
        find_redelivery_candidates(messages), *PAYLOAD_FIELDS
    )
    duplicates_df = (
        candidates_df.groupBy(*POSITION_COLUMNS, *PAYLOAD_FIELDS)
        .count()
        .filter(F.col("count") > 1)
    )
    topic_copies = F.col("topic_copies")
    log_copies = F.col("log_copies")
    return (
        _with_copy_counts(delivered_df, in_topics=1)
        .union(_with_copy_counts(duplicates_df, in_topics=1 - F.col("count")))
        .union(_with_copy_counts(log, in_log=1))
        .groupBy(*PAYLOAD_FIELDS)
        .agg(
            F.sum(topic_copies).alias("topic_copies"),
            F.sum(log_copies).alias("log_copies"),
        )
        .filter(topic_copies != log_copies)
        .withColumn(
            "finding", F.when(log_copies < topic_copies, "missing").otherwise("surplus")
        )
    )


def _with_copy_counts(
    df: DataFrame, in_topics: Column | int = 0, in_log: int = 0
) -> DataFrame:
    return df.select(
        *PAYLOAD_FIELDS,
        F.lit(in_topics).alias("topic_copies"),
        F.lit(in_log).alias("log_copies")
    )
