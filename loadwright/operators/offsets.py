"""Deduplicate redelivered messages efficiently by packing consecutive offsets into one row.

Offsets are dense, so packs are mostly full and the deduplication shuffle carries about a sixteenth
of the rows and keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.rows import Sieve, digest_of
from loadwright.schemas import POSITION_COLUMNS, TOPIC_PARTITION

PACK_BITS = 4
PACK_SIZE = 2**PACK_BITS


def pack_offsets(messages: DataFrame, column: str) -> DataFrame:
    """Aggregate a non-null column into a `packed` array per topic partition and `pack`.

    The array is ordered by offset, with nulls for missing offsets.
    """
    indexed = messages.withColumn(
        "place", F.col("msg_offset").bitwiseAND(PACK_SIZE - 1)
    )
    values = (
        F.max(F.when(F.col("place") == index, F.col(column)))
        for index in range(PACK_SIZE)
    )
    pack_id = F.shiftright("msg_offset", PACK_BITS).alias("pack")
    return indexed.groupBy(*TOPIC_PARTITION, pack_id).agg(
        F.array(*values).alias("packed")
    )


def unpack_offsets(packs: DataFrame, column: str) -> DataFrame:
    """Explode packs into one row per message, with its array index `place` and the pack columns."""
    return (
        packs.select("*", F.posexplode("packed").alias("place", column))
        .filter(F.col(column).isNotNull())
        .withColumn("msg_offset", F.shiftleft("pack", PACK_BITS) + F.col("place"))
    )


def deduplicate_offsets(messages: DataFrame, column: str) -> DataFrame:
    """Return one row per topic, partition and offset, with the given non-null column."""
    return unpack_offsets(pack_offsets(messages, column), column).select(
        *POSITION_COLUMNS, column
    )


def find_redelivery_candidates(messages: DataFrame) -> DataFrame:
    """Return all copies of redelivered messages, possibly with false positives.

    Duplicates are found in packs with more rows than distinct offsets, so no bodies are shuffled.
    """
    keys = [*TOPIC_PARTITION, "pack"]
    with_pack_id = messages.withColumn("pack", F.shiftright("msg_offset", PACK_BITS))
    bit_index = F.col("msg_offset").bitwiseAND(PACK_SIZE - 1).cast("int")
    distinct_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), bit_index))
    )
    packs = with_pack_id.groupBy(*keys).agg(
        (F.count("*") > F.zeroifnull(distinct_count)).alias("has_copies")
    )
    key_hash = digest_of(*keys)
    return (
        Sieve(packs.filter("has_copies"), key_hash)
        .narrow(with_pack_id, key_hash)
        .drop("pack")
    )
