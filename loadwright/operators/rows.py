"""Row deduplication, diffs and anti-joins. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bitmap stores 2^26 bits in at most 2^20 rows, regardless of the number of keys.
_BITMAP_WORD_BITS = 20


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ranked by `order_by` descending with nulls last.

    Spark plans the rank filter as a group limit before the shuffle, so each task emits one row
    per key regardless of how many versions it read. The remaining columns may be of any type.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = rows.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def anti_join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other`. Assumes keys are unique in `rows`."""
    other_keys = other.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    join_condition = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(other_keys, join_condition, "left_anti")


def unseen_rows(rows: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate `rows` by key and drop the keys already present in `seen`.

    Both tables share a single shuffle, with map-side deduplication before it.
    """
    combined = rows.withColumn("_seen", F.lit(False)).unionByName(
        seen.select(*keys, F.lit(True).alias("_seen")), allowMissingColumns=True
    )
    return (
        get_latest_per_key(combined, keys, ["_seen"])
        .filter(~F.col("_seen"))
        .drop("_seen")
    )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between tables, with `surplus` = left count - right count."""
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus"))
    return count_diffs.filter(F.col("surplus") != 0)


def digest_of(*columns: str) -> Column:
    """Return a 64-bit hash of the columns' values and null flags."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


class Sieve:
    """A single-hash Bloom filter that prefilters a large table without shuffling it.

    There are no false negatives, but the false positive rate is about 1 in 67 per million digests,
    so an exact comparison must follow. The bitmap has a fixed size, so it is safe to broadcast.
    """

    def __init__(self, rows: DataFrame, digest: Column):
        bits = F.bit_or(self._bit(digest)).alias("_sieve_bits")
        self._words = rows.groupBy(self._word(digest).alias("_sieve_word")).agg(bits)

    def narrow(self, rows: DataFrame, digest: Column) -> DataFrame:
        is_bit_set = F.col("_sieve_bits").bitwiseAND(self._bit(digest)) != 0
        word_matches = self._word(digest) == F.col("_sieve_word")
        return rows.join(
            F.broadcast(self._words), word_matches & is_bit_set, "left_semi"
        )

    @staticmethod
    def _word(digest: Column) -> Column:
        return F.shiftrightunsigned(digest, 64 - _BITMAP_WORD_BITS)

    @staticmethod
    def _bit(digest: Column) -> Column:
        bit_index = digest.bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
