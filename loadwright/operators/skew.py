"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample of the key columns. They affect only how the work is
partitioned, never the result, so an estimate is sufficient and every row is still processed.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.session import get_shuffle_partitions

SAMPLED_FRACTION = 0.01
# Any key outside the top 1000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Below this row count, processing a key in one task is faster than splitting it.
MIN_BUSY_ROWS = 25_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 32
_SALT = "_salt"


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Return a predicate for keys with over half an average task's rows, or False if none exist."""
    hot_key_hashes = sorted(_estimate_hot_key_shares(df, keys))
    return F.xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else False


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key, salting hot keys across all tasks.

    `how` must be an inner, left, left semi or left anti join. The salt for a hot key's row is
    derived from its values and input partition ID. This spreads even identical rows and, unlike a
    random salt, is stable across task retries. Each key's salt count is proportional to its share
    of rows, so lookup replication is bounded regardless of the number of hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched lookup rows")
    require_equal_types(facts, lookup, keys)
    if shares := _estimate_hot_key_shares(facts, keys):
        num_salts = _salt_counts(
            keys, shares, SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
        )
        hashable_columns = [name for name, dtype in facts.dtypes if "map<" not in dtype]
        salted_facts = facts.withColumn(
            _SALT, F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), num_salts)
        )
        replicated_lookup = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)
    return facts.join(lookup, list(keys), how)


def require_equal_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Require matching join key types, since hot keys are identified by a type-dependent hash."""
    left_types, right_types = (side.select(*keys).dtypes for side in (left, right))
    if left_types != right_types:
        raise TypeError(
            f"the keys are {left_types} on one side and {right_types} on the other"
        )


def _estimate_hot_key_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its estimated fraction of the rows."""
    hashes = df.select(F.xxhash64(*keys).alias("key")).sample(SAMPLED_FRACTION, seed=0)
    most_frequent = hashes.rollup("key").count().orderBy(F.desc("count"), "key")
    counts = dict(most_frequent.take(MAX_HOT_KEYS + 1))
    total = counts.pop(None, 0)
    half_partition_rows = total / get_shuffle_partitions(df.sparkSession) / 2
    threshold = max(half_partition_rows, MIN_BUSY_ROWS * SAMPLED_FRACTION)
    return {
        key_hash: count / total
        for key_hash, count in counts.items()
        if count > threshold
    }


def _salt_counts(
    keys: Sequence[str], shares: dict[int, float], total_salts: int
) -> Column:
    """Return each key's salt count, rounded up to a power of two to keep the expression small."""
    tiers = defaultdict(list)
    for key_hash, share in shares.items():
        tiers[2 ** ceil(log2(share * total_salts))].append(key_hash)
    counts = (
        F.when(F.xxhash64(*keys).isin(hashes), num_salts)
        for num_salts, hashes in tiers.items()
    )
    return F.coalesce(*counts, F.lit(1))
