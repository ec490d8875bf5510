"""Balance shards using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of documents that must be co-located are assigned, largest first, to the least-loaded shard
using a min-heap. LPT is sequential, but groups of equal size are interchangeable, so the scheduler
only reads one row per distinct size (fewer than sqrt(2 B) for a corpus of B bytes) and computes how
many groups of that size each shard receives. The groups themselves stay distributed across the
cluster, and the resulting loads match sequential LPT exactly.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.documents import deduplicate_by_id, text_or_empty
from loadwright.llm.runtime import Steps, look_up
from loadwright.operators.running import Ordering, with_row_number
from loadwright.session import get_shuffle_partitions

_BLOCKS_PER_TASK = 4
_SCHEDULE_SCHEMA = pa.schema(
    {
        "bytes": pa.int64(),
        "shards": pa.list_(pa.int32()),
        "last_ranks": pa.list_(pa.int64()),
    }
)


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    **passthrough: Column
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `shard`, `slot` and `passthrough` columns.

    A document's size is its text length in UTF-8 bytes plus one. Documents with the same `group`
    (by default, the same text) share a shard, and shard sizes differ by at most the size of the
    largest group. Ties between equal-sized groups are broken by hash. `slot` is the 0-based
    position within a shard, in a pseudorandom order that depends only on the ids. Null text is
    treated as empty, and null is a valid group key. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = (
        text_or_empty() if group is None else F.to_json(F.struct(group.alias("group")))
    )
    sized_docs = deduplicate_by_id(documents).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.unhex(F.sha2(group_key, 256)).alias("group"),
        F.struct("doc_id", *(c.alias(name) for name, c in passthrough.items())).alias(
            "carried"
        ),
    )
    with Steps(documents.sparkSession) as steps:
        sized_docs = steps.temporary(sized_docs)
        groups = steps.temporary(
            sized_docs.groupBy("group").agg(F.sum("size").alias("bytes"))
        )
        size_counts = (
            groups.groupBy("bytes")
            .count()
            .repartition(1)
            .sortWithinPartitions(F.desc("bytes"))
        )
        schedule = size_counts.mapInArrow(
            partial(_schedule_shards, n_shards),
            "bytes long, shards array<int>, last_ranks array<long>",
        )
        ranked = look_up(
            _rank_within_key(groups, "bytes", "group"),
            steps.temporary(schedule),
            "bytes",
        )
        shard_index = F.size(
            F.filter("last_ranks", lambda last_rank: last_rank < F.col("rank"))
        )
        group_shards = steps.temporary(
            ranked.select("group", F.get("shards", shard_index).alias("shard"))
        )
        assigned = steps.lasting(
            look_up(sized_docs, group_shards, "group").drop("group")
        )
    slot = (F.col("rank") - 1).alias("slot")
    columns = (F.col("carried")[name].alias(name) for name in passthrough)
    return _rank_within_key(assigned, "shard", "doc_id").select(
        "doc_id", "size", "shard", slot, *columns
    )


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. File names sort in slot order."""
    locations = assignment.select("doc_id", "shard", "slot")
    assigned = (
        deduplicate_by_id(documents).drop("shard", "slot").join(locations, "doc_id")
    )
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


class ShardLoadHeap:
    """Min-heap of `(load, shard)` pairs. Ties go to the lowest shard id."""

    def __init__(self, n_shards: int):
        self._heap = [(0, shard) for shard in range(n_shards)]
        self._fullest = self._heap[-1]

    def place(self, size: int, n_groups: int) -> Counter:
        """Assign `n_groups` groups of the given size and return the group count per shard."""
        heap, counts = self._heap, Counter()
        while n_groups:
            load, shard = heap[0]
            if n_groups >= len(heap) and (load + size, shard) > self._fullest:
                # Assignment is round-robin from here, so full rounds can be applied in bulk.
                n_rounds, n_groups = divmod(n_groups, len(heap))
                heap[:] = [(load + n_rounds * size, shard) for load, shard in heap]
                counts.update({shard: n_rounds for _, shard in heap})
                self._fullest = max(heap)
            else:
                heapq.heapreplace(heap, (load + size, shard))
                counts[shard] += 1
                n_groups -= 1
                self._fullest = max(self._fullest, (load + size, shard))
        return counts


def _schedule_shards(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the target shards and the last group rank assigned to each."""
    loads = ShardLoadHeap(n_shards)
    for batch in batches:
        sizes = batch["bytes"].to_pylist()
        allocations = list(map(loads.place, sizes, batch["count"].to_pylist()))
        last_ranks = [list(accumulate(counts.values())) for counts in allocations]
        yield pa.record_batch(
            [sizes, list(map(list, allocations)), last_ranks], _SCHEDULE_SCHEMA
        )


def _rank_within_key(df: DataFrame, key: str, unique_col: str) -> DataFrame:
    """Add a 1-based `rank` per key, ordered by the hash of `unique_col` and computed in blocks."""
    n_bits = (_BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length()
    hash_order = Ordering(
        [key], ["hash", unique_col], F.shiftright("hash", 64 - n_bits)
    )
    return with_row_number(
        df.withColumn("hash", F.xxhash64(unique_col)), hash_order, "rank"
    )
