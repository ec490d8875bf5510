"""Bin-pack document pieces into sequences using best-two-fit (Friesen and Langston, 1991).

Sequences are filled one at a time with the longest remaining pieces that fit. The shortest piece is
then swapped for two remaining pieces if that leaves less unused capacity.

Pieces are hash-partitioned into pools that are packed in parallel. Each pool has a representative
length distribution and fills thousands of sequences, so the overhead is about one sequence per pool.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.runtime import Steps

SEQUENCE_TOKENS = 4096
SEQUENCES_PER_POOL = 2000
_SEQUENCE_BITS = 32


def pack(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    sequences_per_pool: int = SEQUENCES_PER_POOL,
) -> DataFrame:
    """Assign each piece from `tokenize` a `sequence_id` and `offset`, packed contiguously from 0.

    Reads `doc_id`, `piece` and `length` and preserves all other columns, overwriting any existing
    `sequence_id` or `offset`. Length ties are broken by id, so the result does not depend on
    partitioning. Raises `ValueError` if a length is null, below 1 or above `max_tokens`.
    """
    with Steps(pieces.sparkSession) as steps:
        pieces = steps.lasting(pieces.drop("sequence_id", "offset"))
    is_valid_length = F.coalesce(F.col("length").between(1, max_tokens), F.lit(False))
    n_tokens, n_invalid = pieces.agg(
        F.sum("length"), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have between 1 and {max_tokens} tokens"
        )
    n_pools = max(1, ceil((n_tokens or 0) / (sequences_per_pool * max_tokens)))
    # `sequence_id` temporarily holds the pool id until the piece is packed.
    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools))
    pooled = pieces.withColumns(
        {"sequence_id": pool_id, "offset": F.lit(None).cast("long")}
    )
    by_pool = pooled.groupBy("sequence_id")
    return by_pool.applyInArrow(
        lambda pool: _pack_pool(max_tokens, pool), pooled.schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins of size `capacity`, returning each bin as indices into `lengths`."""
    remaining, bins = _RemainingItems(lengths), []
    while remaining.lengths:
        items, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            items.append(remaining.take(length))
            free_space -= length
        # Never swap out a bin's only item: it is the longest left and only gets harder to place.
        while free_space and len(items) > 1:
            smallest = min(items, key=lengths.__getitem__)
            swap_capacity = free_space + lengths[smallest]
            pair = remaining.tightest_pair(swap_capacity)
            if sum(pair) <= lengths[smallest]:
                break
            items.remove(smallest)
            items.extend(map(remaining.take, pair))
            remaining.put_back(smallest, lengths[smallest])
            free_space = swap_capacity - sum(pair)
        bins.append(items)
    return bins


class _RemainingItems:
    """Unpacked items by length. Searches cover only distinct lengths, bounded by bin capacity."""

    def __init__(self, lengths: list[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int:
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else 0

    def tightest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths that best fill `capacity`, or `()`. Ties favor balanced pairs."""
        best = ()
        for index in reversed(range(bisect_right(self.lengths, capacity // 2))):
            shorter = self.lengths[index]
            longer = self.longest_within(capacity - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or len(self._items[longer]) > 1
            ):
                best = longer, shorter
                if sum(best) == capacity:
                    break
        return best

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)


def _pack_pool(max_tokens: int, pool: pa.Table) -> pa.Table:
    order = np.lexsort((pool["piece"].to_numpy(), pool["doc_id"].to_numpy()))
    lengths = pool["length"].to_numpy()[order]
    first_id = pool["sequence_id"][0].as_py() << _SEQUENCE_BITS
    sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
    for sequence_id, items in enumerate(
        best_two_fit(lengths.tolist(), max_tokens), first_id
    ):
        sequence_ids[order[items]] = sequence_id
        offsets[order[items]] = np.cumsum(lengths[items]) - lengths[items]
    pieces = pool.drop_columns(["sequence_id", "offset"])
    return pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
