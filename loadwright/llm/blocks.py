"""Count hashed keys across a corpus and join the global counts back to the documents.

A corpus has about as many n-grams or fingerprints as words, and one Spark row for each would be
several times the size of the text. Documents are therefore stored in blocks of a few megabytes.
Each block pre-aggregates its keys, so even the hottest key has one entry per block, and emits one
array per hash range. Spark groups the arrays by range to sum them, then regroups the sums by block.
As the corpus grows, blocks and ranges increase in number, not in size.

The fan-in of a group is limited to `MAX_SENDERS` blocks. Larger corpora use tree aggregation:
groups of blocks compute partial aggregates, each of which acts as a block at the next level. This
keeps the arrays long and prevents a key that occurs in every block from overloading one task.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    from_binary,
    find_run_boundaries,
    scale_hashes,
    to_binary,
)
from loadwright.llm.words import batches_by_size
from loadwright.session import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
MAX_SENDERS = 1 << 15

_BLOCK_SCHEMA = "block long, n_bytes long, rows binary"
_LOCAL_COUNTS_SCHEMA = (
    "block long, hash_range long, keys binary, counts binary, tags binary"
)
_GLOBAL_COUNTS_SCHEMA = (
    "block long, hash_range long, elsewhere binary, tag_drop binary, n_counted long, "
    "n_distinct long"
)


class KeyCounts(NamedTuple):
    """A block's distinct 64-bit keys in ascending order, with their counts and minimum tags."""

    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray | None = None


class KeyGroups:
    """Key occurrences, grouped by key in ascending order."""

    def __init__(self, occurrences: np.ndarray):
        self._order = np.argsort(occurrences)
        sorted_keys = occurrences[self._order]
        offsets = find_run_boundaries(sorted_keys)
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.keys = sorted_keys[self._starts]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-occurrence values into one value per key."""
        return ufunc.reduceat(values[self._order], self._starts, dtype=values.dtype)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per occurrence, in the original order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(values, self.sizes)
        return expanded


class DocumentBlocks:
    """Documents with unique ids, materialized in blocks. A block's id is its first `doc_id`."""

    def __init__(
        self, documents: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ):
        self._table = materialize(
            documents.mapInArrow(partial(_serialize_blocks, BLOCK_BYTES), _BLOCK_SCHEMA)
        )
        stats_df = self._table.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes")))
        self._n_blocks, n_bytes = stats_df.first()
        self._ranges = max(
            get_shuffle_partitions(documents.sparkSession), ceil(n_bytes / BLOCK_BYTES)
        )
        # The corpus size in bytes is an upper bound on any key's count.
        self.count_type = np.promote_types(np.uint32, np.min_scalar_type(n_bytes))

    def tally(
        self, count_keys: Callable[[pa.Table], KeyCounts], key_type: type = np.uint64
    ) -> DataFrame:
        """Aggregate key counts across all blocks. Decode the result with `resolve_global_counts`.

        Where a false positive only costs time, 32-bit keys halve the shuffle size. Keys are
        compared within a hash range, so the collision rate is independent of corpus size. The
        `n_counted` column sums to the total count, and `n_distinct` to the number of keys with a
        nonzero count.
        """
        n_levels = ceil(log(max(self._n_blocks, 2), MAX_SENDERS))
        groups_per_level = [
            ceil(self._n_blocks ** (depth / n_levels))
            for depth in range(n_levels - 1, 0, -1)
        ]
        levels = [
            _AggregationLevel(n, ceil(self._ranges / n), np.uint64, self.count_type)
            for n in groups_per_level
        ]
        levels.append(_AggregationLevel(1, self._ranges, key_type, self.count_type))
        local_counts_df = self._table.mapInArrow(
            partial(_count_local_keys, count_keys, levels[0]), _LOCAL_COUNTS_SCHEMA
        )
        return _propagate_totals(local_counts_df, *levels)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        other_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other_df` on `block` and apply `func` to each cogroup."""
        cogrouped = self._table.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(_deserialize_block(block["rows"][0]), rows), schema
        )


def resolve_global_counts(
    local_counts: KeyCounts, deltas: pa.Table, count_type: np.dtype
) -> KeyCounts:
    """Return a block's keys with their global counts and minimum tags, given its `tally` rows."""
    deltas = deltas.sort_by("hash_range")
    counts = local_counts.counts + from_binary(deltas["elsewhere"], count_type)[
        0
    ].astype(np.int64)
    if local_counts.tags is None:
        return KeyCounts(local_counts.keys, counts)
    return KeyCounts(
        local_counts.keys,
        counts,
        local_counts.tags - from_binary(deltas["tag_drop"], np.uint32)[0],
    )


def _serialize_blocks(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in batches_by_size(batch["text"], max_bytes):
            rows = batch[row_slice]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write(rows)
            serialized = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {
                    "block": rows["doc_id"][:1],
                    "n_bytes": [rows.nbytes],
                    "rows": [serialized],
                }
            )


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_py(), options=options).read_all()


class _AggregationLevel(NamedTuple):
    """One level of the aggregation tree, with `n_teams` groups of source blocks per hash range."""

    n_teams: int
    n_ranges: int
    key_type: type
    count_type: np.dtype

    def send(self, block_id: pa.Int64Scalar, local_counts: KeyCounts) -> pa.Table:
        hash_ranges = scale_hashes(local_counts.keys, self.n_ranges)
        offsets = find_run_boundaries(hash_ranges)
        null_tags = pa.nulls(len(offsets) - 1, pa.binary())
        return pa.table(
            {
                "block": pa.repeat(block_id, len(offsets) - 1),
                "hash_range": hash_ranges[offsets[:-1]],
                "keys": to_binary(local_counts.keys.astype(self.key_type), offsets),
                "counts": to_binary(
                    local_counts.counts.astype(self.count_type), offsets
                ),
                "tags": (
                    null_tags
                    if local_counts.tags is None
                    else to_binary(local_counts.tags, offsets)
                ),
            }
        )


class _GroupAggregate:
    """The merged key counts of one group's source blocks."""

    def __init__(self, hop: _AggregationLevel, rows: pa.Table):
        self._rows = rows
        self._count_type = hop.count_type
        keys, self._bounds = from_binary(rows["keys"], hop.key_type)
        self._counts, _ = from_binary(rows["counts"], hop.count_type)
        self._tags, self._tag_bounds = from_binary(rows["tags"], np.uint32)
        self._groups = groups = KeyGroups(keys)
        min_tags = groups.reduce(np.minimum, self._tags) if len(self._tags) else None
        self.totals = KeyCounts(
            groups.keys, groups.reduce(np.add, self._counts), min_tags
        )

    def answers(self, parent_deltas: pa.Table | None = None) -> pa.Table:
        """Return deltas from each source's local values. They are mostly zero and compress well.

        A group that covers only part of the corpus needs `parent_deltas`, its rows of the next
        level's output.
        """
        if parent_deltas is None:
            _, counts, tags = self.totals
            n_counted = int(counts.sum())
            n_distinct = np.count_nonzero(counts)
        else:
            _, counts, tags = resolve_global_counts(
                self.totals, parent_deltas, self._count_type
            )
            n_counted, n_distinct = (
                parent_deltas[name].to_numpy().sum()
                for name in ("n_counted", "n_distinct")
            )
        count_deltas = (
            self._groups.spread(counts.astype(self._count_type)) - self._counts
        )
        tag_deltas = (
            self._tags if tags is None else self._tags - self._groups.spread(tags)
        )
        return pa.table(
            {
                "block": self._rows["block"],
                "hash_range": self._rows["hash_range"],
                "elsewhere": to_binary(count_deltas, self._bounds),
                "tag_drop": to_binary(tag_deltas, self._tag_bounds),
                "n_counted": np.pad([n_counted], (0, len(self._rows) - 1)),
                "n_distinct": np.pad([n_distinct], (0, len(self._rows) - 1)),
            }
        )


def _count_local_keys(
    count_keys: Callable[[pa.Table], KeyCounts],
    hop: _AggregationLevel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["rows"], strict=True):
            yield from hop.send(
                block_id, count_keys(_deserialize_block(serialized))
            ).to_batches()


def _propagate_totals(
    local_counts_df: DataFrame, hop: _AggregationLevel, *next_hops: _AggregationLevel
) -> DataFrame:
    salt = F.pmod(F.xxhash64("block"), F.lit(hop.n_teams))
    grouped = local_counts_df.withColumn(
        "pool", F.col("hash_range") * hop.n_teams + salt
    ).groupBy("pool")
    if not next_hops:
        return grouped.applyInArrow(
            lambda rows: _GroupAggregate(hop, rows).answers(), _GLOBAL_COUNTS_SCHEMA
        )
    partial_counts_df = grouped.applyInArrow(
        lambda rows: next_hops[0].send(
            rows["pool"][0], _GroupAggregate(hop, rows).totals
        ),
        _LOCAL_COUNTS_SCHEMA,
    )
    cogrouped = grouped.cogroup(
        _propagate_totals(partial_counts_df, *next_hops).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, deltas: _GroupAggregate(hop, rows).answers(deltas),
        _GLOBAL_COUNTS_SCHEMA,
    )
