"""Exact deduplication using a sharded cuckoo-filter index of document digests.

Texts are duplicates if they are identical after removing whitespace. Only 8-byte keys are shuffled
to the filters. A document with no filter hit is unique and is never compared. The remaining
candidates are bucketed by key and compared by full content, so neither false positives nor key
collisions can group different texts together.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter, RefCountedKeys
from loadwright.llm.documents import select_document_texts, exclude_ids
from loadwright.llm.runtime import Steps, look_up
from loadwright.llm.words import WHITE_SPACE
from loadwright.operators.skew import salted_join
from loadwright.session import create_local_dataframe, get_shuffle_partitions
from loadwright.tables.partitions import build_partition_filter, get_partitions

KEYS_PER_SHARD = 1_000_000
# Number of insert batches per shard. Each batch is probed against all previously inserted keys.
_PORTIONS = 16

_FILTER_SCHEMA = "shard long, slots binary, keys binary, copies binary"
_ENTRY_SCHEMA = (
    "doc_id long, n_chars int, content string, text_sha256 string, key long, shard long"
)


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id.
    Null, empty and blank texts are all equal. Rows with a null id are dropped, rows with the same
    id count as one document, and other columns are ignored.
    """
    index = DigestIndex.empty(documents.sparkSession, documents.count())
    _, groups = index.insert(documents)
    return groups


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, preserving all columns."""
    return exclude_ids(
        documents, find_exact_duplicates(documents).filter(~F.col("kept"))
    )


@dataclass(frozen=True)
class DigestIndex:
    """A document index with one filter and its keys per shard, and one entry per document.

    The index is immutable. Updates return a new index, so a failed job loses no data.
    """

    n_shards: int
    filters: DataFrame
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> Self:
        """Create an empty index. The estimate only sets the shard count; filters grow on overflow."""
        n_shards = max(
            get_shuffle_partitions(spark), ceil(expected_documents / KEYS_PER_SHARD)
        )
        return cls(
            n_shards,
            create_local_dataframe(spark, [], _FILTER_SCHEMA),
            create_local_dataframe(spark, [], _ENTRY_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        n_shards = spark.read.parquet(f"{path}/layout").first()["n_shards"]
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        return cls(
            n_shards,
            filters,
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, which cannot be loaded until the write completes.

        Entries are partitioned by shard, so later inserts read content only from shards with hits.
        """
        self.filters.write.parquet(f"{path}/filters")
        writer = self.entries.hint("rebalance", "shard").write.partitionBy("shard")
        writer.parquet(f"{path}/entries")
        layout = create_local_dataframe(
            self.filters.sparkSession, [(self.n_shards,)], "n_shards long"
        )
        layout.write.parquet(f"{path}/layout")

    def insert(self, documents: DataFrame) -> tuple[Self, DataFrame]:
        """Insert new documents and return the updated index and their duplicate groups.

        The groups have the same columns as `find_exact_duplicates` and cover the new documents and
        any existing ones that share their keys. An id that is already indexed raises ValueError;
        delete that document first.
        """
        with Steps(documents.sparkSession) as steps:
            shard = F.pmod("key", F.lit(self.n_shards))
            new_entries = steps.lasting(
                _build_index_entries(documents).withColumn("shard", shard)
            )
            if not self.entries.join(new_entries, "doc_id", "left_semi").isEmpty():
                raise ValueError("the index already holds some of these ids")
            shards = steps.lasting(
                self._by_shard(
                    new_entries, _insert_keys, f"{_FILTER_SCHEMA}, hits array<long>"
                )
            )
            entries = self.entries.unionByName(new_entries)
            hits = shards.select(F.explode("hits").alias("key"))
            hit_partitions = get_partitions(
                shards.filter(F.size("hits") > 0), ["shard"]
            )
            hit_shard_entries = entries.filter(
                build_partition_filter(["shard"], hit_partitions)
            )
            candidates = steps.temporary(
                look_up(hit_shard_entries, hits, "key", "left_semi")
            )
            verified = steps.lasting(_verify_candidates(candidates, steps))
        unique = look_up(new_entries.drop("content"), hits, "key", "left_anti").select(
            "doc_id",
            F.col("doc_id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"),
            "text_sha256",
        )
        updated_index = replace(self, filters=shards.drop("hits"), entries=entries)
        return updated_index, verified.unionByName(unique)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Return an index without the documents listed in `doc_id`. Unknown ids are ignored."""
        with Steps(doc_ids.sparkSession) as steps:
            ids = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id"))
            ids = steps.lasting(ids.distinct())
            deleted_entries = look_up(
                self.entries.drop("content"), ids, "doc_id", "left_semi"
            )
            filters = steps.lasting(
                self._by_shard(deleted_entries, _delete_keys, _FILTER_SCHEMA)
            )
        remaining_entries = look_up(self.entries, ids, "doc_id", "left_anti")
        return replace(self, filters=filters, entries=remaining_entries)

    def _by_shard(
        self, entries: DataFrame, update_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply `update_fn` to each shard and its keys, pre-aggregated into counts per task."""
        key_counts = entries.groupBy(
            "shard", "key", F.spark_partition_id().alias("task")
        ).count()
        cogrouped = self.filters.groupBy("shard").cogroup(key_counts.groupBy("shard"))
        return cogrouped.applyInArrow(update_fn, schema)


def _build_index_entries(documents: DataFrame) -> DataFrame:
    content = F.col("text")
    for char in WHITE_SPACE:
        content = F.replace(content, F.lit(char))
    return (
        select_document_texts(documents)
        .select(
            "doc_id", F.char_length("text").alias("n_chars"), content.alias("content")
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", _key_of("text_sha256"))
    )


def _key_of(digest_column: str) -> Column:
    return F.xxhash64(digest_column)


def _verify_candidates(candidates: DataFrame, steps: Steps) -> DataFrame:
    """Group candidates by key and full content. Each task pre-aggregates a group to one row."""
    sort_key = F.struct(-F.col("n_chars"), "doc_id")
    groups = candidates.groupBy("key", "content").agg(
        F.min_by("doc_id", sort_key).alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    members = salted_join(candidates, steps.temporary(groups), ["key", "content"])
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _insert_keys(shard: tuple, stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    state, hits = _deserialize_shard(stored), []
    arrivals = arrivals.sort_by([("task", "ascending"), ("key", "ascending")])
    keys = arrivals["key"].to_numpy()
    counts = arrivals["count"].to_numpy()
    for batch in np.array_split(np.arange(len(keys)), _PORTIONS):
        distinct_keys, inverse = np.unique(keys[batch], return_inverse=True)
        batch_counts = np.bincount(inverse, counts[batch]).astype(np.int64)
        # Keys duplicated within the same batch also count as hits.
        hits.append(
            distinct_keys[state.add(distinct_keys, batch_counts) | (batch_counts > 1)]
        )
    return _serialize_shard(shard, state).append_column(
        "hits", pa.array([np.unique(np.concatenate(hits))])
    )


def _delete_keys(shard: tuple, stored: pa.Table, leaving: pa.Table) -> pa.Table:
    state = _deserialize_shard(stored)
    state.remove(leaving["key"].to_numpy(), leaving["count"].to_numpy())
    return _serialize_shard(shard, state)


def _deserialize_shard(stored: pa.Table) -> RefCountedKeys:
    if not len(stored):
        return RefCountedKeys()
    slots, keys, counts = (
        np.frombuffer(stored[name][0].as_py(), dtype).copy()
        for name, dtype in (
            ("slots", np.uint16),
            ("keys", np.int64),
            ("copies", np.int64),
        )
    )
    return RefCountedKeys(
        CuckooFilter(slots.reshape(-1, SLOTS_PER_BUCKET)), keys, counts
    )


def _serialize_shard(shard: tuple, state: RefCountedKeys) -> pa.Table:
    arrays = {"slots": state.filter.slots, "keys": state.keys, "copies": state.copies}
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"shard": [shard[0].as_py()], **packed})
