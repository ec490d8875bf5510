import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loadwright.llm import queries
from loadwright.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.support import uri_to_local_path


def compute_sequential_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(assignments, texts, n_shards, group_key_fn=None):
    """Assert that no group is split, slots are contiguous and loads match greedy assignment."""
    assert sorted(row.doc_id for row in assignments) == list(texts)
    sizes = Counter()
    group_shards = defaultdict(set)
    slots = defaultdict(list)
    loads = [0] * n_shards
    for row in assignments:
        assert row.size == len(texts[row.doc_id].encode()) + 1
        group = (group_key_fn or texts.get)(row.doc_id)
        sizes[group] += row.size
        group_shards[group].add(row.shard)
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(len(shards) == 1 for shards in group_shards.values())
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert loads == compute_sequential_shard_loads(sizes.values(), n_shards)


def test_batch_assignment_of_equal_sized_groups_matches_sequential_assignment():
    rng = random.Random(0)
    for n_shards in (1, 2, 7, 30):
        sizes = Counter(
            {rng.randrange(1, 500): rng.choice([1, 2, 9, 200]) for _ in range(25)}
        )
        heap = ShardLoadHeap(n_shards)
        loads = [0] * n_shards
        for size in sorted(sizes, reverse=True):
            for shard, group_count in heap.place(size, sizes[size]).items():
                loads[shard] += group_count * size
        assert loads == compute_sequential_shard_loads(sizes.elements(), n_shards)
    assert ShardLoadHeap(4).place(1, 10**12) == dict.fromkeys(range(4), 10**12 // 4)


def test_assign_shards_handles_edge_cases_and_skew_regardless_of_partitioning(spark):
    rows = [
        (n, "same" if n % 3 == 0 else generate_text(n, n % 5)) for n in range(900)
    ] + make_edge_case_rows()
    assignments = assign_shards(documents(spark, rows), 7).collect()
    assert_valid_shard_assignment(assignments, index_documents_by_id(rows), 7)
    assert sorted(assignments) == collect_sorted_rows(
        assign_shards(documents(spark, rows[::-1], 1), 7)
    )


def test_shards_with_custom_grouping_are_written_in_slot_order(spark, workspace):
    rows = [(n, generate_text(n, n)) for n in range(50)]
    docs_df = documents(spark, rows)
    assignment_df = assign_shards(
        docs_df, 3, group=F.nullif(F.col("doc_id") % 10, F.lit(0))
    )
    assignments = assignment_df.orderBy("shard", "slot").collect()
    assert_valid_shard_assignment(
        assignments, index_documents_by_id(rows), 3, lambda doc_id: doc_id % 10
    )

    write_shards(docs_df, assignment_df, workspace.path("shards"))
    files = sorted(
        uri_to_local_path(workspace.path("shards")).glob("shard=*/*.parquet")
    )
    written = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written == [dict(rows)[row.doc_id] for row in assignments]


def test_balanced_shards_query_balances_by_byte_size(spark, exported_folder):
    texts = index_documents_by_id(read_stored_rows(exported_folder))
    assignments = queries.balanced_shards(spark, exported_folder).collect()
    assert_valid_shard_assignment(assignments, texts, 8)
    assert all(
        row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in assignments
    )
