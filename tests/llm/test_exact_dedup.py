import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm import queries, queries_sql
from loadwright.llm.cuckoo import CuckooFilter, RefCountedKeys
from loadwright.llm.exact_dedup import DigestIndex, find_exact_duplicates
from loadwright.session import create_local_dataframe
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)


def brute_force_exact_dedup(rows):
    texts = index_documents_by_id(rows)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(doc_id)
    result = []
    for content, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        result += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return sorted(result)


def generate_random_keys(rng, count):
    return np.unique(rng.integers(-(2**63), 2**63 - 1, count))


def test_filter_resizes_from_stored_keys_without_false_negatives():
    rng = np.random.default_rng(0)
    key_store = RefCountedKeys()
    expected = Counter()
    all_keys = generate_random_keys(rng, 60_000)
    for _ in range(12):
        added = np.unique(rng.choice(all_keys, 9000))
        hits = key_store.add(added, np.ones_like(added))
        assert hits[[expected[key] > 0 for key in added.tolist()]].all()
        expected.update(added.tolist())
        removed = np.unique(rng.choice(key_store.keys, 3000))
        key_store.remove(removed, np.ones_like(removed))
        expected.subtract(removed.tolist())
        assert (
            dict(zip(key_store.keys.tolist(), key_store.copies.tolist())) == +expected
        )
        assert key_store.filter.contains(key_store.keys).all()
        assert np.count_nonzero(key_store.filter.slots) == len(key_store.keys)
    assert len(key_store.keys) > key_store.filter.slots.size / 3
    assert (
        key_store.filter.contains(np.setdiff1d(all_keys, key_store.keys)).mean() < 0.001
    )


def test_delete_preserves_other_key_with_same_fingerprint():
    key_store = RefCountedKeys()
    counts = np.array([1])
    key_store.add(np.array([0]), counts)
    candidate_keys = np.arange(1, 3_000_000)
    colliding_key = candidate_keys[key_store.filter.contains(candidate_keys)][:1]
    assert key_store.add(colliding_key, counts).tolist() == [True]
    key_store.remove(np.array([0]), counts)
    assert (
        key_store.filter.contains(colliding_key).all()
        and key_store.keys.tolist() == colliding_key.tolist()
    )


def test_filter_reports_overflow_and_unknown_keys():
    assert not CuckooFilter().insert(np.arange(65))
    with pytest.raises(KeyError):
        CuckooFilter().delete(np.array([1]))


def test_edge_cases_and_skewed_group_match_brute_force_without_broadcast(
    spark, monkeypatch, small_keys_are_split
):
    monkeypatch.setattr("loadwright.llm.runtime.MAX_BROADCAST_ROWS", 0)
    rows = [
        (n, f"a{' ' * (n % 4)}b" if n % 3 == 0 else f"t{n % 400}") for n in range(900)
    ]
    rows += make_edge_case_rows()
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows))
    ) == brute_force_exact_dedup(rows)


def test_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "loadwright.llm.exact_dedup._key_of", lambda digest: F.crc32(digest) % 3
    )
    rows = [(n, f"text {n % 20}") for n in range(30)]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows))
    ) == brute_force_exact_dedup(rows)


def test_saved_index_matches_existing_documents_and_excludes_deleted_ones(
    spark, workspace
):
    initial_df = documents(
        spark, [(1, "gone"), (2, "twice"), (3, "twice"), (4, "other")]
    )
    index, _ = DigestIndex.empty(spark, 10).insert(initial_df)
    index.delete(create_local_dataframe(spark, [(1,), (2,), (99,)], "doc_id int")).save(
        workspace.path("ix")
    )
    index = DigestIndex.load(spark, workspace.path("ix"))
    assert sum(len(row["keys"]) for row in index.filters.collect()) == 2 * 8

    _, groups_df = index.insert(documents(spark, [(5, "gone"), (6, "twice")]))
    assert collect_sorted_rows(groups_df.select("doc_id", "keep_id")) == [
        (3, 3),
        (5, 5),
        (6, 3),
    ]
    with pytest.raises(ValueError, match="already holds"):
        index.insert(initial_df)


def test_query_matches_sql(spark, exported_folder):
    result_df = queries.exact_duplicate_groups(spark, exported_folder)
    assert collect_sorted_rows(result_df) == fetch_sql_rows(
        exported_folder, queries_sql.EXACT_DUPLICATE_GROUPS
    )
