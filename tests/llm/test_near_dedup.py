import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import near_dedup, queries
from loadwright.llm.components import EDGE_SCHEMA, find_connected_components
from loadwright.llm.near_dedup import find_near_duplicates
from loadwright.llm.parity_sketch import (
    ShingleHashSets,
    JaccardSimilarity,
    hamming_distances,
)
from loadwright.llm.runtime import Steps
from loadwright.session import create_local_dataframe
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    tokenize_words,
)
from tests.support import bag


def shingles(text, size=5):
    words = tokenize_words(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def build_shingle_sets(rows, shingle_size):
    return {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in index_documents_by_id(rows).items()
    }


def find_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield left_id, right_id


def brute_force_near_dedup(rows, shingle_size=5, threshold_percent=75):
    shingle_sets = build_shingle_sets(rows, shingle_size)
    component_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in find_similar_pairs(shingle_sets, threshold_percent):
        min_label, max_label = sorted(
            (component_by_id[left_id], component_by_id[right_id])
        )
        component_by_id = {
            n: min_label if c == max_label else c for n, c in component_by_id.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_by_id[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build edited copies above and below the threshold, sliding-window texts and a common passage."""
    rng = random.Random(0)
    passage = generate_text(5, 60)
    stream = generate_text(6, 400).split()
    texts = [
        apply_random_edits(rng, generate_text(4, 110), rng.randrange(1, 6))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(
            rng, generate_text(n % 30, 8 + 5 * (n % 30)), rng.randrange(3)
        )
        for n in range(120)
    ]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randrange(1, 40))}" for n in range(80)
    ]
    texts += [" ".join(stream[start : start + 60]) for start in range(0, 320, 8)]
    texts += [
        generate_text(7, 7),
        generate_text(7, 8),
        generate_text(8, 6),
        generate_text(8, 7),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_sets_at_threshold_share_a_key_after_prefix_filtering(percent):
    rng, similarity, texts = (
        random.Random(percent),
        JaccardSimilarity(1, Fraction(percent, 100)),
        [],
    )
    for pair in range(3000):
        union = [
            f"{pair}.{n}"
            for n in range(rng.choice([1, 2, 3, 4, 5, 8, 33, 42, 70, 130]))
        ]
        n_differing = len(union) * (100 - percent) // 100
        n_left_only = rng.choice([0, n_differing // 2])
        texts += [union[: len(union) - n_differing + n_left_only], union[n_left_only:]]
    parts = ShingleHashSets.of(pa.array(map(" ".join, texts)), 1).parts(similarity)
    keys_by_sketch = [[] for _ in parts.texts]
    prefix_keys = [set() for _ in texts]
    for sketch_index, key in zip(parts.sketches.tolist(), parts.keys.tolist()):
        keys_by_sketch[sketch_index].append(key)
    key_counts = dict(
        zip(*(values.tolist() for values in np.unique(parts.keys, return_counts=True)))
    )
    for keys, text_index, n_prunable in zip(keys_by_sketch, parts.texts, parts.spare):
        prefix_keys[text_index].update(
            sorted(keys, key=lambda key: (key_counts[key], key))[
                : len(keys) - n_prunable
            ]
        )
    assert all(left & right for left, right in zip(prefix_keys[::2], prefix_keys[1::2]))


def test_hamming_distance_is_close_lower_bound_on_symmetric_difference():
    texts = [text for _, text in make_edge_case_corpus()]
    sketches = ShingleHashSets.of(pa.array(texts), 5).folded()
    distances = hamming_distances(sketches[0], sketches)
    differences = np.array([len(shingles(texts[0]) ^ shingles(text)) for text in texts])
    assert (
        distances <= differences
    ).all() and distances.sum() > 0.8 * differences.sum()


def test_edge_cases_match_brute_force_with_many_small_tiles(spark, small_blocks):
    rows = make_edge_case_corpus() + make_edge_case_rows()
    result_df = find_near_duplicates(documents(spark, rows), slice_bytes=20_000)
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_reach_returns_max_set_size_meeting_threshold(percent):
    similarity = JaccardSimilarity(5, Fraction(percent, 100))
    for size in range(1, 40):
        for overlap in range(1, size + 1):
            other_sizes = np.arange(overlap, 200)
            is_similar = 100 * overlap >= percent * (size + other_sizes - overlap)
            assert np.array_equal(
                is_similar, other_sizes <= similarity.reach(size, overlap)
            )


def test_pages_sharing_a_template_skip_pairwise_comparison(
    spark, monkeypatch, small_blocks
):
    # First-template pages never match; some second-template pages connect only via the template-only page.
    texts = [
        f"{generate_text(20, 100)} {generate_text(1000 + n, 18 + n % 8)}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text(21, 80)} {generate_text(2000 + n, 16 + n % 16)}"
        for n in range(300)
    ]
    rows = list(enumerate([*texts, generate_text(21, 80)]))
    original_open_tiles = near_dedup._open_tiles
    compared_ids = set()

    def spy_open_tiles(*args):
        tiles_df = original_open_tiles(*args)
        compared_ids.update(bag(tiles_df, "doc_id"))
        return tiles_df

    monkeypatch.setattr(near_dedup, "_open_tiles", spy_open_tiles)
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), slice_bytes=4000)
    )
    assert actual == brute_force_near_dedup(rows)
    component_sizes = Counter(component for *_, component in actual)
    singleton_ids = {doc_id for doc_id, size in component_sizes.items() if size == 1}
    # Pages with the same first word after the template share an additional shingle.
    next_words = [text.split()[100 if n < 300 else 80] for n, text in enumerate(texts)]
    same_next_word_ids = {
        n for n, word in enumerate(next_words) if next_words.count(word) > 1
    }
    assert (
        len(same_next_word_ids) < 100
        and 400 < len(singleton_ids) < 450
        and singleton_ids & compared_ids <= same_next_word_ids
    )


def test_pruning_all_unresolved_clusters_preserves_edges(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWDED_SLICES", 0)
    rows = make_edge_case_corpus() + make_edge_case_rows()
    result_df = find_near_duplicates(
        documents(spark, rows), slice_bytes=20_000, count_links=True
    )
    edge_counts = Counter(
        chain.from_iterable(find_similar_pairs(build_shingle_sets(rows, 5), 75))
    )
    assert collect_sorted_rows(result_df) == [
        (*row, edge_counts[row[0]]) for row in brute_force_near_dedup(rows)
    ]


def test_custom_shingle_size_and_threshold(spark):
    rows = [(n, generate_text(n, 3 + n % 9, vocabulary=6)) for n in range(150)]
    result_df = find_near_duplicates(
        documents(spark, rows), shingle_words=2, threshold=0.6
    )
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(rows, 2, 60)


@pytest.mark.parametrize(("size", "percent"), [(5, 75), (2, 60)])
def test_counts_each_edge_once_including_exact_duplicates(spark, size, percent):
    rows = make_edge_case_corpus()
    rows += [(1000 + n, rows[n % 25][1]) for n in range(60)] + make_edge_case_rows()
    result_df = find_near_duplicates(
        documents(spark, rows), size, percent / 100, 20_000, count_links=True
    )
    edge_counts = Counter(
        chain.from_iterable(find_similar_pairs(build_shingle_sets(rows, size), percent))
    )
    expected = [
        (*row, edge_counts[row[0]])
        for row in brute_force_near_dedup(rows, size, percent)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_empty_input_produces_no_edge_counts(spark):
    result_df = find_near_duplicates(documents(spark, []), count_links=True)
    assert result_df.columns[-1] == "n_links" and result_df.isEmpty()


def test_query_matches_brute_force(spark, small_folder):
    result_df = queries.near_duplicate_components(spark, small_folder)
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(
        read_stored_rows(small_folder)
    )


def test_connected_components_of_path_and_star_graphs_spanning_multiple_tasks(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    star_leaves = range(100, 200)
    edges = [*map(sorted, pairwise(path_nodes)), *((leaf, 200) for leaf in star_leaves)]
    with Steps(spark) as steps:
        materialized_edges = steps.temporary(
            create_local_dataframe(spark, [edge[::-1] for edge in edges], EDGE_SCHEMA)
        )
        actual = dict(
            find_connected_components(
                materialized_edges, steps, links_per_task=60
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 201), 100
    )
