"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from loadwright.llm import queries, queries_sql
from loadwright.llm.automaton import UNKNOWN, Automaton
from loadwright.llm.decontamination import drop_contaminated, find_overlaps
from loadwright.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    fetch_sql_rows,
    tokenize_words,
)
from tests.support import get_executed_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    normalized_text = f" {' '.join(words)} "
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        for offset in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram = item_words[offset : offset + ngram_size]
            for match in re.finditer(
                f" (?={re.escape(' '.join(ngram))} )", normalized_text
            ):
                start = normalized_text.count(" ", 0, match.start())
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("n_patterns", "n_symbols"), [(0, 50), (5, 0), (1, 500), (60, 2000)]
)
def test_automaton_finds_nested_and_overlapping_patterns_across_lanes(
    n_patterns, n_symbols
):
    rng = np.random.default_rng(n_patterns)
    pattern_symbols = rng.integers(0, 3, 200)
    text = rng.integers(UNKNOWN, 3, n_symbols)
    starts = rng.integers(0, 190, n_patterns)
    lengths = rng.integers(1, 7, n_patterns)
    automaton = Automaton(pattern_symbols, starts, lengths)
    expected = {
        (offset + length - 1, final_state)
        for start, length, final_state in zip(starts, lengths, automaton.finals)
        for offset in range(n_symbols)
        if np.array_equal(
            text[offset : offset + length], pattern_symbols[start : start + length]
        )
    }
    assert sorted(zip(*automaton.matches(text))) == sorted(expected)


@pytest.mark.parametrize("automaton_bytes", [10_000, 100])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    items = [(n, generate_text(n, 4 + n % 5, vocabulary=4)) for n in range(12)]
    items += [(None, "one, two"), (20, "École"), (20, "École"), (21, None), (22, "?!")]
    rows = [
        (n, generate_text(100 + n, 30, vocabulary=4).replace(" w1", "-W1"))
        for n in range(60)
    ]
    rows += make_edge_case_rows()
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    docs_df = documents(spark, rows)
    overlaps = find_overlaps(
        docs_df, benchmark_df, window_words=5, automaton_bytes=automaton_bytes
    )
    assert overlaps.columns == docs_df.columns
    overlaps = overlaps.select("doc_id", "text", "overlap").collect()
    assert Counter(row[:2] for row in overlaps) == Counter(rows)
    for _, text, (n_words, passages, item_ids) in overlaps:
        matched_positions = [
            position for p in passages for position in range(p.first_word, p.end_word)
        ]
        assert (n_words, matched_positions, item_ids) == brute_force_contamination(
            text, items, 5
        )


def test_passage_offsets_index_original_text_for_questions_and_answers(spark):
    text = "😀 Déjà vu: WHAT is\n\n six  times seven?! Forty-two. Not forty twos."
    items = [(7, "What is six times seven", "forty two")]
    benchmark_df = create_local_dataframe(
        spark, items, "item_id int, question string, answer string"
    )
    overlaps_df = find_overlaps(
        documents(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    )
    [passage] = overlaps_df.first().overlap.passages
    assert (
        text[passage.start : passage.end] == "WHAT is\n\n six  times seven?! Forty-two"
    )


def test_matches_and_passages_do_not_cross_document_boundaries(spark):
    docs_df = create_local_dataframe(
        spark, enumerate(["x a", "b x", "a b", "a b"]), "doc_id long, text string"
    )
    overlaps_df = find_overlaps(
        docs_df.coalesce(1), create_local_dataframe(spark, [(1, "a b")], ITEMS_SCHEMA)
    )
    passage_ends_df = overlaps_df.select("doc_id", "overlap.passages.end_word")
    assert collect_sorted_rows(passage_ends_df) == [
        (0, []),
        (1, []),
        (2, [2]),
        (3, [2]),
    ]


def test_multi_megabyte_benchmark_uses_single_scan(spark):
    items = [(n, generate_text(n, 50)) for n in range(10_000)]
    docs_df = documents(
        spark, [(1, f"so {items[9876][1]}"), (2, generate_text(-(10**6), 500))]
    )
    overlaps_df = find_overlaps(
        docs_df, create_local_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert "FileScan" not in get_executed_plan(overlaps_df)
    assert collect_sorted_rows(overlaps_df.select("doc_id", "overlap.item_ids")) == [
        (1, ["9876"]),
        (2, []),
    ]


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (None, None)], partitions=1)
    assert (
        drop_contaminated(
            docs_df, create_local_dataframe(spark, [], ITEMS_SCHEMA)
        ).collect()
        == docs_df.collect()
    )


def test_query_matches_sql_with_single_scan_and_no_shuffle(spark, exported_folder):
    result_df = queries.benchmark_overlaps(spark, exported_folder)
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    rows = collect_sorted_rows(result_df)
    assert rows == fetch_sql_rows(exported_folder, queries_sql.BENCHMARK_OVERLAPS)
    assert any(row[-1] for row in rows)
