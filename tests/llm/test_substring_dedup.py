import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.substring_dedup import remove_repeated_passages
from loadwright.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
)


def brute_force_substring_dedup(rows, min_length=50):
    seen, result = set(), []
    for doc_id, text in index_documents_by_id(rows).items():
        data = text.encode()
        windows = [data[n : n + min_length] for n in range(len(data) - min_length + 1)]
        removal_mask = bytearray(len(data))
        for n, window in enumerate(windows):
            if window in seen:
                removal_mask[n : n + min_length] = b"x" * min_length
        seen.update(windows)
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", removal_mask)],
                deduped,
            )
        )
    return result


def generate_edge_case_strings():
    rng, fibonacci = random.Random(0), [b"a", b"ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from (
        b"",
        b"\0" * 700,
        b"ab" * 400,
        bytes(range(256)),
        bytes(range(256))[::-1] * 3,
    )
    yield from fibonacci
    for size in (2, 3, 9, 60, 500, 2500):
        for alphabet_size in (2, 5, 256):
            yield bytes(rng.randrange(alphabet_size) for _ in range(size)) * rng.choice(
                (1, 2)
            )


def test_suffix_array_and_lcp_match_brute_force():
    for text in generate_edge_case_strings():
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        sorted_suffixes = [text[start:] for start in suffix_array]
        assert sorted_suffixes == sorted(text[start:] for start in range(len(text)))
        expected_lcp = [
            len(commonprefix(pair))
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]
        assert (
            compute_permuted_lcp(data, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def test_dedup_handles_edge_cases_and_passage_repeated_across_shards(
    spark, monkeypatch, small_blocks
):
    monkeypatch.setattr("loadwright.llm.substring_dedup.TEAMS_PER_PLAYOFF", 8)
    rng = random.Random(0)
    passage = generate_text(9, 60).replace("7", "é")
    texts = [
        generate_text(n, 3)
        + passage[rng.randrange(40) : -rng.randrange(1, 40)]
        + generate_text(n % 70, 5)
        for n in range(400)
    ]
    # Boundary cases: a repeat of exactly the minimum length, one a byte too short, one within a
    # single document, and one that only matches across a document boundary.
    min_length_text = generate_text(10, 20)[:50]
    split_text = generate_text(11, 20)[:60]
    texts += [
        min_length_text,
        f"<{min_length_text}>",
        f"[{min_length_text[:49]}]",
        generate_text(12, 20) * 3,
    ]
    texts += [split_text[:30], split_text[30:], split_text]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    assert collect_sorted_rows(result_df) == brute_force_substring_dedup(rows)


def test_dedup_with_custom_min_length(spark):
    rows = [(n, generate_text(n, 12, vocabulary=4)) for n in range(40)]
    result_df = remove_repeated_passages(documents(spark, rows), min_length=17)
    assert collect_sorted_rows(result_df) == brute_force_substring_dedup(rows, 17)


def test_rejects_min_length_below_limit(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_passages(documents(spark, []), min_length=7)


def test_repeated_passages_query_matches_brute_force(spark, small_folder):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            read_stored_rows(small_folder)
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, small_folder)) == expected
    )
