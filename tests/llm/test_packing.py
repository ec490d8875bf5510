import os
import random
import zlib
from collections import defaultdict
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadwright.llm import queries
from loadwright.llm.packing import assemble_sequences, best_two_fit, pack
from loadwright.llm.tokenizing import CachingEncoder, tokenize
from loadwright.session import create_local_dataframe
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def compute_expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = {}
    for doc_id, text in index_documents_by_id(rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            pieces[doc_id, piece_index, start] = token_ids[
                start : start + max_tokens
            ].tobytes()
    return pieces


def validate_and_count_sequence_tokens(pieces):
    """Assert that pieces are contiguous and return the token count of each sequence."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


def test_best_two_fit_replaces_smallest_piece_with_tighter_fitting_pair():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = best_two_fit(lengths, 10)
    assert [[lengths[item] for item in items] for items in bins] == [
        [4, 3, 3],
        [4, 3, 3],
    ]


def test_packing_is_valid_and_uses_fewer_total_bins_than_first_fit_decreasing():
    rng = random.Random(0)
    n_bins = 0
    n_greedy_bins = 0
    for _ in range(60):
        min_length = rng.choice([1, 15, 25])
        lengths = [
            rng.randint(min_length, rng.choice([50, 100]))
            for _ in range(rng.randrange(200))
        ]
        bins, loads = best_two_fit(lengths, 100), []
        assert sorted(chain(*bins)) == list(range(len(lengths)))
        assert all(0 < sum(lengths[item] for item in items) <= 100 for items in bins)
        for length in sorted(lengths, reverse=True):
            bin_index = next(
                (n for n, load in enumerate(loads) if load + length <= 100), len(loads)
            )
            loads[bin_index : bin_index + 1] = [
                sum(loads[bin_index : bin_index + 1]) + length
            ]
        n_bins = n_bins + len(bins)
        n_greedy_bins = n_greedy_bins + len(loads)
    assert n_bins < n_greedy_bins


@pytest.mark.parametrize(
    ("name", "by_words"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_regardless_of_cache_state(
    monkeypatch, name, by_words
):
    monkeypatch.setattr("loadwright.llm.tokenizing.REMEMBERED_WORDS", 3000)
    rng = random.Random(0)
    symbols = [
        *"aZ's1.,! \t\n\v\f\r\x00\x1c\x85\u00a0\u2003\u0301Σİß日😀",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(40))) for _ in range(2000)]
    latin_chars = [*map(chr, range(0x21, 0x100)), *"aeE.,! " * 40]
    texts += ["".join(rng.choices(latin_chars, k=60)) for _ in range(1000)] + [
        "<|ENDOFTEXT|> \x01"
    ]
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for batch_slice in (
        slice(900),
        slice(600, 1500),
        slice(100),
        slice(100),
        slice(None),
    ):
        [(_, token_ids, offsets)] = encoder.encode(pa.array(texts[batch_slice]))
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected[batch_slice]
    assert encoder.ignores_white_space == encoder.folds_plain_words == by_words


def test_edge_case_documents_round_trip_across_multiple_pools(spark):
    boundary_rows = [(500, "a " * 255), (501, "a " * 256), (502, "a " * 511)]
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(500)]
        + boundary_rows
        + make_edge_case_rows()
    )
    pieces_df = tokenize(
        documents(spark, rows), get_tokenizer_path(), end_id=1, max_tokens=256
    )
    packed_df = pack(
        pieces_df.withColumn("offset", pieces_df.ids), 256, sequences_per_pool=1000
    )
    packed_rows = packed_df.collect()
    assert {
        (p.doc_id, p.piece, p.start): p.ids for p in packed_rows
    } == compute_expected_pieces(rows, 256)
    assert max(validate_and_count_sequence_tokens(packed_rows)) == 256

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in packed_rows
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_query_packs_all_pieces_with_near_optimal_sequence_count(
    spark, exported_folder
):
    packed_rows = queries.packed_pieces(spark, exported_folder).collect()
    expected = compute_expected_pieces(read_stored_rows(exported_folder), 4096)
    assert sorted(piece[:5] for piece in packed_rows) == [
        (*key, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for key, token_bytes in expected.items()
    ]
    token_counts = validate_and_count_sequence_tokens(packed_rows)
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= ceil(sum(token_counts) / 4096) + 1
    )
