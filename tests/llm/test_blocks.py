from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadwright.llm.blocks import (
    DocumentBlocks,
    KeyCounts,
    KeyGroups,
    resolve_global_counts,
)
from loadwright.llm.documents import select_document_texts
from loadwright.llm.runtime import Steps
from loadwright.llm.words import Words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)


def test_word_hashes_match_iff_words_are_equal():
    texts = [text for _, text in make_edge_case_rows()]
    texts += [
        f"{'a' * length} {'a' * length}\0 {'A' * length}b" for length in range(1, 70)
    ]
    hashes = Words.of(pa.array(texts)).hashes().tolist()
    words = [word for text in texts for word in tokenize_words(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize("max_senders", [1000, 3])
def test_blocks_resolve_global_counts_with_single_or_multi_stage_shuffle(
    spark, monkeypatch, small_blocks, max_senders
):
    monkeypatch.setattr("loadwright.llm.blocks.MAX_SENDERS", max_senders)
    rows = [(n, f"common {generate_text(n, 200, vocabulary=9000)}") for n in range(200)]

    def count_words(block):
        words = Words.of(block["text"])
        groups = KeyGroups(words.hashes())
        doc_ids = np.repeat(
            block["doc_id"].to_numpy().astype(np.uint32), np.diff(words.bounds)
        )
        return groups, KeyCounts(
            groups.keys, groups.sizes, groups.reduce(np.minimum, doc_ids)
        )

    def get_word_stats(block, global_counts):
        groups, local_counts = count_words(block)
        _, counts, first_ids = resolve_global_counts(
            local_counts, global_counts, np.uint32
        )
        words = " ".join(block["text"].to_pylist()).split()
        word_stats = [
            groups.spread(values.astype(np.int64)) for values in (counts, first_ids)
        ]
        return pa.table([words, *word_stats], ["word", "n", "first"])

    with Steps(spark) as steps:
        blocks = DocumentBlocks(
            select_document_texts(documents(spark, rows)), steps.temporary
        )
        counts_df = steps.temporary(
            blocks.tally(lambda block: count_words(block)[1], np.uint32)
        )
        actual = blocks.apply(
            get_word_stats, counts_df, "word string, n long, first long"
        ).distinct()
        totals = counts_df.agg(F.sum("n_counted"), F.sum("n_distinct")).first()
        actual = set(map(tuple, actual.collect()))
    expected_counts = Counter(word for _, text in rows for word in text.split())
    expected_first_ids = {
        word: doc_id for doc_id, text in reversed(rows) for word in text.split()
    }
    assert actual == {
        (word, n, expected_first_ids[word]) for word, n in expected_counts.items()
    }
    assert totals == (expected_counts.total(), len(expected_counts))
