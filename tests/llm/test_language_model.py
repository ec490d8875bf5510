import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadwright.llm import queries, queries_sql
from loadwright.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    tokenize_words,
)

START, END = " ", ""


def extract_trigrams(text):
    tokens = [START, START, *tokenize_words(text), END]
    return [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]


class ReferenceTrigramModel:
    """Dictionary-backed trigram model that uses the given interpolation weights."""

    def __init__(self, texts, weights):
        self.grams = Counter(
            g[n:] for text in texts for g in extract_trigrams(text) for n in range(3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]
        self.weights = weights

    def probability(self, trigram):
        estimates = [1 / (len(self.vocabulary) + 1)]
        bucket = 0
        for context_length in range(3):
            ngram = trigram[2 - context_length :]
            context_count = self.contexts[ngram[:-1]]
            estimates.append(
                self.grams[ngram] / context_count if context_count else estimates[-1]
            )
            bucket = (
                64 * context_length + context_count.bit_length()
                if context_count and context_length
                else bucket
            )
        return self.weights[bucket] @ estimates


def generate_markov_text(seed):
    """Generate text in which most words are determined by the previous two."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(40):
        word_ids.append(
            sum(word_ids[-2:]) % 12 if rng.random() < 0.9 else rng.randrange(12)
        )
    return " ".join(f"N{word_id}" for word_id in word_ids)


def test_edge_case_scores_match_normalized_reference_model(spark, small_blocks):
    rows = [(n, generate_markov_text(n)) for n in range(300)] + make_edge_case_rows()
    texts = index_documents_by_id(rows)
    corpus = score_documents(documents(spark, rows), F.col("doc_id") % 5 != 0)
    reference = ReferenceTrigramModel(
        [text for doc_id, text in texts.items() if doc_id % 5], corpus.weights
    )
    assert (corpus.train_tokens, corpus.vocabulary) == (
        reference.contexts[()],
        len(reference.vocabulary),
    )

    scores = {row.doc_id: row for row in corpus.scores.collect()}
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = sum(
            log10(reference.probability(trigram)) for trigram in extract_trigrams(text)
        )
        assert scores[doc_id].score == pytest.approx(expected)
    for context in [
        (START, START),
        (START, "n1"),
        ("n1", "n2"),
        ("new", "n2"),
        ("new", "new"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.vocabulary, "new"]
        )
        assert total == pytest.approx(1)
    held_out = [scores[doc_id] for doc_id in range(0, 300, 5)]
    assert sum(row.score for row in held_out) > 0.3 * sum(
        row.base_score for row in held_out
    )


def test_weights_fitted_on_held_out_counts_do_not_overfit_noise(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(str(rng.randrange(60)) for _ in range(100))) for n in range(60)
    ]
    weights = score_documents(documents(spark, rows), F.lit(True)).weights
    singleton_context_weights = weights[2 * 64 + 1]
    assert singleton_context_weights[3] < 0.05


def test_expectation_maximization_recovers_weights_per_bucket():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    true_weights = np.array([[0.25, 0.75], [0.6, 0.4]])
    counts = 1e6 * (true_weights @ components).ravel()
    fitted_weights = fit_mixture_weights(
        np.repeat([0, 1], 3), np.tile(components, 2), counts, 3
    )
    assert fitted_weights == pytest.approx(
        np.vstack([true_weights, [0.5, 0.5]]), abs=1e-3
    )


def test_empty_training_set_assigns_probability_one_to_every_token(spark):
    corpus = score_documents(documents(spark, [(1, "a b")]), F.lit(None), order=1)
    assert corpus.scores.collect() == [(1, False, 3, 0, 0.0, 0.0)]


def test_query_matches_sql_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, exported_folder
):
    rows = collect_sorted_rows(queries.language_model_scores(spark, exported_folder))
    ids = [row[0] for row in rows]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    expected = fetch_sql_rows(
        exported_folder, queries_sql.ADD_ONE_UNIGRAM_SCORES, folds=folds
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx([row[5] for row in expected])
    baseline_score, interpolated_score = np.sum(
        [row[5:] for row in rows if row[1]], axis=0
    )
    assert interpolated_score > baseline_score
