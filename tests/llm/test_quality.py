from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import queries
from loadwright.llm.byte_cnn import CHUNK, FILTER_WIDTH, ByteCNN, chunk_texts
from loadwright.llm.quality import MIN_SCORE, train_classifier, with_quality_score
from loadwright.session import create_local_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_random_network():
    rng = np.random.default_rng(0)
    return ByteCNN(
        *(rng.normal(0, 0.2, param.shape) for param in ByteCNN.untrained(rng))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = make_random_network()
    labels = np.array([0.0, 1.0, 1.0])
    chunks = rng.integers(0, 257, (6, CHUNK))
    _, gradient = network.loss_and_gradient(chunks, labels)
    for name, param_gradient in gradient._asdict().items():
        step = 1e-7 * rng.normal(size=param_gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        loss_delta = (
            network_plus.loss_and_gradient(chunks, labels)[0]
            - network_minus.loss_and_gradient(chunks, labels)[0]
        )
        assert loss_delta / 2 == pytest.approx((param_gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("length", [0, 3, CHUNK, CHUNK + 1, 2 * CHUNK, 5000])
def test_chunks_cover_all_filter_positions_without_crossing_text_boundaries(length):
    def extract_windows(data):
        return {data[n : n + FILTER_WIDTH] for n in range(len(data) - FILTER_WIDTH + 1)}

    text = np.random.default_rng(0).bytes(length)
    chunks, counts = chunk_texts(pa.array([text, b"another text"]))
    first_text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[: counts[0]]
    ]
    assert first_text_chunks and set().union(
        *map(extract_windows, first_text_chunks)
    ) == extract_windows(text)


def test_edge_case_rows_are_scored_independently_on_full_text(spark):
    docs_df = documents(spark, make_edge_case_rows())
    network = make_random_network()
    scored_df = with_quality_score(docs_df, network)
    assert scored_df.columns == docs_df.columns
    rows = scored_df.select("doc_id", "text", "score").collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    for _, text, score in rows:
        assert (
            0 < score == pytest.approx(network.probabilities(pa.array([text or ""]))[0])
        )
    assert (
        len(
            set(
                network.probabilities(
                    pa.array(["x" * 9000 + suffix for suffix in "xy"])
                )
            )
        )
        == 2
    )


def test_training_is_deterministic_with_edge_case_labels_and_row_limit(spark):
    # Texts with exclamation marks are deliberately corrupted.
    rows = [
        (n, generate_text(n, 40).replace(" ", "!! " if n % 2 else " "))
        for n in range(60)
    ]
    labels = [(n, 1 - n % 2) for n in range(40)]
    labels += [(0, 1), (0, 0), (1, None), (None, 1), (77777, 0), (9000, 0), (9013, 1)]
    first_network, second_network = (
        train_classifier(
            documents(spark, (rows + make_edge_case_rows())[::order], partitions),
            create_local_dataframe(spark, labels[::order], LABELS_SCHEMA),
            rows_per_label=15,
            steps=60,
        )
        for order, partitions in ((1, 3), (-1, 1))
    )
    assert all(map(np.array_equal, first_network, second_network))
    held_out_scores = first_network.probabilities(
        pa.array([text for _, text in rows[40:]])
    )
    assert (held_out_scores >= MIN_SCORE).tolist() == [True, False] * 10


@pytest.mark.parametrize(("labels", "accepts"), [([], True), ([(1, 0)], False)])
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, accepts):
    network = train_classifier(
        documents(spark, [(1, "a")]),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert (network.probabilities(pa.array(["", "any"])) >= MIN_SCORE).tolist() == [
        accepts
    ] * 2


def test_query_predicts_held_out_labels(spark, exported_folder):
    labels = dict(read_stored_rows(exported_folder, "labels", ("doc_id", "quality")))
    rows = queries.quality_scores(spark, exported_folder).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.97 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.85 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )
