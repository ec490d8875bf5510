"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest

from loadwright.llm import queries
from loadwright.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    build_training_strings,
)
from loadwright.session import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, read_stored_rows

NON_SECRET_SAMPLES = """
getElementsByTagNameAndClass internationalization_settings DEFAULT_CONNECTION_TIMEOUT_SECONDS
usr/local/share/applications SPDX-License-Identifier release-candidate-2024-notes
Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean org/licenses/by-nc/deed
------------------------------ ______________________________ order_000000000042_archive
""".split()


def base_spans(text, assign_group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [("assign", *m.span(assign_group)) for m in matches if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 12, "access": 18, "hex": 16}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def model(spark, small_folder):
    return RandomnessModel.train(
        build_training_strings(queries.read_corpus_table(spark, small_folder))
    )


def collect_detected_secrets(spark, model, texts):
    secrets_df = find_secrets(documents(spark, list(enumerate(texts))), model)
    return [
        row.secrets for row in secrets_df.orderBy("doc_id").select("secrets").collect()
    ]


def test_regex_patterns_handle_boundary_cases(spark, model):
    texts = [
        "é😀 API_KEY' : \"" + "a" * 16,
        "token=" + "z" * 11 + " Secret =" + "z" * 12,
        "token=token: " + "z" * 12,
        "to\u212aen=" + "z" * 12,
        "AKIA" + "A" * 13 + " AKIA" + "A" * 14,
        "f" * 15 + "F" + "f" * 16,
    ]
    detected_spans = [
        [s for s in spans if s.kind != "random"]
        for spans in collect_detected_secrets(spark, model, texts)
    ]
    assert detected_spans == list(map(base_spans, texts))
    assert detected_spans[0] == [("assign", 15, 31), ("hex", 15, 31)]
    assert list(map(len, detected_spans)) == [2, 1, 0, 0, 1, 1]


def test_detects_unseen_random_strings_and_ignores_ordinary_identifiers(spark, model):
    rng = random.Random(0)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [alphanumeric, alphanumeric + "+/", string.ascii_uppercase + "234567"]
    tokens = ["".join(rng.choices(a, k=rng.randint(24, 64))) for a in alphabets * 100]
    detected_spans = collect_detected_secrets(
        spark, model, [f"clé {token}." for token in tokens + NON_SECRET_SAMPLES]
    )
    exact_matches = [
        spans == [("random", 4, 4 + len(token))]
        for token, spans in zip(tokens, detected_spans)
    ]
    assert sum(exact_matches) >= 0.97 * len(tokens)
    assert [
        word
        for word, spans in zip(NON_SECRET_SAMPLES, detected_spans[len(tokens) :])
        if spans
    ] == []


def test_randomness_model_learns_from_training_labels(spark):
    samples = [("xy" * 50, True), ("ab" * 50, False), ("xx yy " * 50, False)]
    samples += [(None, True), ("ab" * 500, None), ("", False)]
    model = RandomnessModel.train(
        create_local_dataframe(spark, samples, "text string, is_random boolean")
    )
    assert collect_detected_secrets(spark, model, ["xy" * 10, "xx" * 10]) == [
        [("random", 0, 20)],
        [],
    ]


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark, model):
    rows = [*make_edge_case_rows(), (1, "word " * 400_000 + "9f3c7a1e5b0d4f8a2c6e1b7d")]
    docs_df = documents(spark, rows)
    secrets_df = find_secrets(docs_df, model)
    assert secrets_df.columns == docs_df.columns
    result_rows = secrets_df.select("doc_id", "secrets").collect()
    assert Counter(doc_id for doc_id, _ in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    trailing_spans = [(kind, 2_000_000, 2_000_024) for kind in ("hex", "random")]
    assert [row for row in result_rows if row.secrets] == [(1, trailing_spans)]


def test_query_reports_full_match_spans_but_filters_on_value(spark, tmp_path):
    texts = [
        "é😀 API_KEY' : \"" + "a" * 16,
        "token=AKIA" + "A" * 14,
        "password=" + "z" * 11,
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 0, 1, "assign:3:31,hex:15:31"),
        (1, 1, 1, 0, "assign:0:24,access:6:24"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    result_rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, (*id_and_counts, serialized_spans) in zip(
        result_rows, expected, strict=True
    ):
        assert row[:5] == (
            *id_and_counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == serialized_spans
        )


def test_query_reports_all_regex_spans_without_flagging_prose(spark, exported_folder):
    texts = dict(read_stored_rows(exported_folder))
    result_df = queries.secret_spans(spark, exported_folder)
    assert len(result_rows := result_df.collect()) == len(texts)
    for row in result_rows:
        spans = base_spans(texts[row.doc_id], assign_group=0)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        allowed_random_spans = {
            f"random:{start}:{end}" for _, start, end in base_spans(texts[row.doc_id])
        }
        assert [
            span
            for span in row.spans.split(",")
            if span and span not in allowed_random_spans
        ] == serialized_spans
    assert any("random" in row.spans for row in result_rows)
