"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov chains are trained on labelled strings: one on random strings and one on
ordinary identifiers. A long token is flagged when it is much more likely under the random model,
regardless of its prefix or the variable it is assigned to.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    find_marked_runs,
    concat_ranges,
)
from loadwright.llm.documents import (
    select_document_texts,
    deterministic_sample,
    text_or_empty,
)
from loadwright.llm.runtime import ship_library
from loadwright.llm.words import batches_by_size, code_point_offsets
from loadwright.operators.bounded import collect_bounded

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

MIN_TOKEN_LENGTH = 20
MIN_BITS_PER_CHARACTER = 1.0
SAMPLE_DOCUMENTS = 200

# Token characters, grouped into the classes used to smooth unseen transitions.
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CLASSES)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CLASSES)), [len(chars) for chars in _CLASSES]
)
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) for byte in range(256)], np.int8)
_CLASS_SMOOTHING_WEIGHT = 0.5
_BATCH_BYTES = 1 << 20
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each character bigram."""

    log_ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame) -> Self:
        """Fit the model on bigram counts from `(text, is_random)` rows, skipping rows with nulls."""
        bigrams = F.regexp_extract_all(
            "text", F.lit(f"(?=([{re.escape(ALPHABET)}]{{2}}))")
        )
        transitions = samples.select(
            "is_random", F.explode(bigrams).alias("pair")
        ).dropna()
        counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
        for is_random, bigram, n in collect_bounded(
            transitions.groupBy("is_random", "pair").count()
        ):
            counts[
                int(is_random), ALPHABET.index(bigram[0]), ALPHABET.index(bigram[1])
            ] = n
        return cls(
            np.log2(_transition_matrix(counts[1]) / _transition_matrix(counts[0]))
        )

    def bits_per_character(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the mean log-likelihood ratio of each token concatenated in `symbols`."""
        starts = lengths_to_offsets(lengths)[:-1]
        ratios = self.log_ratios[np.roll(symbols, 1), symbols]
        ratios[starts] = 0
        return np.add.reduceat(ratios, starts) / (lengths - 1)


def build_training_strings(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic `(text, is_random)` training rows for a corpus with no labelled secrets.

    Negative examples are phrases from up to `max_documents` documents, formatted like identifiers
    and paths. Positive examples are hashes of those phrases in common credential encodings.
    """
    texts = select_document_texts(documents)
    sample = texts.join(
        F.broadcast(deterministic_sample(texts.select("doc_id"), max_documents)),
        "doc_id",
    )
    phrases = F.regexp_extract_all(
        F.lower("text"), F.lit(r"\b[a-z]+ [a-z]+ [a-z]+\b"), 0
    )
    phrases = sample.select(F.explode(phrases).alias("phrase"))

    def join_words(phrase: Column, separator: str) -> Column:
        return F.replace(phrase, F.lit(" "), F.lit(separator))

    phrase, digest = F.col("phrase"), F.md5("phrase")
    number = F.pmod(F.hash(phrase), F.lit(3000)).cast("string")
    base64 = F.base64(F.unhex(digest))
    formats_by_label = {
        False: [
            join_words(phrase, "_"),
            join_words(phrase, "/"),
            join_words(F.concat_ws(" ", phrase, number), "-"),
            F.concat(join_words(phrase, "_"), F.lpad(number, 12, "0")),
            F.rpad(join_words(phrase, "-"), 40, "-"),
            F.rpad(join_words(phrase, "_"), 40, "_"),
            join_words(F.initcap(phrase), ""),
            join_words(F.upper(phrase), "_"),
        ],
        True: [base64, F.translate(base64, "+/", "-_"), F.upper(base64), digest],
    }
    examples = [
        F.struct(
            F.get(F.array(*formats), F.pmod(F.hash(digest), F.lit(len(formats)))).alias(
                "text"
            ),
            F.lit(is_random).alias("is_random"),
        )
        for is_random, formats in formats_by_label.items()
    ]
    return phrases.select(F.inline(F.array(*examples)))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_TOKEN_LENGTH,
    min_bits: float = MIN_BITS_PER_CHARACTER,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column of `(kind, start, end)` spans, in code points with exclusive ends.

    Spans are sorted by start, then in `KINDS` order. Different kinds may overlap: a pattern match
    that is also flagged as `random` is more likely to be a real secret than a placeholder. Null and
    empty texts have no spans. All rows and columns are preserved, except that an existing `secrets`
    column is overwritten.

    An `assign` span covers the assigned value. With `whole_matches`, it starts at the keyword.
    """
    if min_length < 2:
        raise ValueError("a token needs two characters to have a transition")
    ship_library(documents.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in batches_by_size(texts, _BATCH_BYTES):
            spans = [
                list(_find_pattern_spans(text, whole_matches))
                for text in texts[chunk].to_pylist()
            ]
            for text_index, start, end in _find_random_tokens(
                texts[chunk], model, min_length, min_bits
            ):
                spans[text_index].append((RANDOM, start, end))
            results.extend(
                sorted(text_spans, key=itemgetter(1)) for text_spans in spans
            )
        return pa.array(results, pa.list_(_SPAN_TYPE))

    return documents.withColumn("secrets", scan(F.make_valid_utf8(text_or_empty())))


def _transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, smoothed by class so unseen words don't score as random."""
    membership = np.eye(len(_CLASSES))[_SYMBOL_TO_CLASS]
    class_probs = membership.T @ counts @ membership + 1
    class_probs /= class_probs.sum(axis=1, keepdims=True)
    class_prior = membership @ class_probs @ (membership / membership.sum(axis=0)).T
    char_probs = (counts + class_prior) / (counts.sum(axis=1, keepdims=True) + 1)
    return (
        _CLASS_SMOOTHING_WEIGHT * class_prior
        + (1 - _CLASS_SMOOTHING_WEIGHT) * char_probs
    )


def _find_pattern_spans(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_matches else group)


def _find_random_tokens(
    texts: pa.Array, model: RandomnessModel, min_length: int, min_bits: float
) -> Iterator[tuple[int, int, int]]:
    """Return `(text_index, start, end)` for each token the model classifies as random."""
    data, bounds = from_binary(texts)
    symbols = _BYTE_TO_SYMBOL.take(data)
    starts, ends = find_marked_runs(symbols >= 0, bounds)
    is_long = ends - starts >= min_length
    starts, lengths = starts[is_long], (ends - starts)[is_long]
    is_random = (
        model.bits_per_character(symbols[concat_ranges(starts, lengths)], lengths)
        >= min_bits
    )
    starts = starts[is_random]
    lengths = lengths[is_random]
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    starts = code_point_offsets(data, bounds[text_indices], starts)
    return zip(
        text_indices.tolist(), starts.tolist(), (starts + lengths).tolist(), strict=True
    )
