"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimate of each
order. The weights are bucketed by the length and frequency of the longest context seen in training.
They are fitted by expectation-maximisation on leave-one-out counts: each training document is
subtracted from the counts in turn and predicted from the rest.

All n-grams are counted without pruning, and count tables are never collected or broadcast. N-grams
are identified by 64-bit hashes. Only the histogram used to fit the weights is collected to the
driver; its size depends on the logarithm of the corpus size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from loadwright.llm.blocks import (
    DocumentBlocks,
    KeyCounts,
    KeyGroups,
    resolve_global_counts,
)
from loadwright.llm.documents import select_document_texts
from loadwright.llm.runtime import Steps
from loadwright.llm.words import Words, ngram_hashes

MAX_ORDER = 4
MAX_HISTOGRAM_CELLS = 4_000_000
EM_ITERATIONS = 200
EM_TOLERANCE = 1e-5

_END_OF_TEXT = GOLDEN_RATIO_64
# The histogram quantises estimates to powers of two. The last level represents zero.
_LEVELS = 64
_SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, training statistics and fitted interpolation weights.

    `weights[bucket]` holds the weight of the uniform estimate, then of each order from 1 up.
    """

    scores: DataFrame
    train_tokens: int
    vocabulary: int
    weights: np.ndarray


def score_documents(
    documents: DataFrame, is_training: Column, order: int = 3
) -> ScoredCorpus:
    """Train on the documents where `is_training` is true, then score all documents.

    Tokens are words split on ASCII whitespace with A-Z lower-cased, followed by an end token, so a
    null or empty text has one token. The scores have `doc_id`, `trains`, `n_tokens`, `n_known`
    (tokens seen in training), `score` (the text's log10 probability) and `base_score` (the same
    under a unigram model with add-one smoothing). With no training documents, every token has
    probability 1. Rows with a null id are dropped, rows with the same id count as one document,
    and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    with Steps(documents.sparkSession) as steps:
        texts = select_document_texts(
            documents, trains=F.coalesce(is_training, F.lit(False))
        )
        blocks = DocumentBlocks(texts, steps.temporary)
        # Count one order at a time, highest first, to minimise peak disk usage.
        ngram_counts = None
        for length in range(order, 0, -1):
            order_counts = steps.temporary(blocks.tally(partial(_count_ngrams, length)))
            order_counts = order_counts.withColumn("order", F.lit(length))
            ngram_counts = (
                order_counts
                if ngram_counts is None
                else ngram_counts.unionByName(order_counts)
            )
        n_tokens, vocab_size = order_counts.agg(
            F.sum("n_counted"), F.sum("n_distinct")
        ).first()
        model = _NgramModel(order, n_tokens or 0, vocab_size or 0, blocks.count_type)

        cells = blocks.apply(
            model.held_out_histogram, ngram_counts, "cell long, n long"
        )
        histogram = steps.temporary(cells.groupBy("cell").agg(F.sum("n").alias("n")))
        if histogram.count() > MAX_HISTOGRAM_CELLS:
            raise ValueError(
                "the held-out histogram is too large; choose a lower order"
            )
        weights = model.fit_weights(histogram.toArrow().sort_by("cell"))
        scores = steps.lasting(
            blocks.apply(partial(model.score, weights), ngram_counts, _SCORE_SCHEMA)
        )
    return ScoredCorpus(scores, model.n_tokens, model.vocabulary, weights)


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Fit mixture weights per bucket by EM. `estimates` has shape (components, events).

    Each component gets a pseudocount of one so that no weight reaches zero.
    """
    weights = np.full((len(estimates), n_buckets), 1 / len(estimates))
    for _ in range(EM_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected_counts = 1 + np.stack(
            [np.bincount(buckets, row, n_buckets) for row in responsibilities]
        )
        weights, prev_weights = expected_counts / expected_counts.sum(axis=0), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights.T


class _TokenizedBlock:
    """A block's token hashes and the index of the text that each token belongs to."""

    def __init__(self, block: pa.Table):
        words = Words.of(block["text"])
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END_OF_TEXT)
        self.lengths = np.diff(words.bounds) + 1
        self.bounds = lengths_to_offsets(self.lengths)
        self.texts = offsets_to_segment_ids(self.bounds)
        self.trains = np.repeat(block["trains"].to_numpy(), self.lengths)

    def ngrams(self, order: int) -> tuple[KeyGroups, KeyCounts]:
        groups = KeyGroups(ngram_hashes(self.hashes, self.bounds, order))
        return groups, KeyCounts(
            groups.keys, groups.reduce(np.add, self.trains.astype(np.int32))
        )

    def counts_in_own_text(self, order: int) -> np.ndarray:
        ngram_keys = ngram_hashes(self.hashes, self.bounds, order)
        groups = KeyGroups(ngram_keys + self.texts.view(np.uint64))
        return groups.spread(groups.sizes)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def _count_ngrams(order: int, block: pa.Table) -> KeyCounts:
    return _TokenizedBlock(block).ngrams(order)[1]


@dataclass(frozen=True)
class _NgramModel:
    order: int
    n_tokens: int
    vocabulary: int
    count_type: np.dtype

    @property
    def _cell_shape(self) -> tuple[int, ...]:
        return self.order * _LEVELS, *[_LEVELS] * self.order

    def held_out_histogram(self, block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        """Count the training tokens by bucket and by their quantised leave-one-out estimates."""
        tokens = _TokenizedBlock(block)
        counts = [
            total - tokens.counts_in_own_text(order) * tokens.trains
            for order, total in enumerate(self._counts(tokens, ngram_counts), 1)
        ]
        n_tokens = self.n_tokens - tokens.lengths[tokens.texts] * tokens.trains
        buckets, estimates = _estimate_probabilities(tokens, counts, n_tokens)
        levels = np.rint(-np.log2(np.maximum(estimates, 0.5 ** (_LEVELS - 1)))).astype(
            np.int64
        )
        cells = np.ravel_multi_index((buckets, *levels), self._cell_shape)[
            tokens.trains
        ]
        return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "n"])

    def fit_weights(self, histogram: pa.Table) -> np.ndarray:
        buckets, *levels = np.unravel_index(
            histogram["cell"].to_numpy(), self._cell_shape
        )
        uniform = np.full(len(buckets), 1 / (self.vocabulary + 1))
        quantised = [np.where(level < _LEVELS - 1, 0.5**level, 0) for level in levels]
        estimates = np.stack([uniform, *quantised])
        counts = histogram["n"].to_numpy()
        return fit_mixture_weights(buckets, estimates, counts, self._cell_shape[0])

    def score(
        self, weights: np.ndarray, block: pa.Table, ngram_counts: pa.Table
    ) -> pa.Table:
        tokens = _TokenizedBlock(block)
        counts = self._counts(tokens, ngram_counts)
        buckets, estimates = _estimate_probabilities(tokens, counts, self.n_tokens)
        components = [1 / (self.vocabulary + 1), *estimates]
        mixture_probs = sum(
            weight[buckets] * p for weight, p in zip(weights.T, components, strict=True)
        )
        add_one_probs = (counts[0] + 1) / (self.n_tokens + self.vocabulary + 1)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trains": block["trains"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum_by_text((counts[0] > 0).astype(np.int64)),
                "base_score": tokens.sum_by_text(np.log10(add_one_probs)),
                "score": tokens.sum_by_text(np.log10(mixture_probs)),
            }
        )

    def _counts(
        self, tokens: _TokenizedBlock, ngram_counts: pa.Table
    ) -> list[np.ndarray]:
        """Return, for each order, the training count of the n-gram ending at each token."""
        counts = []
        for order in range(1, self.order + 1):
            groups, local_counts = tokens.ngrams(order)
            order_counts = ngram_counts.filter(
                ngram_counts["order"].to_numpy() == order
            )
            counts.append(
                groups.spread(
                    resolve_global_counts(
                        local_counts, order_counts, self.count_type
                    ).counts
                )
            )
        return counts


def _estimate_probabilities(
    tokens: _TokenizedBlock, counts: list[np.ndarray], n_tokens: np.ndarray | int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    An unseen context backs off to the next lower order, so every mixture sums to one.
    """
    estimates = [np.where(n_tokens > 0, counts[0] / np.maximum(n_tokens, 1), 1)]
    buckets = np.zeros(len(tokens.texts), np.int64)
    # The start-of-text context has the same count as the end-of-text token.
    n_texts = counts[0][tokens.bounds[1:] - 1]
    for length in range(1, len(counts)):
        context_counts = np.roll(counts[length - 1], 1)
        context_counts[tokens.bounds[:-1]] = n_texts
        is_seen = context_counts > 0
        estimates.append(
            np.where(
                is_seen, counts[length] / np.maximum(context_counts, 1), estimates[-1]
            )
        )
        buckets = np.where(
            is_seen, length * _LEVELS + np.frexp(context_counts)[1], buckets
        )
    return buckets, estimates
