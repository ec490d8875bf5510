"""Parity sketches of shingle sets, and the bounds needed for an exact similarity join.

Each shingle flips one bit of its set's sketch, selected by its hash. Shingles shared by two sets
cancel out, so the Hamming distance between sketches is at most the size of the sets' symmetric
difference. If split into more parts than that maximum, the sketches must match in at least one.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    changes,
    mix,
    offsets_to_segment_ids,
    scale_hashes,
)
from loadwright.llm.words import Words, ngram_hashes

# Sets with fewer than 2 ** _FIRST_BAND shingles share a size band; each later band doubles in size.
_FIRST_BAND = 5
_FOLDED_BITS_PER_SHINGLE = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed set of word shingles."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and n_shared >= self.threshold * (
            len(left) + len(right) - n_shared
        )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def reach(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares at most `n_shared` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_shared * (denominator + numerator) // numerator - sizes

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any similar set."""
        return self.largest_partner(sizes) - sizes

    def max_pair_difference(self, summed_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return summed_sizes * (denominator - numerator) // (denominator + numerator)


class SketchParts(NamedTuple):
    """Non-empty sketch parts, plus each sketch's text index and number of droppable parts.

    Under any global key ordering, each sketch can drop its last `spare` parts and similar texts
    will still share a key (prefix filtering).
    """

    keys: np.ndarray
    sketches: np.ndarray
    texts: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class ShingleHashSets:
    """The distinct 64-bit shingle hashes of each text in a batch, ordered by text."""

    hashes: np.ndarray
    texts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, shingle_words: int) -> Self:
        words = Words.of(column)
        ngrams = ngram_hashes(words.hashes(), words.bounds, shingle_words)
        text_ids = offsets_to_segment_ids(words.bounds)
        first_complete = (
            np.minimum(words.bounds[:-1] + shingle_words, words.bounds[1:]) - 1
        )
        is_complete = np.arange(len(ngrams)) >= first_complete[text_ids]
        hashes = mix(ngrams[is_complete])
        text_ids = text_ids[is_complete]
        dedup_keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(dedup_keys)
        is_first = np.empty(len(order), bool)
        is_first[order] = changes(dedup_keys[order])
        text_ids = text_ids[is_first]
        return cls(
            hashes[is_first], text_ids, np.bincount(text_ids, minlength=len(column))
        )

    def folded(self) -> np.ndarray:
        """Return the sketches XOR-folded to a small common width, one uint64 row per text."""
        width = (
            _FOLDED_BITS_PER_SHINGLE * len(self.hashes) // (64 * len(self.sizes)) + 1
        )
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        bits = np.uint64(1) << (self.hashes & 63)
        np.bitwise_xor.at(
            sketches, self.texts * width + scale_hashes(self.hashes, width), bits
        )
        return sketches.reshape(-1, width)

    def parts(self, similarity: JaccardSimilarity) -> SketchParts:
        """Partition each sketch for its own size band and for the bands of larger possible matches.

        An unfolded sketch has one bit per hash value, so a part is stored as the XOR of its set bit
        positions. Each band has twice as many parts as the pigeonhole principle requires, which
        allows empty parts and the most frequent parts to be skipped.
        """
        min_bands = _size_band(self.sizes)
        max_bands = _size_band(similarity.largest_partner(self.sizes))
        n_required = similarity.max_difference(self.sizes) + 1
        splits = [
            self._cut(min_bands + step, min_bands + step <= max_bands, similarity)
            for step in range(np.max(max_bands - min_bands, initial=0) + 1)
        ]
        # Two sets whose shingles hash to only a few parts may match on empty parts alone. Such sets
        # are also joined at the finest granularity, where each bit is its own part.
        needs_fallback = np.zeros(len(self.sizes), bool)
        for _, text_ids in splits:
            n_nonempty = np.bincount(text_ids, minlength=len(self.sizes))
            needs_fallback |= (n_nonempty > 0) & (n_nonempty < n_required)
        fallback_mask = needs_fallback[self.texts]
        splits.append((self.hashes[fallback_mask], self.texts[fallback_mask]))

        keys = np.concatenate([keys for keys, _ in splits])
        sketch_ids = np.concatenate(
            [i * len(n_required) + text_ids for i, (_, text_ids) in enumerate(splits)]
        )
        text_ids = np.tile(np.arange(len(n_required)), len(splits))
        n_droppable = np.maximum(
            np.bincount(sketch_ids, minlength=len(text_ids)) - n_required[text_ids], 0
        )
        return SketchParts(keys, sketch_ids, text_ids, n_droppable)

    def _cut(
        self, bands: np.ndarray, text_mask: np.ndarray, similarity: JaccardSimilarity
    ) -> tuple[np.ndarray, np.ndarray]:
        n_parts = np.where(text_mask, 2 * similarity.max_difference(1 << bands) + 1, 0)
        offsets = lengths_to_offsets(n_parts)
        hash_mask = text_mask[self.texts]
        hashes = self.hashes[hash_mask]
        text_ids = self.texts[hash_mask]
        parts = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(
            parts, offsets[text_ids] + scale_hashes(hashes, n_parts[text_ids]), hashes
        )
        nonempty_indices = np.flatnonzero(parts)
        text_ids = offsets_to_segment_ids(offsets)[nonempty_indices]
        return mix(parts[nonempty_indices] + bands[text_ids].view(np.uint64)), text_ids


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1], _FIRST_BAND).astype(np.int64)
