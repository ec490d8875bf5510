"""Vectorized tokenization and word hashing for text batches, avoiding per-word Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary,
    find_marked_runs,
    mix,
    sliding_uint64,
    to_binary,
)

WHITE_SPACE = " \t\n\v\f\r"
SPACE = ord(" ")
# Added to each text's byte size so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally A-Z to a-z."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(SPACE if byte in separators else byte for byte in table)


LOWERCASE_TRANSLATION = build_translation_table(WHITE_SPACE.encode())


def batches_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices for similarly sized batches of up to roughly `max_bytes`. No text is split."""
    size_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    targets = np.linspace(0, size_offsets[-1], -(-size_offsets[-1] // max_bytes) + 1)
    boundaries = np.unique(np.searchsorted(size_offsets, targets)).tolist()
    return map(slice, boundaries, boundaries[1:])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, table: bytes = LOWERCASE_TRANSLATION
    ) -> Self:
        raw, text_bounds = from_binary(texts)
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        starts, ends = find_marked_runs(data != SPACE, text_bounds)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_bounds), text_bounds
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            chunk_sizes = np.minimum(lengths[indices] - offset, 8)
            return (
                windows[self.starts[indices] + offset] & _PREFIX_BYTE_MASKS[chunk_sizes]
            )

        hashes = mix(
            read_chunk(slice(None), 0) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = mix(hashes[remaining] ^ read_chunk(remaining, offset))
            remaining = remaining[lengths[remaining] > offset + 8]
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def ngram_hashes(tokens: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of `order` token hashes ending at each token, truncated at text starts."""
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    ngrams = tokens
    for _ in range(order - 1):
        ngrams = np.roll(ngrams, 1)
        ngrams[text_starts] = 0
        ngrams *= GOLDEN_RATIO_64
        ngrams += tokens
    return ngrams


def code_point_offsets(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points in each `data[start:end]`, given UTF-8 byte offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    skipped = np.searchsorted(continuations, ends) - np.searchsorted(
        continuations, starts
    )
    return ends - starts - skipped
