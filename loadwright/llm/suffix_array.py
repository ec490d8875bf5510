"""Build suffix arrays and permuted longest common prefix (PLCP) arrays.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). PLCP uses the irreducible LCP values of
Kärkkäinen, Manzini and Puglisi (2009). Each text ends in an implicit sentinel that sorts first.
"""

import numpy as np

from loadwright.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    find_run_boundaries,
)

_EMPTY_SLOT = -1
# Below this chunk size, a scalar loop induces suffixes faster than vectorised operations.
_MIN_SCAN_CHUNK = 96
_MAX_SCAN_CHUNK = 1 << 15
_COMPARISONS_PER_STEP = 1 << 18


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order for an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    # One induction pass sorts the LMS (leftmost S-type) substrings, regardless of seed order.
    substring_order = buckets.induce(
        lms_positions[_stable_argsort(text[lms_positions])]
    )
    if len(lms_positions) < 2:
        return substring_order
    lms_order = (
        np.cumsum(is_lms, dtype=np.int32)[substring_order[is_lms[substring_order]]] - 1
    )
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks[-1] + 1 < len(ranks):
        reduced_text = np.empty_like(ranks)
        reduced_text[lms_order] = ranks
        lms_order = build_suffix_array(reduced_text)
    return buckets.induce(lms_positions[lms_order])


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its lexicographic predecessor, in text order."""
    size = len(data)
    if not size:
        return np.empty(0, np.int32)
    previous = np.empty(size, np.int32)
    previous[suffixes] = np.append(size, suffixes[:-1])
    # A match that continues the one at the previous position is reducible: both end at one offset.
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols shares a type."""
    bounds = find_run_boundaries(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(bounds))


class _Buckets:
    """SA-IS bucket layout: one bucket per first symbol, with L-type suffixes before S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        symbols = text.astype(np.int32)
        sizes = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # Bucket of each suffix's predecessor if it is L-type or S-type respectively, otherwise -1.
        self._larger_before = np.append(
            np.int32(-1), np.where(is_s_type, -1, symbols)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(-1), np.where(is_s_type, symbols, -1)[:-1]
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes in `seeds`."""
        text, size = self._text, len(self._text)
        heads = self._bounds[:-1].copy()
        tails = self._bounds[1:]
        # Suffix 0 induces nothing, so it is a safe placeholder for slots the first scan won't fill.
        slots = np.where(self._holds_smaller, np.int32(0), np.int32(_EMPTY_SLOT))
        seed_counts = np.bincount(text[seeds], minlength=len(tails))
        slots[concat_ranges(tails - seed_counts, seed_counts)] = seeds
        slots[heads[text[-1]]] = size - 1
        heads[text[-1]] += 1
        _induce_sort(slots, heads, self._larger_before)

        reversed_slots = np.where(self._holds_smaller, np.int32(_EMPTY_SLOT), slots)[
            ::-1
        ].copy()
        _induce_sort(reversed_slots, size - tails, self._smaller_before)
        return reversed_slots[::-1].copy()


def _induce_sort(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots left to right, appending each suffix's predecessor to its bucket.

    All slots before the first empty one are final, so they are processed as one chunk.
    """
    slots_view, heads_view, buckets_view = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    position, chunk_size = 0, _MAX_SCAN_CHUNK
    while position < len(slots):
        chunk = slots[position : position + chunk_size]
        min_index = chunk.argmin()
        if chunk[min_index] == _EMPTY_SLOT:
            chunk = chunk[:min_index]
        chunk_size = min(4 * max(len(chunk), _MIN_SCAN_CHUNK), _MAX_SCAN_CHUNK)
        if len(chunk) < _MIN_SCAN_CHUNK:
            for suffix in slots_view[position : position + _MIN_SCAN_CHUNK]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            position += _MIN_SCAN_CHUNK
            continue
        buckets = predecessor_buckets.take(chunk)
        source_indices = np.flatnonzero(buckets >= 0)
        source_indices = source_indices[_stable_argsort(buckets[source_indices])]
        buckets = buckets[source_indices]
        bounds = find_run_boundaries(buckets)
        unique_buckets = buckets[bounds[:-1]]
        counts = bounds[1:] - bounds[:-1]
        target_indices = (heads[unique_buckets] - bounds[:-1]).repeat(
            counts
        ) + np.arange(len(buckets))
        slots[target_indices] = chunk[source_indices] - 1
        heads[unique_buckets] += counts
        position += len(chunk)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    packed_keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed_keys.sort()
    return packed_keys & 0xFFFFFFFF


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return dense ranks of the LMS substrings, in the sorted order given by `lms_order`."""
    # The last substring includes the sentinel, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    starts = lms_positions[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new_rank = np.ones(len(lms_order), bool)
    if len(same_length):
        lengths = lengths[same_length]
        offsets = concat_ranges(starts[same_length], lengths)
        differs = (
            text[offsets]
            != text[
                offsets
                + np.repeat(starts[same_length + 1] - starts[same_length], lengths)
            ]
        )
        is_new_rank[same_length + 1] = np.logical_or.reduceat(
            differs, lengths_to_offsets(lengths)[:-1]
        )
    return np.cumsum(is_new_rank, dtype=np.int32) - 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's LCP length eight bytes at a time, in longer strides as fewer remain."""
    uint64_view = sliding_uint64(data)
    size = len(data)
    max_lengths = size - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    bytes_compared = 0
    while len(active_pairs):
        stride = max(
            1, min(_COMPARISONS_PER_STEP // len(active_pairs), bytes_compared // 8)
        )
        offsets = bytes_compared + 8 * np.arange(stride)
        difference = uint64_view[np.minimum(left[active_pairs, None] + offsets, size)]
        difference ^= uint64_view[np.minimum(right[active_pairs, None] + offsets, size)]
        first_mismatch = (difference != 0).argmax(axis=1)
        bits = difference[np.arange(len(active_pairs)), first_mismatch]
        equal_bytes = (
            8 * first_mismatch + np.bitwise_count(~bits & (bits - np.uint64(1))) // 8
        )
        lengths[active_pairs] = bytes_compared + np.where(
            bits == 0, 8 * stride, equal_bytes
        )
        bytes_compared += 8 * stride
        active_pairs = active_pairs[
            (bits == 0) & (max_lengths[active_pairs] > bytes_compared)
        ]
    return np.minimum(lengths, max_lengths)
