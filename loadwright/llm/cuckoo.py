"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from dataclasses import dataclass, field

import numpy as np

from loadwright.llm.arrays import mix

SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 16
_MAX_KICKS = 200
_EMPTY = 0


@dataclass
class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit key in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000.
    """

    slots: np.ndarray = field(
        default_factory=lambda: np.zeros(
            (_INITIAL_BUCKETS, SLOTS_PER_BUCKET), np.uint16
        )
    )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert new keys. Return False on overflow, which leaves some fingerprints missing."""
        if len(keys) > np.count_nonzero(self.slots == _EMPTY):
            return False
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per target bucket, evicting an existing one if it is full.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == _EMPTY
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.slots[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self.slots[targets, slots],
            )
            is_pending = fingerprints != _EMPTY
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(buckets, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Keys with the same fingerprint occupy separate slots."""
        fingerprints, buckets = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            targets, indices = np.unique(buckets, return_index=True)
            matches = self.slots[targets] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("cannot delete a key that the filter does not hold")
            self.slots[targets, matches.argmax(axis=1)] = _EMPTY
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys.view(np.uint64))
        return ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16), self._bucket(hashes)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix(fingerprints.astype(np.uint64)))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.slots) - 1)


@dataclass
class RefCountedKeys:
    """Sorted keys and their document reference counts, with a cuckoo filter for lookups."""

    filter: CuckooFilter = field(default_factory=CuckooFilter)
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    copies: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add distinct, ascending keys. Return a mask of filter hits, including false positives."""
        is_hit = self.filter.contains(keys)
        positions = np.searchsorted(self.keys, keys)
        # A false positive needs its own fingerprint so that it survives deletion of the colliding key.
        exists = is_hit.copy()
        exists[is_hit] = self.keys.take(positions[is_hit], mode="clip") == keys[is_hit]
        self.copies[positions[exists]] += counts[exists]
        self.keys = np.insert(self.keys, positions[~exists], keys[~exists])
        self.copies = np.insert(self.copies, positions[~exists], counts[~exists])
        inserted = self.filter.insert(keys[~exists])
        while not inserted:
            new_shape = (2 * len(self.filter.slots), SLOTS_PER_BUCKET)
            self.filter = CuckooFilter(np.zeros(new_shape, np.uint16))
            inserted = self.filter.insert(self.keys)
        return is_hit

    def remove(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement the reference counts of existing keys and delete those that reach zero."""
        np.subtract.at(self.copies, np.searchsorted(self.keys, keys), counts)
        is_referenced = self.copies > 0
        self.filter.delete(self.keys[~is_referenced])
        self.keys, self.copies = self.keys[is_referenced], self.copies[is_referenced]
