"""A cuckoo filter (Fan et al., 2014) over arrays of uniformly distributed 64-bit keys."""

from __future__ import annotations

import numpy as np

from hoopline.session import register_module_by_value

register_module_by_value(__name__)

BUCKET_SLOTS = 4
MIN_BUCKETS = 64
MAX_LOAD = 0.95
MAX_KICKS = 500
FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two buckets.

    The false positive rate is about 1 in 8,000.
    """

    def __init__(self, table: bytes) -> None:
        self._slots = (
            np.frombuffer(table, FINGERPRINT_DTYPE).reshape(-1, BUCKET_SLOTS).copy()
        )
        self.buckets = len(self._slots)

    @classmethod
    def holding(cls, keys: np.ndarray, bucket_count: int = MIN_BUCKETS) -> CuckooFilter:
        """Build a filter from distinct ``keys``.

        ``bucket_count`` must be a power of two and is doubled until all keys fit.
        """
        while not (
            cuckoo_filter := cls(
                bytes(bucket_count * BUCKET_SLOTS * FINGERPRINT_DTYPE.itemsize)
            )
        ).insert(keys):
            bucket_count *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        return self._find(keys) >= 0

    def insert(self, keys: np.ndarray) -> bool:
        """Insert new keys. Return False on overflow, after which the filter must be rebuilt."""
        if np.count_nonzero(self._slots) + len(keys) > MAX_LOAD * self._slots.size:
            return False
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # One fingerprint per bucket takes a free slot or evicts an existing entry.
            # Evicted and unplaced fingerprints retry in their alternate bucket.
            targets, placed = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == 0
            eviction_slots = rng.integers(BUCKET_SLOTS, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self._slots[targets, slots], fingerprints[placed] = (
                fingerprints[placed],
                self._slots[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Keys that share a fingerprint each free their own slot."""
        while len(keys):
            slots, key_indices = np.unique(self._find(keys), return_index=True)
            if slots[0] < 0:
                raise KeyError("only keys that are in the filter can be deleted")
            self._slots.flat[slots] = 0
            keys = np.delete(keys, key_indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 32) % 0xFFFF + 1).astype(FINGERPRINT_DTYPE), keys & (
            self.buckets - 1
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            self.buckets - 1
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat index of a slot holding each key's fingerprint, or -1 if there is none."""
        fingerprints, primary_buckets = self._locate(keys)
        slot_indices = np.full(len(keys), -1)
        for buckets in (primary_buckets, self._other(primary_buckets, fingerprints)):
            key_indices, slots = np.nonzero(
                self._slots[buckets] == fingerprints[:, None]
            )
            slot_indices[key_indices] = buckets[key_indices] * BUCKET_SLOTS + slots
        return slot_indices
