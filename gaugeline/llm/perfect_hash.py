"""Minimal perfect hashing of 64-bit keys using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A first hash assigns the n keys to buckets of about two. Each bucket stores a pilot: the seed of a second hash that maps
its keys to free slots or, for a single key, the bitwise complement of its slot. Each of the n slots holds one key.
"""

import numpy as np

from gaugeline.llm.arrays import lengths_to_offsets, seeded_hash

PILOT_DTYPE = np.dtype("<i4")

# Pilot seeds are non-negative, so a negative seed keeps the bucket hash independent of the slot hashes.
_BUCKET_SEED = -2


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (seeded_hash(keys, _BUCKET_SEED) % np.uint64(bucket_count(n_keys))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to another key's slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (seeded_hash(keys, pilots) % np.uint64(n_keys)).astype(np.int64),
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the bucket pilots for a set of distinct keys. The result is independent of key order."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("Keys must be distinct.")
    buckets = compute_buckets(keys, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    # Place the largest buckets first, while most slots are free. Test each pilot on all equal-sized buckets at once.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pilot = 0
        while len(pending):
            slots = compute_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(bucket_size)],
                np.array(pilot),
                n_keys,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[collision_free]], pilots[pending[collision_free]] = (
                True,
                pilot,
            )
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
