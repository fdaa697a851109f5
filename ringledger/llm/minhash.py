"""Compute shingle sets and circulant MinHash signatures for batches of texts.

See Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (2022). An initial
permutation maps a set to positions on a ring. A second assigns each position a rank, and its
circular shift by ``k`` replaces the ``k``-th permutation of standard MinHash. All ranks for a
shingle are therefore contiguous in one table and can be fetched in a single read.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ringledger.llm.batches import (
    HASH_BASES,
    lengths_to_offsets,
    run_indices_and_positions,
    rolling_hashes,
    split_words,
    to_struct_array,
    hash_words,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"

_RING_BITS = 22
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH for finding sets with a Jaccard similarity of at least ``percent``.

    Each band has ``band_rows`` hash values. The number of bands is chosen so that a pair exactly at
    the threshold has a false negative probability of at most ``miss_chance``. More similar pairs
    are even less likely to be missed.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity is a percentage from 1 to 100")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            ceil(log(self.miss_chance) / log(band_miss_prob)) if band_miss_prob else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct, ASCII-lowercased shingles.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        tokenized = split_words(texts)
        lengths = np.diff(tokenized.bounds)
        shingle_counts = np.maximum(
            lengths - self.shingle_words + 1, np.minimum(lengths, 1)
        )
        rows, positions = run_indices_and_positions(shingle_counts)
        starts = tokenized.bounds[rows] + positions
        stops = starts + np.minimum(lengths, self.shingle_words)[rows]
        word_hashes = hash_words(pc.ascii_lower(tokenized.vocabulary))[0][
            tokenized.codes
        ]
        hashes = rolling_hashes(word_hashes, starts, stops, HASH_BASES[0])
        return [
            _deduplicate_sorted(hashes[start:stop])
            for start, stop in pairwise(lengths_to_offsets(shingle_counts))
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: entry ``k`` is the set's minimum rank under shift ``k``."""
        initial_perm, shifted_ranks = _permutations(
            self.seed, self.bands * self.band_rows
        )
        positions = initial_perm[shingles >> (64 - _RING_BITS)]
        min_ranks = np.full(shifted_ranks.shape[1], 1 << _RING_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            ranks = shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH_SCHEMA`` struct per text: set size, digest and one bucket per band."""
        sets = self.shingle_sets(texts)
        shape = (self.bands, self.band_rows)
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**64, shape, np.uint64) | 1
        )
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, *shape
        )
        buckets = (signatures * multipliers).sum(axis=2).view(np.int64)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            bands=pa.array(list(buckets), pa.list_(pa.int64())),
        )

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


@lru_cache(maxsize=1)
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each position's rank under every shift of the second."""
    rng = np.random.default_rng(seed)
    positions = np.arange(1 << _RING_BITS, dtype=np.uint32)
    initial_perm = rng.permutation(positions)
    ranks = rng.permutation(positions)
    return initial_perm, sliding_window_view(
        np.append(ranks, ranks[: coordinates - 1]), coordinates
    )
