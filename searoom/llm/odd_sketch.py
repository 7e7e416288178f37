"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two sets cancel in the XOR of their sketches, so the Hamming distance measures only how much the
sets differ. At two bits per sample, it is most precise where it matters: for very similar sets.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from searoom.llm.batches import split_words

SAMPLES = 512
SKETCH_BITS = 1024
SAMPLES_PER_BAND = 5
# Probability that a pair exactly at the threshold shares no band; far lower for more similar pairs.
MISS_CHANCE = 1e-5
# Reject a pair only if its sketch distance is this many standard deviations above the expected
# distance at the threshold.
SKETCH_MARGIN = 5

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for texts to be near duplicates."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 65 <= self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 65% to 100%"
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false negative rate below ``MISS_CHANCE``."""
        band_miss_prob = max(
            1 - (self.min_percent / 100) ** SAMPLES_PER_BAND, MISS_CHANCE
        )
        return math.ceil(math.log(MISS_CHANCE) / math.log(band_miss_prob))

    @property
    def max_odd_bits(self) -> int:
        """Maximum plausible Hamming distance between the sketches of near duplicates."""
        similarity = self.min_percent / 100
        flips = 2 * SAMPLES * (1 - similarity)
        parity_bias = math.exp(-2 * flips / SKETCH_BITS)
        sampling_variance = parity_bias**2 * 2 * flips * similarity
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(SKETCH_BITS / 2 * (1 - parity_bias) + SKETCH_MARGIN * stddev)


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each candidate sketch."""
    return np.bitwise_count((sketch ^ candidates).view(np.uint64)).sum(axis=-1)


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the output of ``hamming_distances``."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias), 0)


def _shingle_set(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_words + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = shingles * GOLDEN_RATIO + word_hashes[offset : offset + num_shingles]
    ordered = np.sort(shingles)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(words.vocabulary, categorize=False)[words.codes]
    text_ends = np.searchsorted(words.owners, np.arange(1, len(texts)))
    return [
        _shingle_set(word_hashes, shingle_words)
        for word_hashes in np.split(hashes, text_ends)
    ]


def _min_hashes(sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures. Each odd multiplier permutes the odd 32-bit integers."""
    padded_sets = [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
    offsets = np.cumsum([0, *map(len, padded_sets[:-1])])
    shingles = (np.concatenate(padded_sets) >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(shingles)
    samples = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), offsets)
        for multiplier in multipliers.astype(np.uint32)
    ]
    return np.column_stack(samples).astype(np.uint64)


def _build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    bit_indices = ((signatures >> 32) % SKETCH_BITS).astype(np.int64)
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    parities = (
        np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(signatures), -1)


def sketch_texts(texts: pa.Array, likeness: SimilarityConfig) -> dict[str, list]:
    """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets get the same fingerprint."""
    permutation_multipliers, mixing_multipliers = (
        np.random.PCG64(0).random_raw((2, SAMPLES)) | 1
    )
    sets = shingle_sets(texts, likeness.shingle_words)
    signatures = _min_hashes(sets, permutation_multipliers) * mixing_multipliers
    bands = signatures[:, : likeness.bands * SAMPLES_PER_BAND].reshape(
        len(sets), likeness.bands, -1
    )
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "fingerprint": [
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
        ],
        "bands": list(bands.sum(axis=2).view(np.int64)),
        "sketch": list(_build_odd_sketches(signatures)),
    }
