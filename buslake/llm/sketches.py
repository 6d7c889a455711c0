"""Word shingles, MinHash LSH bands, and odd sketches of MinHash signatures.

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel in the XOR of
their sketches, so its population count reflects only the samples that differ. This makes it most
accurate for similar documents (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", 2014).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_FIELDS = (
    "n_shingles bigint, set_key binary, bands array<bigint>, odd array<bigint>"
)
_SHINGLES_PER_CHUNK = 128
_MAX_STD_DEVIATIONS = 6


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two odd sketches."""
    counts = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two sets with Jaccard similarity `s` share no band with probability `(1 - s**rows)**bands`. With
    the defaults, that is 8e-6 at 0.8 and 1e-9 at 0.85. Lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    rows: int = 8
    sketch_words: int = 16

    def shingles(self, text: str) -> set[bytes]:
        """Return distinct ASCII-lowercased word shingles. Text under the shingle size yields one."""
        words = text.encode().lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold. Empty sets never match."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        num_bits = 64 * self.sketch_words
        num_samples = self.bands * self.rows
        if 2 * distance >= num_bits:
            return 0.0
        return max(
            0.0,
            1 + num_bits / (4 * num_samples) * math.log(1 - 2 * distance / num_bits),
        )

    @property
    def most_differing_bits(self) -> int:
        """Maximum Hamming distance whose estimate is at most six standard errors below threshold."""
        num_bits = 64 * self.sketch_words
        num_samples = self.bands * self.rows
        threshold = self.percent / 100
        load_factor = 8 * num_samples * (1 - threshold) / num_bits
        sampling_variance = threshold * (1 - threshold) / num_samples
        collision_variance = (
            num_bits * (math.expm1(load_factor) - load_factor) / (4 * num_samples) ** 2
        )
        lower_bound = threshold - _MAX_STD_DEVIATIONS * math.sqrt(
            sampling_variance + collision_variance
        )
        return max(
            distance
            for distance in range(num_bits + 1)
            if self.estimate(distance) >= lower_bound
        )

    def sketcher(self) -> Callable[[str], tuple]:
        """Return a function mapping text to `SKETCH_FIELDS`. Text with no words gets 0 and nulls."""
        num_bits = 64 * self.sketch_words
        num_samples = self.bands * self.rows
        seeds = _splitmix64(np.arange(1, num_samples + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        offsets = (seeds >> 32).astype(np.uint32)

        def compute_sketch(text: str) -> tuple:
            shingles = self.shingles(text)
            if not shingles:
                return 0, None, None, None
            hashes = np.sort(
                np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
            )
            signature = np.full(num_samples, 0xFFFFFFFF, np.uint32)
            for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_CHUNK, None].astype(np.uint32)
                    * multipliers
                )
                permuted += offsets
                np.minimum(signature, permuted.min(axis=0), out=signature)
            sample_hashes = _splitmix64(seeds + signature)
            band_hashes = (
                sample_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
            )
            flip_counts = np.bincount(
                (sample_hashes % num_bits).view(np.int64), minlength=num_bits
            )
            odd_sketch = np.packbits(flip_counts & 1).view(np.int64)
            return (
                len(shingles),
                xxhash.xxh3_128_digest(hashes),
                band_hashes,
                odd_sketch,
            )

        return compute_sketch
