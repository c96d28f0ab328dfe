"""MinHash band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014) of shingle sets.

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples shared by two sets
cancel in the XOR of their bitmaps, so the result encodes only the few samples that differ.
For similar sets, a 64-byte sketch is therefore almost as accurate as the 1 KB MinHash signature.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from factorloom.llm.text import (
    WHITESPACE_DELIMITED,
    GOLDEN_RATIO_64,
    Hashes,
    matrix_to_list_array,
    mix64,
    segment_sums,
    make_text_udf,
)

_SKETCH_DDL = (
    "n_shingles long, fingerprint array<long>, bands array<long>, parity array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of `words`-word shingles is at least
    `percent`. For a pair exactly at the threshold, banding and the sketch filter each have a false
    negative rate of at most `miss`. The rate falls steeply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("The sketch must be a whole number of 64-bit words")

    @property
    def band_rows(self) -> int:
        """The largest LSH band size that keeps the false negative rate within `miss`."""
        band_sizes = np.arange(1, self.samples + 1)
        miss_probs = (1 - (self.percent / 100) ** band_sizes) ** (
            self.samples // band_sizes
        )
        return int(band_sizes[miss_probs <= self.miss].max(initial=1))

    @property
    def max_distance(self) -> int:
        """The sketch Hamming distance that a matching pair exceeds with probability at most `miss`.

        The number of differing samples is binomial, and each flips two random bits of the XOR.
        """
        match_prob = self.percent / 100
        set_bit_ratio = np.arange(self.sketch_bits + 1) / self.sketch_bits
        conditional_pmf = (set_bit_ratio == 0).astype(float)
        distance_pmf = np.zeros(self.sketch_bits + 1)
        for n_differing in range(self.samples + 1):
            prob = (1 - match_prob) ** n_differing * match_prob ** (
                self.samples - n_differing
            )
            distance_pmf += comb(self.samples, n_differing) * prob * conditional_pmf
            for _ in range(2):
                clear_probs = conditional_pmf * set_bit_ratio
                conditional_pmf = np.roll(clear_probs, -1) + np.roll(
                    conditional_pmf - clear_probs, 1
                )
        return int(np.searchsorted(distance_pmf.cumsum(), 1 - self.miss))

    def shingles(self, texts: pa.Array) -> Hashes:
        """Return each text's distinct shingles as 64-bit hashes, ignoring ASCII case."""
        word_hashes = Hashes.of_tokens(texts, WHITESPACE_DELIMITED)
        return word_hashes.ngrams(self.words, keep_short=True).distinct()

    def sketch(self, text: Column | str) -> Column:
        """Compute the size, 128-bit fingerprint, band keys and odd sketch of each shingle set."""
        return make_text_udf(self.sketch_texts, _SKETCH_DDL)(text)

    def sketch_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `sketch` fields for one chunk of texts."""
        shingle_sets = self.shingles(texts)
        signatures = self._min_hashes(shingle_sets)
        fingerprint_halves = [
            segment_sums(hashes, shingle_sets.offsets)
            for hashes in (shingle_sets.values, mix64(shingle_sets.values))
        ]
        band_rows = self.band_rows
        bands = (
            signatures[:, : self.samples // band_rows * band_rows]
            .reshape(len(texts), -1, band_rows)
            .sum(axis=2)
        )
        word_idx, bit_idx = np.divmod((signatures >> 32) % self.sketch_bits, 64)
        parity = np.zeros((len(texts), self.sketch_bits // 64), np.uint64)
        word_idx += np.arange(0, parity.size, parity.shape[1], dtype=np.uint64)[:, None]
        np.bitwise_xor.at(
            parity.ravel(),
            word_idx.ravel().view(np.int64),
            np.uint64(1) << bit_idx.ravel(),
        )
        matrices = np.stack(fingerprint_halves, axis=1), bands, parity
        return pa.StructArray.from_arrays(
            [
                pa.array(shingle_sets.sizes),
                *(matrix_to_list_array(matrix.view(np.int64)) for matrix in matrices),
            ],
            ["n_shingles", "fingerprint", "bands", "parity"],
        )

    def _min_hashes(self, shingle_sets: Hashes) -> np.ndarray:
        """Compute MinHash signatures, rehashing each minimum with its hash function's seed."""
        hash_seeds = mix64(
            np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + self.seed
        )
        non_empty = np.flatnonzero(shingle_sets.sizes)
        values = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.empty((self.samples, len(non_empty)), np.uint32)
        for multiplier, row in zip(
            hash_seeds.astype(np.uint32) | 1, minima, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingle_sets.sizes), self.samples), np.uint64)
        signatures[non_empty] = minima.T
        return mix64(signatures + hash_seeds)
