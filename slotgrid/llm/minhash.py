"""MinHash signatures of word shingles, and a Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", 2012). Signatures keep one byte of each minimum (Li and König, "b-bit minwise
hashing", 2010), so two values match with probability ``J + (1 - J) / 256`` at similarity ``J``.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from slotgrid.llm.words import (
    TokenisedTexts,
    hash_strings,
    concat_ranges,
    splitmix64_mix,
    slice_by_weight,
    start_offsets,
)

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate search.

    Texts are linked if their sets of ``shingle_words`` consecutive words have a Jaccard similarity
    of at least ``threshold``. A pair is a candidate if all ``band_rows`` values match in any of the
    ``bands`` bands. Its values are then compared ``step`` at a time, and it is pruned as soon as
    the posterior probability of meeting the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    step: int = 40
    tolerance: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1)")
        if min(self.shingle_words, self.bands, self.band_rows, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and step must be positive"
            )
        if self.bands << 8 * self.band_rows > 1 << 63:
            raise ValueError("a band's number and values must fit into 63 bits")

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def _agreement(self) -> float:
        return self.threshold + (1 - self.threshold) / 256

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability of meeting the threshold given 0, 1, ... ``n_compared`` matches.

        A uniform prior on the match rate gives a beta posterior, whose tail is a binomial sum.
        """
        return list(accumulate(_binomial_pmf(n_compared + 1, self._agreement)))[:-1]

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The cumulative number of values compared and the minimum matches required, per step."""
        stops = [*range(self.step, self.hashes, self.step), self.hashes]
        return [
            (n, min(n, sum(p < self.tolerance for p in self.posteriors(n))))
            for n in stops
        ]

    def miss_probability(self) -> float:
        """Return an upper bound on the false negative rate for a pair exactly at the threshold.

        The rate drops quickly above the threshold.
        """
        band_miss_prob = (1 - self._agreement**self.band_rows) ** self.bands
        prune_probs = [
            sum(_binomial_pmf(n, self._agreement)[:min_matches])
            for n, min_matches in self.checkpoints
        ]
        return band_miss_prob + sum(prune_probs)

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` (two rows of indices into ``signatures``) that pass every step."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self.checkpoints:
            values = signatures[:, start:end]
            matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs

    def signatures(self, words: TokenisedTexts) -> np.ndarray:
        """Compute MinHash signatures, as one row of ``hashes`` bytes per text."""
        ids_by_position, counts = _build_shingles(words, self.shingle_words)
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
        shingles = np.full(counts.sum(), self.seed, np.uint64)
        for word_ids in ids_by_position:
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + word_hashes[word_ids]
        # An odd multiplier permutes the odd integers, and does so pseudorandomly for random inputs.
        shingles = splitmix64_mix(shingles).astype(np.uint32) | np.uint32(1)
        factors = np.random.SeedSequence(self.seed).generate_state(
            self.hashes
        ) | np.uint32(1)
        minima = np.empty((self.hashes, len(counts)), np.uint32)
        starts = start_offsets(counts)
        for texts in slice_by_weight(counts, _CACHED_SHINGLES):
            chunk = shingles[starts[texts.start] :][: counts[texts].sum()]
            offsets = start_offsets(counts[texts])
            permuted = np.empty_like(chunk)
            for row, factor in zip(minima, factors):
                np.minimum.reduceat(
                    np.multiply(chunk, factor, out=permuted), offsets, out=row[texts]
                )
        return splitmix64_mix(minima.T.astype(np.uint64, order="C")).astype(np.uint8)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and band, packing the band index with its values."""
        keys = np.tile(np.arange(self.bands), (len(signatures), 1))
        for row in range(self.band_rows):
            keys = keys << 8 | signatures[:, row :: self.band_rows]
        return keys

    def band_of(self, buckets: np.ndarray) -> np.ndarray:
        """Extract the band index from each bucket key."""
        return buckets >> 8 * self.band_rows

    def shingle_sets(self, words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs as two arrays, sorted by shingle id.

        Ids come from dictionary encoding rather than hashing, so they never collide.
        """
        ids_by_position, counts = _build_shingles(words, self.shingle_words)
        shingle_ids = ids_by_position[0]
        for word_ids in ids_by_position[1:]:
            prefix_keys = pa.array(shingle_ids * (len(words.vocabulary) + 1) + word_ids)
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        pair_keys = np.sort(
            shingle_ids * len(counts) + np.repeat(np.arange(len(counts)), counts)
        )
        return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(counts))


def _binomial_pmf(trials: int, p: float) -> list[float]:
    return [comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)]


def _build_shingles(
    words: TokenisedTexts, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word ids at each shingle position and the number of shingles per text.

    Texts shorter than one shingle are padded with an out-of-vocabulary id.
    """
    lengths = np.maximum(words.counts, size)
    padded = np.full(lengths.sum(), len(words.vocabulary))
    padded[concat_ranges(start_offsets(lengths), words.counts)] = words.ids
    starts = concat_ranges(start_offsets(lengths), lengths - size + 1)
    return [padded[starts + position] for position in range(size)], lengths - size + 1
