"""Word shingles, MinHash signatures and the Jaccard similarity threshold for near duplicates."""

from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.words import hash_ngrams, split_on_whitespace

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<int>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text. ``coordinates`` is the signature length, and
    ``miss_chance`` bounds the false negative rate of candidate selection for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-7
    min_matches: int = field(init=False)

    def __post_init__(self):
        """Compute ``min_matches``. Each coordinate matches with probability equal to the Jaccard similarity."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        object.__setattr__(
            self,
            "min_matches",
            sum(probability <= self.miss_chance for probability in binomial_cdf),
        )
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.min_matches > 0
        ):
            raise ValueError(
                f"{self} is out of range, or has too few coordinates for its miss chance."
            )

    def shingles(self, text: str) -> set[bytes]:
        """Return the unhashed shingles, for exact verification of candidate pairs."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left) - len(left - right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's shingle set size, set digest and MinHash signature (empty if the text has no words)."""
        words = split_on_whitespace(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        shingle_size = self.shingle_words
        ngram_hashes = hash_ngrams(hashes, shingle_size)
        shingle_sets = [
            (
                _sorted_unique(ngram_hashes[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else hash_ngrams(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = self._minima(
            np.concatenate(shingle_sets), (np.cumsum(sizes) - sizes)[sizes > 0]
        )
        offsets = np.append(0, np.cumsum(sizes > 0) * self.coordinates).astype(np.int32)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        columns = [
            batch["doc_id"],
            sizes,
            digests,
            pa.ListArray.from_arrays(offsets, signatures.ravel()),
        ]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "signature"])

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum 31-bit hash under each permutation (a multiplication by an odd number)."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((len(starts), self.coordinates), np.int32)
        permuted = np.empty_like(values)
        for coordinate in range(self.coordinates):
            np.multiply(
                values,
                np.uint32(xxhash.xxh32_intdigest(b"", coordinate) | 1),
                out=permuted,
            )
            minima[:, coordinate] = np.minimum.reduceat(permuted, starts) >> 1
        return minima


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
