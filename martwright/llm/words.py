"""Tokenize an Arrow batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Scripts that are written without spaces. Each character is treated as a word.
UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}]"
NOT_ALPHANUMERIC = r"[^\pL\pM\pN]+"

# The odd multiplier nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch. Text ``i`` is ``spellings`` at ``codes[bounds[i]:bounds[i + 1]]``."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one list of tokens per text."""
        encoded = token_lists.flatten().dictionary_encode()
        bounds = token_lists.offsets.to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.spellings)[self.codes]

    def nonempty(self) -> "Words":
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.spellings).to_numpy() == 0)[self.codes]
        )
        return Words(
            self.spellings,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def expand(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word into items, where dictionary entry ``i`` maps to the next ``sizes[i]`` items of a flat array.

        Returns the item indices and each text's offsets into those indices.
        """
        lengths = sizes[self.codes]
        offsets = np.append(0, np.cumsum(lengths))
        shifts = (np.cumsum(sizes) - sizes)[self.codes] - offsets[:-1]
        return np.repeat(shifts, lengths) + np.arange(offsets[-1]), offsets[self.bounds]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising the tokens."""
    return Words.of(pc.ascii_split_whitespace(texts)).nonempty()


def extract_normalised_words(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric tokens, so the result does not depend on text formatting."""
    raw_words = split_on_whitespace(texts)
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.spellings), UNSPACED_CHARACTER, r" \0 "
    )
    separated = pc.replace_substring_regex(lowercased, NOT_ALPHANUMERIC, " ")
    subtokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(separated))
    indices, bounds = raw_words.expand(pc.list_value_length(subtokens).to_numpy())
    normalised = Words.of(subtokens)
    return Words(normalised.spellings, normalised.codes[indices], bounds).nonempty()


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` words, indexed by start position."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes


def iter_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Group whole texts into index ranges of about ``target_bytes`` to limit the memory used by derived arrays."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return pairwise([0, *split_indices.tolist(), len(texts)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``target_bytes`` in their ``text`` column."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"], target_bytes):
            yield batch.slice(start, end - start)
