"""Vectorized word tokenization and shingling for batches of texts.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from partpulse.llm.batches import (
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``distinct[codes[i]]`` and begins at byte ``starts[i]``. ``bounds`` holds the word
    offsets that delimit the texts.
    """

    distinct: list[bytes]
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, self.distinct), np.uint64)[self.codes]


class Shingles(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes, with their counts in that text."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts into words, given the byte buffer and offsets from ``flatten_bytes``."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_delimiter = np.concatenate([[True], ~in_word])
    after_delimiter[offsets] = True
    is_word_start = in_word & after_delimiter[:-1]
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    encoded = words.dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    return Words(
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        starts,
        starts.searchsorted(offsets),
    )


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` words after ASCII lowercasing. Null text is treated as empty."""
    data, offsets = flatten_bytes(texts)
    words = split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    return build_shingles(words.hashes(), words.bounds, width)


def build_shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Build shingles of ``width`` hashes per text. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    num_shingles = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        rolling_hashes *= _GOLDEN
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    shingles = mix64(
        rolling_hashes[
            concat_ranges(
                offsets[:-1] + width * np.arange(len(num_shingles)), num_shingles
            )
        ]
    )
    shingle_offsets = sizes_to_bounds(num_shingles)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[shingle_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        run_starts.searchsorted(shingle_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
