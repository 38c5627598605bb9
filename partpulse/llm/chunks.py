"""Batch text encoding that deduplicates chunks and encodes each one once.

A byte-level tokenizer never merges across the match boundaries of its split pattern. Some of these
boundaries can be detected from the surrounding bytes alone. Texts are split there into roughly
word-sized chunks, most of which are already cached.

Ids are stored as training loaders expect them: contiguous little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from partpulse.llm.batches import to_binary_array, flatten_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_LENGTH = 64

# Lookup table covering the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


class ChunkEncoder:
    """Caching text encoder that wraps a function mapping a list of chunks to their packed ids."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and each text's bounds. Nulls are treated as empty."""
        data, text_bounds = flatten_bytes(texts)
        chunk_bounds = _find_chunk_bounds(data, text_bounds)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        packed_ids = pa.array(
            self._look_up(chunks.dictionary.to_pylist()), pa.large_binary()
        )
        id_bytes, byte_offsets = flatten_bytes(packed_ids.take(chunks.indices))
        return (
            id_bytes.view(ID_TYPE),
            byte_offsets[chunk_bounds.searchsorted(text_bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, chunks))
        if len(self._known) > _MAX_CACHED_CHUNKS:
            # Evict the newest entries first, since frequent chunks tend to be cached early.
            for _ in range(len(self._known) - _MAX_CACHED_CHUNKS * 3 // 4):
                self._known.popitem()
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode_chunks(
            [chunks[i].decode(errors="replace") for i in miss_indices]
        )
        for i, ids in zip(miss_indices, encoded, strict=True):
            packed_ids[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[i]] = ids
        return packed_ids


def _find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that are ``SPLIT_PATTERN`` boundaries regardless of wider context."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # A space starts the next chunk unless it is followed by more whitespace.
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    # A single newline between visible characters is a separate match.
    newlines = (
        np.flatnonzero(is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]) + 1
    )
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
