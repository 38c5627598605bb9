"""Byte-level BPE as a tree reduction.

Encodings form a monoid: those of two neighbouring byte strings can be joined into that of the whole
by encoding only a window around the boundary again. So a string is encoded by halves, from single
bytes upwards, and halves that recur are remembered.

The join is exact because a token sequence is a BPE encoding if and only if each two neighbours in
it are the encoding of their own bytes; see Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023). Once a window keeps its outermost tokens, each pair of neighbours in the
result stood side by side in the left half, the window or the right half, so the result is final.
"""

import base64
import struct
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from partpulse.llm.batches import (
    Kernel,
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    with_computed_columns,
)
from partpulse.llm.chunks import ID_TYPE, SPLIT_PATTERN, ChunkEncoder

Tokens = tuple[bytes, ...]

_ENCODED_SCHEMA = {"ids": "binary", "n_tokens": "bigint"}
_DECODED_SCHEMA = {"decoded": "binary"}

# This engine has the same Unicode version as the readers of rank files, and so the same letters.
_PRE_TOKENIZER = Split(Regex(SPLIT_PATTERN), "isolated")
_CACHE_SIZE = 1 << 16
_SHORT_BYTES = 32
_DECODING_FAN_IN = 256


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64, and its id, which is also its merge rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, packed as little-endian unsigned 32-bit integers, and their count ``n_tokens``.

    Each match of ``SPLIT_PATTERN`` is encoded on its own. There are no special tokens, and a null
    text has no ids, like an empty one.
    """
    return with_computed_columns(
        documents, _ENCODED_SCHEMA, _make_encoding_kernel(documents, ranks), text_column
    )


def decode(
    rows: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the bytes of the packed ids: empty for null, null if an id is unknown."""
    return with_computed_columns(
        rows, _DECODED_SCHEMA, _make_decoding_kernel(ranks), ids_column
    )


def encode_and_decode(
    documents: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """``encode`` and then ``decode``, with one worker per task instead of two."""
    encoding = _make_encoding_kernel(documents, ranks)
    decoding = _make_decoding_kernel(ranks)

    def kernel(texts: pa.Array) -> tuple:
        ids, counts = encoding(texts)
        return ids, counts, *decoding(ids)

    return with_computed_columns(
        documents, _ENCODED_SCHEMA | _DECODED_SCHEMA, kernel, text_column
    )


class TreeEncoder:
    """Encodes byte strings with merge ranks that include every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of each chunk. A match that is a token is taken as it is."""
        ranks, packed = self._ranks, []
        for chunk in chunks:
            tokens: list[bytes] = []
            for piece in _pre_tokenize(chunk):
                tokens += (piece,) if piece in ranks else self.reduce(piece)
            packed.append(struct.pack(f"<{len(tokens)}I", *map(ranks.get, tokens)))
        return packed

    def reduce(self, piece: bytes) -> Tokens:
        """The encoding of one or more bytes, joined from those of their halves."""
        if len(piece) == 1:
            return (piece,)
        middle = len(piece) // 2
        half = self._short_half if middle < _SHORT_BYTES else self._long_half
        return self.join(half(piece[:middle]), half(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The encoding of the bytes of two encodings, one after the other."""
        if not (left and right):
            return left + right
        before = after = 1
        window = self._remembered_merge((left[-1], right[0]))
        while True:
            left_holds = before >= len(left) or window[0] == left[-before]
            right_holds = after >= len(right) or window[-1] == right[after - 1]
            if left_holds and right_holds:
                return left[:-before] + window + right[after:]
            before *= 1 if left_holds else 2
            after *= 1 if right_holds else 2
            merge = self._remembered_merge if before + after <= 4 else self._merge
            window = merge(left[-before:] + right[:after])

    def _merge(self, window: Tokens) -> Tokens:
        """Encode a window's bytes afresh: merge the pair of lowest rank, leftmost first."""
        data, rank = b"".join(window), self._ranks.get
        size = len(data)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = ((rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        queue = sorted(pair for pair in pairs if pair[0] is not None)
        while queue:
            _, start, middle, end = heappop(queue)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], starts[end], ends[middle] = end, start, 0
            if start and (found := rank(data[starts[start] : end])) is not None:
                heappush(queue, (found, starts[start], start, end))
            if end < size and (found := rank(data[start : ends[end]])) is not None:
                heappush(queue, (found, start, end, ends[end]))
        return tuple(data[start:end] for start, end in enumerate(ends) if end)

    @cached_property
    def _short_half(self) -> Callable[[bytes], Tokens]:
        return lru_cache(_CACHE_SIZE)(self.reduce)

    @cached_property
    def _long_half(self) -> Callable[[bytes], Tokens]:
        """Long halves recur only within a run, which has a few different ones on each level."""
        return lru_cache(64)(self.reduce)

    @cached_property
    def _remembered_merge(self) -> Callable[[Tokens], Tokens]:
        return lru_cache(_CACHE_SIZE)(self._merge)


def _make_encoding_kernel(documents: DataFrame, ranks: Mapping[bytes, int]) -> Kernel:
    shared = documents.sparkSession.sparkContext.broadcast(TreeEncoder(ranks))

    def kernel(texts: pa.Array) -> tuple:
        ids, bounds = _get_worker_encoder(shared)(texts)
        return to_binary_array(ids, bounds), np.diff(bounds)

    return kernel


def _make_decoding_kernel(ranks: Mapping[bytes, int]) -> Kernel:
    by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(by_id.get, range(max(by_id) + 2)), pa.large_binary())

    def kernel(packed: pa.Array) -> tuple[pa.Array]:
        data, bounds = flatten_bytes(packed)
        leaves = tokens.take(np.minimum(data.view(ID_TYPE), len(tokens) - 1))
        return (_concatenate(leaves, bounds // ID_TYPE.itemsize),)

    return kernel


def _pre_tokenize(chunk: str) -> list[bytes]:
    if chunk.isascii() and chunk.removeprefix(" ").isalpha():
        return [chunk.encode()]
    return [match.encode() for match, _ in _PRE_TOKENIZER.pre_tokenize_str(chunk)]


@lru_cache(maxsize=1)
def _get_worker_encoder(shared: Broadcast[TreeEncoder]) -> ChunkEncoder:
    """What it has learned about chunks serves all tasks of a worker."""
    return ChunkEncoder(shared.value.encode_chunks)


def _concatenate(nodes: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join neighbouring nodes level by level, until one is left between each two bounds."""
    nothing = pa.scalar(b"", pa.large_binary())
    while (np.diff(bounds) != 1).any():
        parents = np.maximum(-(-np.diff(bounds) // _DECODING_FAN_IN), 1)
        firsts = np.repeat(bounds[:-1], parents) + _DECODING_FAN_IN * concat_ranges(
            0, parents
        )
        children = pa.LargeListArray.from_arrays(np.append(firsts, bounds[-1]), nodes)
        nodes = pc.binary_join(children, nothing)
        bounds = sizes_to_bounds(parents)
    return nodes
