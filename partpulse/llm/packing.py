"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity dimensions: tokens, documents, and attention cost, which is the sum of
the squared lengths of its pieces. Pieces are placed longest first. Each goes to the sequence that
fits it in every dimension and has the smallest weighted norm of relative remaining capacity after
placement. See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), and Panigrahy et
al., "Heuristics for Vector Bin Packing" (2011).
"""

import json
import math
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from partpulse.llm.batches import (
    sizes_to_bounds,
    to_binary_array,
    map_groups,
    concat_ranges,
    run_bounds,
    with_computed_columns,
)
from partpulse.llm.chunks import ID_TYPE, ChunkEncoder
from partpulse.sources.scratch import materialize_with_metric

GROUP_PIECES = 100_000

_PIECES_SCHEMA = {
    "pieces": "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
}
_PLACEMENT_SCHEMA = {"row": "bigint", "sequence_id": "bigint", "offset": "bigint"}
_CHUNKS_PER_CALL = 4096


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one training sequence.

    Attributes:
        tokens: Sequence length in tokens.
        documents: Maximum number of pieces per sequence.
        attention: Maximum attention cost, as a fraction of the cost of one full-length piece. A
            piece that exceeds this limit by itself gets its own sequence.
        weights: Weights of the remaining token, document and attention capacity in the norm.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: Path | str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns one row per piece with the document id, a zero-based ``piece`` index, ``start``,
    ``length`` and packed token ``ids``. ``end_id`` is appended to each document, so a null or empty
    text yields a one-token piece. Only documents longer than ``max_tokens`` are split, and only
    their first piece can be shorter than that. The tokenizer must be byte-level. Special tokens in
    the input are encoded as ordinary text.
    """
    definition = _load_byte_level_definition(tokenizer_path)

    def split_batch(texts: pa.Array) -> tuple[pa.Array]:
        token_ids, bounds = _get_worker_encoder(definition)(texts)
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // max_tokens)
        piece_idx = concat_ranges(0, piece_counts)
        ends = (
            np.repeat(doc_lengths - (piece_counts - 1) * max_tokens, piece_counts)
            + piece_idx * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        fields = (
            piece_idx,
            ends - lengths,
            lengths,
            to_binary_array(token_ids, sizes_to_bounds(lengths)),
        )
        pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
        return (pa.ListArray.from_arrays(sizes_to_bounds(piece_counts), pieces),)

    with_pieces = with_computed_columns(
        documents, _PIECES_SCHEMA, split_batch, text_column
    )
    return with_pieces.select(id_column, inline("pieces"))


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    id_column: str = "doc_id",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it. Duplicate rows are all placed.

    Pieces are hash-partitioned into groups of about ``group_pieces``, which are packed
    independently. Only lengths, not token ids, are sent to the packing step. A piece with a null
    length, or one that cannot fit, gets null in both columns.
    """
    payload = struct(
        *(pieces[f"`{c}`"] for c in pieces.drop("sequence_id", "offset").columns)
    )
    with_row_ids = pieces.select(
        payload.alias("own"), monotonically_increasing_id().alias("row")
    )
    materialized, num_pieces = materialize_with_metric(with_row_ids, count("*"))
    num_groups = max(math.ceil(num_pieces / group_pieces), 1)
    piece_hash = xxhash64(col("own")[id_column], "own.piece")
    lengths = materialized.filter(col("own.length").between(1, capacity.tokens)).select(
        pmod(piece_hash, num_groups).alias("group"),
        piece_hash.alias("draw"),
        "row",
        "own.length",
    )
    place_batch = partial(_place_pieces, capacity, num_groups)
    placements = map_groups(
        lengths, _PLACEMENT_SCHEMA, place_batch, "group", desc("length"), "draw", "row"
    )
    return materialized.join(placements, "row", "left").select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids``, ``documents`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    by_sequence = placed_pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(sorted_pieces.alias("parts")).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.id AS documents",
        "parts.offset AS offsets",
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset, given ``lengths`` in descending order.

    Ties go to the sequence opened first. The best sequence for a piece remains the best for further
    pieces of that length until it is full, so all pieces of one length are placed in one step.
    """
    limits = capacity.limits
    weights = np.array(capacity.weights)
    remaining = np.tile(limits, (len(lengths), 1))
    num_open = 0
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for start, end in pairwise(run_bounds(lengths)):
        length = int(lengths[start])
        piece_idx = np.arange(end - start)
        demand = np.array([length, 1, min(length**2, limits[2])])
        open_candidates = np.flatnonzero(remaining[:num_open, 0] >= length)
        norms = (((remaining[open_candidates] - demand) / limits) ** 2 * weights).sum(
            axis=1
        )
        candidates = np.concatenate(
            [open_candidates[np.argsort(norms, kind="stable")], num_open + piece_idx]
        )
        slot_bounds = sizes_to_bounds((remaining[candidates] // demand).min(axis=1))
        candidate_idx = slot_bounds.searchsorted(piece_idx, "right") - 1
        assigned = sequences[start:end] = candidates[candidate_idx]
        offsets[start:end] = (
            limits[0]
            - remaining[assigned, 0]
            + (piece_idx - slot_bounds[candidate_idx]) * length
        )
        np.subtract.at(remaining, assigned, demand)
        num_open = max(num_open, assigned.max() + 1)
    return sequences, offsets


def _place_pieces(
    capacity: SequenceCapacity, groups: int, pieces: pa.RecordBatch
) -> tuple:
    group_ids = pieces["group"].to_numpy()
    lengths = pieces["length"].to_numpy()
    placements = [
        best_fit(lengths[start:end], capacity)
        for start, end in pairwise(run_bounds(group_ids))
    ]
    sequences, offsets = np.hstack(placements)
    return pieces["row"], sequences * groups + group_ids, offsets


def _load_byte_level_definition(path: Path | str) -> str:
    """Read a tokenizer file and validate that it pre-tokenizes as ``ChunkEncoder`` assumes."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_non_special_tokens = not all(
        token["special"] for token in config["added_tokens"]
    )
    alters_text = any(config[step] for step in ("normalizer", "truncation", "padding"))
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_non_special_tokens
        or alters_text
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> ChunkEncoder:
    """Return a per-worker encoder, so its chunk cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return ChunkEncoder(partial(_tokenize, tokenizer))


def _tokenize(tokenizer: Tokenizer, chunks: list[str]) -> list[bytes]:
    packed = []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        bounds = sizes_to_bounds(np.bincount(encoding.word_ids, minlength=len(batch)))
        packed += to_binary_array(np.array(encoding.ids, ID_TYPE), bounds).to_pylist()
    return packed
