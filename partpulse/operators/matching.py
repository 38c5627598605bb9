"""Fuzzy matching of misspelt names to known names by edit distance, without a cross join.

If a name is split into k + 1 segments, k edits leave at least one segment intact and shift it by at
most k positions (Li et al., "Pass-Join", 2011). Joining on segments therefore finds every name
within k edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    explode,
    expr,
    inline,
    levenshtein,
    lit,
    nullif,
    sequence,
)


def find_fuzzy_matches(
    texts_df: DataFrame, known_df: DataFrame, by: Sequence[str], max_edits: int
) -> DataFrame:
    """Join each ``text`` to candidate ``known_text`` values with the same ``by`` columns.

    The candidates include every name within ``max_edits``, and ``edit_distance`` is set only for
    those. Each text has at least one row, and a candidate may appear more than once.
    """
    segment_index = explode(sequence(lit(0), lit(max_edits)))
    segments_df = (
        known_df.withColumns({"_length": char_length("known_text"), "_shift": lit(0)})
        .withColumn("_piece_no", segment_index)
        .withColumn("_piece", _piece("known_text", max_edits))
        .drop("_shift")
    )
    probes_df = (
        texts_df.select("*", inline(_candidate_segment_positions(max_edits)))
        .withColumn("_length", expr("char_length(text) - _growth"))
        .filter("_length >= 0")
        .withColumn("_piece", _piece("text", max_edits))
        .drop("_shift", "_growth")
    )
    segment_keys = ["_length", "_piece_no", "_piece"]
    distance = nullif(levenshtein("text", "known_text", max_edits), lit(-1))
    candidates_df = probes_df.join(segments_df, [*by, *segment_keys], "left").drop(
        *segment_keys
    )
    return candidates_df.withColumn("edit_distance", distance)


def _candidate_segment_positions(max_edits: int) -> Column:
    """Return the segment positions to probe in a text ``_growth`` longer than the known name.

    At least one intact segment has no more edits than segments to its left, and likewise to its
    right. This bounds its shift from both ends.
    """
    offsets = range(-max_edits, max_edits + 1)
    positions = (
        f"struct({length_diff} AS _growth, {segment_index} AS _piece_no, {shift} AS _shift)"
        for length_diff in offsets
        for segment_index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    )
    return expr(f"array({', '.join(positions)})")


def _piece(text_col: str, max_edits: int) -> Column:
    start = f"(_length * _piece_no div {max_edits + 1})"
    end = f"(_length * (_piece_no + 1) div {max_edits + 1})"
    return expr(
        f"substring({text_col}, int({start} + _shift + 1), int({end} - {start}))"
    )
