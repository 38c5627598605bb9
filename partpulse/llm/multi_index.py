"""Binary quantization of vectors and exact Hamming search using multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

import numpy as np

from partpulse.llm.batches import sizes_to_bounds, concat_ranges

SUBSTRING = np.dtype("<u2")
SUBSTRING_BITS = 8 * SUBSTRING.itemsize

_SUBSTRINGS = np.arange(1 << SUBSTRING_BITS).astype(SUBSTRING)
# Entry n holds all XOR masks that flip exactly n bits of a substring.
_FLIP_MASKS = [
    _SUBSTRINGS[np.bitwise_count(_SUBSTRINGS) == n] for n in range(SUBSTRING_BITS + 1)
]


def learn_rotation(unit_vectors: np.ndarray, bits: int, steps: int = 20) -> np.ndarray:
    """Learn an orthogonal transform that maps the unit vectors close to hypercube vertices."""
    target = np.random.default_rng(0).standard_normal((unit_vectors.shape[1], bits))
    for _ in range(steps + 1):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        # Regularize toward the previous rotation to fix directions that the sample does not span.
        target = unit_vectors.T @ np.sign(unit_vectors @ rotation) + 0.001 * rotation
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return the packed sign bits of the rotated vectors, with one column per substring."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(SUBSTRING)


class MultiIndex:
    """One lookup table per substring position, mapping each value to the codes that have it."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = codes.view(np.uint64).T.copy()
        self._rows = [np.argsort(values, kind="stable") for values in codes.T]
        self._sizes = [
            np.bincount(values, minlength=len(_SUBSTRINGS)) for values in codes.T
        ]
        self._starts = [sizes_to_bounds(sizes) for sizes in self._sizes]

    def probe(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, row) index pairs found by widening the search to ``radius``.

        Probing 0 through ``radius`` finds every code within that distance. Each probe allows one
        more differing bit in one table, so a code missed by all of them must be farther away.
        """
        num_flips, table_idx = divmod(radius, len(self._rows))
        keys = (queries[:, table_idx, None] ^ _FLIP_MASKS[num_flips]).ravel()
        sizes = self._sizes[table_idx][keys]
        query_idx = np.repeat(
            np.arange(len(queries)), sizes.reshape(len(queries), -1).sum(axis=1)
        )
        return (
            query_idx,
            self._rows[table_idx][concat_ranges(self._starts[table_idx][keys], sizes)],
        )

    def distances(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming distance of each (query, row) pair."""
        total = np.zeros(len(row_idx), np.uint16)
        for query_words, indexed_words in zip(queries.view(np.uint64).T, self._words):
            total += np.bitwise_count(query_words[query_idx] ^ indexed_words[row_idx])
        return total
