"""Parameters and recall estimates for a chosen-path forest.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Two sets share
a MinHash token with probability equal to their Jaccard similarity. Each node selects one or two
tokens and, for each token, partitions its sets into child nodes by token value. Similar sets
therefore tend to collide along some path, while dissimilar sets are separated early.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from partpulse.llm.words import Shingles, mix64

# Number of one-byte MinHash tokens per sketch.
SKETCH_TOKENS = 128

# Fraction of the false-negative budget allotted to each filter on matching token counts.
_SCREENING_MISS_RATE = 0.001


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees that together find pairs with at least ``threshold_pct`` similarity.

    Attributes:
        threshold_pct: Minimum Jaccard similarity, in percent, for two sets to match.
        recall: Worst-case probability of finding a matching pair: its similarity is exactly at the
            threshold, and all its shared nodes are oversized down to the last level. Determines
            the number of trees. Two sets that share any small node are always compared.
        depth: Maximum tree depth. Nodes still oversized at this level are compared block by block.
    """

    threshold_pct: int = 75
    recall: float = 0.999
    depth: int = 10

    def __post_init__(self) -> None:
        if not (
            50 <= self.threshold_pct <= 100 and 0 < self.recall < 1 and self.depth >= 1
        ):
            raise ValueError(
                "need a threshold of 50 to 100, a recall below 1 and at least 1 level"
            )

    def fan_out(self, level: int) -> int:
        """Return the number of tokens to split on to reach ``level``.

        This is two if a matching pair's expected number of shared paths would otherwise drop
        below one.
        """
        bits_per_level = math.log2(100 / self.threshold_pct)
        return 2 ** (
            math.ceil(level * bits_per_level) - math.ceil((level - 1) * bits_per_level)
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens required to compare two full sets."""
        return self._fewest_agreeing(SKETCH_TOKENS)[0]

    @cached_property
    def min_shared_nodes(self) -> int:
        """Minimum number of first-level nodes a set must share with others to avoid pruning."""
        return self._fewest_agreeing(self.trees * self.fan_out(1))[0]

    @cached_property
    def trees(self) -> int:
        return next(n for n in count(1) if self.loss(n, self.depth) <= 1 - self.recall)

    def loss(self, n_trees: int, level: int) -> float:
        """Return the false-negative rate for pairs at the threshold when compared at ``level``."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        separation_prob = np.zeros(len(match_counts))
        for step in range(level, 0, -1):
            # The first level has dedicated tokens. All deeper levels sample from the same sketch.
            match_prob = (
                match_counts / SKETCH_TOKENS if step > 1 else self.threshold_pct / 100
            )
            separation_prob = (
                1 - match_prob + match_prob * separation_prob
            ) ** self.fan_out(step)
        screening_miss_probs = (
            self._fewest_agreeing(n)[1]
            for n in (SKETCH_TOKENS, n_trees * self.fan_out(1))
        )
        return float(
            self._agreement_odds(SKETCH_TOKENS) @ separation_prob**n_trees
            + sum(screening_miss_probs)
        )

    def embed(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-level node ids and sketch of each set. Empty sets get zeros."""
        n_first_level = self.trees * self.fan_out(1)
        non_empty = shingles.sizes > 0
        multipliers = (
            mix64(np.arange(1, n_first_level + SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
        )
        minhashes = np.zeros((len(non_empty), len(multipliers)), np.uint64)
        starts = shingles.bounds[:-1][non_empty]
        for i, multiplier in enumerate(multipliers):
            minhashes[non_empty, i] = np.minimum.reduceat(
                shingles.hashes * multiplier, starts
            )
        tokens = mix64(minhashes)
        return tokens[:, :n_first_level].astype(np.int64), tokens[
            :, n_first_level:
        ].astype(np.uint8)

    def _fewest_agreeing(self, n_tokens: int) -> tuple[int, float]:
        """Return a match-count cutoff that nearly all similar pairs reach, and its miss rate."""
        pmf = self._agreement_odds(n_tokens)
        min_matches = int(
            pmf.cumsum().searchsorted(_SCREENING_MISS_RATE * (1 - self.recall), "right")
        )
        return min_matches, pmf[:min_matches].sum()

    def _agreement_odds(self, n: int) -> np.ndarray:
        """Return the binomial PMF of matches among ``n`` tokens for a pair at the threshold."""
        p = self.threshold_pct / 100
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
