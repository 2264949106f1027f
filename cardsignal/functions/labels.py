"""Class labels derived from the loyalty score."""

from collections.abc import Sequence
from itertools import pairwise

# Loyalty scores below these thresholds mark an outlier, most likely a cancelled account.
OUTLIER_THRESHOLD = -33.0
META_OUTLIER_THRESHOLD = -32.0

# Edges of the four loyalty score bins.
TARGET_BIN_EDGES = (-36.0, -18.0, -0.5, 0.5, 18.0)


def outlier_label(target: str = "target", below: float = OUTLIER_THRESHOLD) -> str:
    """Return 1 if the target is below the threshold, 0 if not, and null for an unlabelled card."""
    return f"int({target} < {below}D)"


def bin_label(target: str = "target", edges: Sequence[float] = TARGET_BIN_EDGES) -> str:
    """Return the index of the target's ``(low, high]`` bin, or null if it is outside all bins."""
    cases = [
        f"WHEN {target} > {low}D AND {target} <= {high}D THEN {bin_index}"
        for bin_index, (low, high) in enumerate(pairwise(edges))
    ]
    return f"CASE {' '.join(cases)} END"
