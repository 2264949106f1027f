"""Find the minimum-cost edits that give a conversation chunk a valid role sequence.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. Each lattice node is a (rows consumed, grammar state) pair, and each edge is an edit. An
*audit* string encodes a path with one letter per edit.

A *shape* encodes each row as two characters: its role's initial, or ``?``, and its defect's
initial, or ``-``. The last chunk of a conversation ends with ``END_MARKER``. Turns are only
inserted before a row, so no audit of a chunk is a prefix of another with the same cost. The
lexicographically smallest audit of a conversation is therefore a concatenation of the smallest
audits of its chunks.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Grammar states. A complete conversation starts and ends in OPEN.
OPEN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
TRANSITIONS = {
    (OPEN, "s"): AFTER_SYSTEM,
    (OPEN, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
ACCEPTING_STATES = (OPEN, AFTER_ASSISTANT)
END_MARKER = "$$"

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# Cost of retaining a row, by defect code. Blank and duplicate rows must be deleted.
RETENTION_COSTS = {"-": 0, "t": 1}

Node = tuple[int, int]

# A chunk's (exit state, cost) pairs for each entry state, sorted by audit string.
TransitionCosts = Sequence[Sequence[Sequence[int]]]


class Path(NamedTuple):
    """A sequence of edits. Paths compare by cost, then by audit string."""

    cost: float
    audit: str


NO_PATH = Path(math.inf, "")


class Frontier:
    """One side of a bidirectional Dijkstra search: ``direction`` is 1 (forward) or -1 (reverse).

    Zero-cost edges always consume a row. Visiting equal-cost nodes in row order therefore ensures
    that all minimum-cost paths to a node are on the heap before the first is popped, so that one
    has the smallest audit string.
    """

    def __init__(self, edges: dict[Node, list], origin: Node, direction: int):
        self.settled: dict[Node, Path] = {}
        self._edges = edges
        self._direction = direction
        self._heap = [(0, 0, "", origin)]

    def reach(self) -> float:
        """Return the lowest cost of any unsettled node, or infinity if none is reachable."""
        while self._heap and self._heap[0][-1] in self.settled:
            heapq.heappop(self._heap)
        return self._heap[0][0] if self._heap else math.inf

    def advance(self, opposite: "Frontier") -> Path:
        """Settle the nearest node and return the best complete path linking it to ``opposite``."""
        cost, _, audit, node = heapq.heappop(self._heap)
        self.settled[node] = Path(cost, audit)
        best = NO_PATH
        for edit, weight, neighbour in self._edges[node]:
            edits = self._joined(audit, edit)
            if rest := opposite.settled.get(neighbour):
                best = min(
                    best,
                    Path(cost + weight + rest.cost, self._joined(edits, rest.audit)),
                )
            if neighbour not in self.settled:
                row_order = self._direction * neighbour[0]
                heapq.heappush(self._heap, (cost + weight, row_order, edits, neighbour))
        return best

    def _joined(self, audit: str, extension: str) -> str:
        return audit + extension if self._direction > 0 else extension + audit


class EditLattice:
    """Graph of all possible edit sequences for the rows encoded by a shape."""

    def __init__(self, shape: str):
        self._rows = [shape[i : i + 2] for i in range(0, len(shape), 2)]
        self._forward = defaultdict(list)
        self._reverse = defaultdict(list)
        for i, row in enumerate(self._rows):
            for state in STATES:
                for edit, weight, next_state in _candidate_edits(row, state):
                    target = (i + (edit != INSERT), next_state)
                    self._forward[i, state].append((edit, weight, target))
                    self._reverse[target].append((edit, weight, (i, state)))

    def cheapest(self, entry: int = OPEN, leave: int = OPEN) -> Path:
        """Return the minimum-cost path between two states, breaking ties by smallest audit string.

        The search continues after the frontiers meet, until no other path of equal cost can be
        found.
        """
        active = Frontier(self._forward, (0, entry), 1)
        opposite = Frontier(self._reverse, (len(self._rows), leave), -1)
        best = min(active.advance(opposite), opposite.advance(active))
        while (
            bound := active.reach() + opposite.reach()
        ) <= best.cost and bound < math.inf:
            best = min(best, active.advance(opposite))
            active, opposite = opposite, active
        return best

    def passages(self) -> TransitionCosts:
        """Return the state-to-state transition costs used to chain this chunk with others."""
        table = []
        for entry in STATES:
            paths = {
                dst: path
                for dst in STATES
                if (path := self.cheapest(entry, dst)) != NO_PATH
            }
            exit_states = sorted(paths, key=lambda dst: paths[dst].audit)
            table.append([(dst, paths[dst].cost) for dst in exit_states])
        return table

    def outcome(
        self, audit: str, entry: int = OPEN
    ) -> Iterator[tuple[int | None, str | None]]:
        """Replay an audit string and yield (row index, new role) for each resulting turn.

        The index is None for inserted turns, and the role is None for turns kept unchanged.
        """
        node = (0, entry)
        for op in audit:
            i, state = node
            node = next(target for edit, _, target in self._forward[node] if edit == op)
            if op != DELETE:
                yield None if op == INSERT else i, (
                    None if op == KEEP else _expected_role(state)
                )


def best_chunk_paths(
    stretches: Sequence[TransitionCosts], entry: int
) -> list[tuple[int, list[int]]]:
    """Return the best path through consecutive chunks to each state, sorted by audit string.

    Each path is its cost and the states at every chunk boundary, including the entry and exit.
    """
    paths = [(0, [entry])]
    for transition_costs in stretches:
        candidates = [
            (cost + chunk_cost, states, dst)
            for cost, states in paths
            for dst, chunk_cost in transition_costs[states[-1]]
        ]
        best = {}
        for i, (cost, _, dst) in enumerate(candidates):
            best[dst] = min(best.get(dst, (math.inf, 0)), (cost, i))
        selected = [candidates[i] for i in sorted(i for _, i in best.values())]
        paths = [(cost, [*states, dst]) for cost, states, dst in selected]
    return paths


def chained_passages(stretches: Sequence[TransitionCosts]) -> TransitionCosts:
    """Combine the transition costs of consecutive chunks into a single table."""
    return [
        [(states[-1], cost) for cost, states in best_chunk_paths(stretches, entry)]
        for entry in STATES
    ]


def borders(stretches: Sequence[TransitionCosts], entry: int, leave: int) -> list[int]:
    """Return the chunk boundary states along the best path from ``entry`` to ``leave``."""
    return next(
        states
        for _, states in best_chunk_paths(stretches, entry)
        if states[-1] == leave
    )


def _candidate_edits(row: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Yield (edit, cost, next state) for each edit allowed at or before ``row`` in ``state``."""
    role_code, defect_code = row
    expected_state = TRANSITIONS[state, _expected_role(state)[0]]
    yield INSERT, EDIT_COSTS[INSERT], expected_state
    if row == END_MARKER:
        if state in ACCEPTING_STATES:
            yield "", 0, OPEN
        return
    yield DELETE, EDIT_COSTS[DELETE], state
    if defect_code in RETENTION_COSTS:
        yield REROLE, EDIT_COSTS[REROLE] + RETENTION_COSTS[defect_code], expected_state
        if (state, role_code) in TRANSITIONS:
            yield KEEP, EDIT_COSTS[KEEP] + RETENTION_COSTS[defect_code], TRANSITIONS[
                state, role_code
            ]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"
