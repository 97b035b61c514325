"""Minimum-cost repair of conversation turn order, computed on grammar-compressed sequences.

A turn's symbol encodes only its role and fault, so the sequences are highly repetitive within and
across conversations. Re-Pair (Larsson and Moffat, 2000) compresses a batch into one grammar. Each
rule's min-plus transfer matrix over the turn-order states is computed once, as the product of its
two children's matrices. Every entry stores its audit (the edit script) as a rope, which is
flattened only for the optimal path.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple

# A turn's symbol is len(ROLE_CODES) * fault index + role index.
ROLE_CODES = "?sua"
FAULTS = (None, "blank", "duplicate", "truncated")
_NUM_TERMINALS = len(ROLE_CODES) * len(FAULTS)

# DFA for the valid order (s?(ua)+)?. States: start, after system, after user, after assistant.
START_STATE = 0
_TRANSITIONS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_EXPECTED_ROLES = "uuau"
_INSERTS_TO_END = (0, 2, 1, 0)

_BORDER, _GONE = -1, -2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but any retained ``truncated`` turn adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and an insert must cost something"
            )


class EditPath(NamedTuple):
    """The minimum-cost edits between two states, and the number of ``turns`` that result.

    ``rank`` orders the audits of all paths from one state lexicographically. Every audit ends with
    the edit of the last turn, so none is a prefix of another, and ranks can break ties without
    traversing a rope. A rope is either a pair of ropes or a leaf.
    """

    cost: int
    rank: Any
    turns: int
    rope: Any


# The best path through a run of turns, indexed by start state and then by end state.
TransferMatrix = list[dict[int, EditPath]]


def build_transfer_matrices(
    sequences: Sequence[Sequence[int]], costs: EditCosts
) -> list[TransferMatrix]:
    """Return the transfer matrix of each symbol sequence. Sequences must not be empty."""
    rules, compressed = re_pair_compress(sequences, _NUM_TERMINALS)
    matrices = [
        _build_turn_matrix(initial, fault, costs)
        for fault in FAULTS
        for initial in ROLE_CODES
    ]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    return [
        reduce(product, (matrices[symbol] for symbol in sequence))
        for sequence in compressed
    ]


def product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product: the matrix for the turns of ``left`` followed by ``right``."""
    return [
        _select_cheapest_paths(
            (
                end,
                EditPath(
                    a.cost + b.cost,
                    (a.rank, b.rank),
                    a.turns + b.turns,
                    (a.rope, b.rope),
                ),
            )
            for middle, a in paths.items()
            for end, b in right[middle].items()
        )
        for paths in left
    ]


def best_path_to_end(matrix: TransferMatrix, entry: int, costs: EditCosts) -> EditPath:
    """Return the minimum-cost path from state ``entry`` that ends in an accepting state."""
    closing_matrix = [
        {START_STATE: EditPath(n * costs.insert, 0, n, "I" * n)}
        for n in _INSERTS_TO_END
    ]
    return product([matrix[entry]], closing_matrix)[0][START_STATE]


def iter_leaves(rope: Any) -> Iterator[Any]:
    stack = [rope]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += reversed(node)
        else:
            yield node


def iter_repaired_turns(
    audit: str, symbols: Sequence[int], state: int
) -> Iterator[tuple]:
    """Yield ``(edit, original index, role code)`` per repaired turn. Inserted turns have index -1."""
    index = 0
    for edit in audit:
        if edit != "D":
            role_code = (
                ROLE_CODES[symbols[index] % len(ROLE_CODES)]
                if edit == "K"
                else _EXPECTED_ROLES[state]
            )
            state = _TRANSITIONS[state][role_code]
            yield edit, -1 if edit == "I" else index, role_code
        index += edit != "I"


def re_pair_compress(
    sequences: Iterable[Sequence[int]], first_rule_id: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Returns the grammar rules, numbered from ``first_rule_id``, and the compressed sequences.
    """
    symbols = [_BORDER]
    for sequence in sequences:
        symbols += [*sequence, _BORDER]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences: dict[tuple[int, int], set[int]] = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        occurrences[pair].add(pos)

    rules = []
    heap = []
    pending_pairs = set(occurrences)
    while True:
        for pair in pending_pairs:
            if _BORDER not in pair and len(occurrences[pair]) > 1:
                heapq.heappush(heap, (-len(occurrences[pair]), pair))
        if not heap:
            break
        neg_count, pair = heapq.heappop(heap)
        if len(occurrences[pair]) != -neg_count:
            pending_pairs = {pair}
            continue

        pending_pairs = set()
        for left in sorted(occurrences[pair]):
            if symbols[left] == _GONE:
                continue
            previous, right = prev_pos[left], next_pos[left]
            for pos in (previous, left, right):
                occurrences[symbols[pos], symbols[next_pos[pos]]].discard(pos)
            symbols[left], symbols[right] = first_rule_id + len(rules), _GONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (previous, left):
                pending_pairs.add(new_pair := (symbols[pos], symbols[next_pos[pos]]))
                occurrences[new_pair].add(pos)
        rules.append(pair)

    remaining = [symbol for symbol in symbols if symbol != _GONE]
    boundaries = [pos for pos, symbol in enumerate(remaining) if symbol == _BORDER]
    return rules, [remaining[start + 1 : end] for start, end in pairwise(boundaries)]


def _build_turn_matrix(
    initial: str, fault: str | None, costs: EditCosts
) -> TransferMatrix:
    """Build the transfer matrix for one turn preceded by up to two inserts.

    A third insert would only return to an earlier state.
    """
    penalty = costs.truncated * (fault == "truncated")

    def iter_paths_from(state: int) -> Iterator[tuple[int, EditPath]]:
        for inserts in range(3):
            edits = [("D", state, costs.delete)]
            if fault in (None, "truncated"):
                edits.append(
                    (
                        "R",
                        _TRANSITIONS[state][_EXPECTED_ROLES[state]],
                        costs.rerole + penalty,
                    )
                )
                if initial in _TRANSITIONS[state]:
                    edits.append(("K", _TRANSITIONS[state][initial], penalty))
            for edit, end, cost in edits:
                audit = "I" * inserts + edit
                yield end, EditPath(
                    inserts * costs.insert + cost, audit, inserts + (edit != "D"), audit
                )
            state = _TRANSITIONS[state][_EXPECTED_ROLES[state]]

    return [
        _select_cheapest_paths(iter_paths_from(state))
        for state in range(len(_TRANSITIONS))
    ]


def _select_cheapest_paths(
    paths: Iterable[tuple[int, EditPath]],
) -> dict[int, EditPath]:
    """Return the minimum-cost path to each end state, with ranks renumbered from 0."""
    best: dict[int, EditPath] = {}
    for end, path in paths:
        if end not in best or path[:2] < best[end][:2]:
            best[end] = path
    ends_by_rank = sorted(best, key=lambda end: best[end].rank)
    return {end: best[end]._replace(rank=rank) for rank, end in enumerate(ends_by_rank)}
