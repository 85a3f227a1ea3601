"""Find the minimum-cost edits that make roles alternate, using block lookup tables (the Four Russians method).

A cost vector holds the cost of repairing the rest of a conversation from each state of the role automaton. After
subtracting its minimum, it has few possible values, so the transition for every vector and block of symbols can be
precomputed. A backward pass computes the vectors. A forward pass then picks, at each row, the alphabetically first
edit that is still optimal, which gives the lexicographically smallest of the minimum-cost edit scripts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from spinledger.llm.arrays import lengths_to_offsets, concat_ranges

# Automaton states. A valid conversation is empty, or an optional system message followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A row's symbol is its role, plus CUT_OFF if its text is truncated. NO_ROW pads a conversation's last block.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
CUT_OFF, UNUSABLE, NO_ROW = 4, 8, 9
N_SYMBOLS = 10
BLOCK_SIZE = 3

# Indexed by state: the expected role, the next state, and the number of turns missing if the conversation ends there.
EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MISSING_TURNS = (0, 2, 1, 0)

# Edits per row: delete (D), keep (K) or change the role (R). K and R may be preceded by an insertion (I).
EDIT_OPERATIONS = ("", "D", "IK", "IR", "K", "R")

# Id of the cost vector at the end of a conversation.
END_VECTOR_ID = 0


class RepairCosts(NamedTuple):
    """Edit costs as positive integers. `truncated` is an extra penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transitions(NamedTuple):
    """Lookup tables indexed by the id of the cost vector after a block of rows and by the block's symbol code.

    `vectors` holds the id of the vector before the block, and `costs` the minimum subtracted to normalise it.
    `states` is also indexed by the state before the block, and holds the state reached by the optimal edits.
    """

    vectors: np.ndarray
    costs: np.ndarray
    states: np.ndarray


class RepairTrace(NamedTuple):
    """The edit and preceding state for each row, and the total cost and final state for each sequence."""

    moves: np.ndarray
    states: np.ndarray
    costs: np.ndarray
    last_states: np.ndarray


class RepairTables:
    """Transition tables for single symbols and blocks. Methods take concatenated sequences and their `lengths`."""

    def __init__(self, costs: RepairCosts):
        if min(costs) < 1:
            raise ValueError("Every edit must have a cost.")
        vectors = [tuple(costs.insert * n_missing for n_missing in MISSING_TURNS)]
        vector_ids = {vectors[END_VECTOR_ID]: END_VECTOR_ID}
        rows = []
        for vector_after in vectors:
            for symbol in range(N_SYMBOLS):
                totals, moves, states = zip(
                    *(
                        min(_iter_candidate_moves(state, symbol, vector_after, costs))
                        for state in STATES
                    )
                )
                vector_before = tuple(total - min(totals) for total in totals)
                if vector_ids.setdefault(vector_before, len(vectors)) == len(vectors):
                    vectors.append(vector_before)
                rows.append(
                    (
                        vector_ids[vector_before],
                        min(totals),
                        *states,
                        *map(EDIT_OPERATIONS.index, moves),
                    )
                )
        table = np.array(rows, np.int32).reshape(len(vectors), N_SYMBOLS, -1)
        self.vectors = np.array(vectors)
        self.moves = table[..., 6:]
        self.single = self.blocks = Transitions(
            table[..., 0], table[..., 1], table[..., 2:6].astype(np.int8)
        )
        for _ in range(BLOCK_SIZE - 1):
            self.blocks = _prepend_symbol(self.single, self.blocks)

    def trace(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        behind: np.ndarray,
        entered: np.ndarray,
    ) -> RepairTrace:
        """Return the optimal edits, given each sequence's end vector id (`behind`) and initial state (`entered`)."""
        blocks, codes, offsets = _blocks(symbols, lengths)
        steps = list(_iter_block_steps(offsets))
        vector = behind.copy()
        state = entered.copy()
        costs = np.zeros(len(lengths), np.int64)
        vectors = np.empty_like(blocks)
        states = np.empty_like(blocks)
        for active, block_idx in reversed(steps):
            vectors[block_idx, -1] = vector[active]
            costs[active] += self.blocks.costs[vector[active], codes[block_idx]]
            vector[active] = self.blocks.vectors[vector[active], codes[block_idx]]
        for active, block_idx in steps:
            states[block_idx, 0] = state[active]
            state[active] = self.blocks.states[
                vectors[block_idx, -1], codes[block_idx], state[active]
            ]

        # With both boundaries known, each block is expanded independently: vectors backward, then states forward.
        for pos in range(BLOCK_SIZE - 1, 0, -1):
            vectors[:, pos - 1] = self.single.vectors[vectors[:, pos], blocks[:, pos]]
        for pos in range(BLOCK_SIZE - 1):
            states[:, pos + 1] = self.single.states[
                vectors[:, pos], blocks[:, pos], states[:, pos]
            ]
        costs += self.vectors[vector, entered] - self.vectors[behind, state]
        is_row = blocks != NO_ROW
        return RepairTrace(
            self.moves[vectors, blocks, states][is_row], states[is_row], costs, state
        )

    def transfers(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each sequence and end vector, return the final state per initial state, followed by the start vector id."""
        _, codes, offsets = _blocks(symbols, lengths)
        vectors = np.tile(
            np.arange(len(self.vectors), dtype=np.int32), (len(lengths), 1)
        )
        states = np.tile(np.array(STATES, np.int8), (*vectors.shape, 1))
        for active, block_idx in reversed(list(_iter_block_steps(offsets))):
            table_idx = vectors[active], codes[block_idx, None]
            states[active] = np.take_along_axis(
                states[active], self.blocks.states[table_idx], axis=-1
            )
            vectors[active] = self.blocks.vectors[table_idx]
        return np.dstack((states, vectors))


def compose_transfers(transfers: np.ndarray) -> np.ndarray:
    """Compose the transfer tables of consecutive sequences into a single table for their concatenation."""
    composed = transfers[-1]
    for transfer in transfers[-2::-1]:
        preceding = transfer[composed[:, -1]]
        composed = np.column_stack(
            (np.take_along_axis(composed, preceding[:, :-1], axis=1), preceding[:, -1])
        )
    return composed


def inner_ends(
    transfers: np.ndarray, behind: int, entered: int
) -> Iterator[tuple[int, int]]:
    """Yield the end vector id and initial state of each consecutive sequence, given those of their concatenation."""
    vectors = [behind]
    for transfer in transfers[:0:-1]:
        vectors.append(transfer[vectors[-1], -1])
    for transfer, vector in zip(transfers, reversed(vectors)):
        yield int(vector), int(entered)
        entered = transfer[vector, entered]


def _iter_candidate_moves(
    state: int, symbol: int, behind: Sequence[int], costs: RepairCosts
) -> Iterator[tuple[int, str, int]]:
    """Yield (remaining cost, edit code, next state) for each valid edit. `behind` is the cost vector after the row."""
    if symbol == NO_ROW:
        yield behind[state], "", state
    yield costs.delete + behind[state], "D", state
    if symbol >= UNUSABLE:
        return
    is_truncated, role = divmod(symbol, CUT_OFF)
    keep_cost = costs.truncated * is_truncated
    if (state, role) == (START, SYSTEM):
        yield keep_cost + behind[AFTER_SYSTEM], "K", AFTER_SYSTEM
    for prefix, base_cost, row_state in (
        ("", keep_cost, state),
        ("I", keep_cost + costs.insert, NEXT_STATE[state]),
    ):
        operation, rerole_cost = (
            ("K", 0) if role == EXPECTED_ROLE[row_state] else ("R", costs.rerole)
        )
        yield base_cost + rerole_cost + behind[
            NEXT_STATE[row_state]
        ], prefix + operation, NEXT_STATE[row_state]


def _prepend_symbol(single: Transitions, blocks: Transitions) -> Transitions:
    """Extend the block transitions by one leading symbol, which becomes the least significant digit of the code."""
    intermediate_ids = blocks.vectors
    n_vectors = len(blocks.vectors)
    return Transitions(
        single.vectors[intermediate_ids].reshape(n_vectors, -1),
        (single.costs[intermediate_ids] + blocks.costs[..., None]).reshape(
            n_vectors, -1
        ),
        np.take_along_axis(
            blocks.states[:, :, None], single.states[intermediate_ids], axis=-1
        ).reshape(n_vectors, -1, len(STATES)),
    )


def _blocks(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split symbols into padded blocks. Return the blocks, their codes, and each sequence's block offsets."""
    offsets = lengths_to_offsets(-(-lengths // BLOCK_SIZE))
    blocks = np.full((offsets[-1], BLOCK_SIZE), NO_ROW)
    blocks.ravel()[concat_ranges(BLOCK_SIZE * offsets[:-1], lengths)] = symbols
    return blocks, blocks @ N_SYMBOLS ** np.arange(BLOCK_SIZE), offsets


def _iter_block_steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block position, yield the indices of the sequences with a block there and the indices of those blocks."""
    n_blocks = np.diff(offsets)
    active = np.arange(len(offsets) - 1)
    for step in range(n_blocks.max(initial=0)):
        active = active[n_blocks[active] > step]
        yield active, offsets[active] + step
