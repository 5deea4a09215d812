"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns use Python's syntax for literals, character classes, groups, alternation and greedy quantifiers,
and ``(?i:...)`` for ASCII case-insensitive matching. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from re import _parser as syntax

import numpy as np

# This byte is invalid in UTF-8 and never matched, so it safely delimits texts scanned in one batch.
SEPARATOR = b"\xff"

MAX_PATTERNS = 63
MAX_STATES = 50_000
LANE_BYTES = 512

_CLASS_ESCAPES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_ALL_BYTES = frozenset(range(SEPARATOR[0]))


@dataclass(frozen=True)
class Automaton:
    """A DFA. ``transitions[state, classes[byte]]`` is the next state; bit ``i`` of ``accepts`` is pattern ``i``."""

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int | None

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of bytes that lead to an accepting state, and the pattern bitmask at each.

        The input is split into lanes that run in lockstep, each speculatively from the start state.
        A lane whose entry state was mispredicted is rerun until it converges with its first pass. If it
        never converges, as in a long run of spaces, the state is propagated sequentially through later lanes.
        """
        num_lanes = -(-len(data) // LANE_BYTES)
        padded = np.full(num_lanes * LANE_BYTES, SEPARATOR[0], np.uint8)
        padded[: len(data)] = data
        symbols_by_step = self.classes[
            np.ascontiguousarray(padded.reshape(num_lanes, LANE_BYTES).T)
        ]
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]

        entry_states = np.full(num_lanes, self.start, np.int32)
        states = np.empty(symbols_by_step.shape, np.int32)
        state = entry_states
        for step, symbols in enumerate(symbols_by_step):
            state = states[step] = table.take(state * num_classes + symbols)
        rerun_lanes = np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1
        state = entry_states[rerun_lanes] = states[-1, rerun_lanes - 1]
        for step, symbols in enumerate(symbols_by_step):
            state = table.take(state * num_classes + symbols[rerun_lanes])
            differs = state != states[step, rerun_lanes]
            rerun_lanes = rerun_lanes[differs]
            state = state[differs]
            if not len(rerun_lanes):
                break
            states[step, rerun_lanes] = state
        for lane in np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1:
            while lane < num_lanes and entry_states[lane] != states[-1, lane - 1]:
                lane_states = accumulate(
                    symbols_by_step[:, lane].tolist(),
                    self.transitions.item,
                    initial=states.item(-1, lane - 1),
                )
                entry_states[lane], *states[:, lane] = lane_states
                lane += 1

        step, lane = np.nonzero((self.accepts != 0).take(states))
        positions = lane * LANE_BYTES + step
        order = np.argsort(positions)
        return positions[order], self.accepts[states[step, lane]][order]

    def longest_match(self, data: bytes, start: int, limit: int) -> int | None:
        """Return the end offset of the longest match from ``start`` that ends at or before ``limit``, or None."""
        state = self.start
        end = start if self.accepts.item(state) else None
        for position in range(start, limit):
            state = self.transitions.item(state, self.classes.item(data[position]))
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = position + 1
        return end


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile all patterns into a single DFA, anchored at the first input byte.

    With ``search_backwards``, the DFA is unanchored, reads reversed text, and accepts wherever a match begins.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa = _NFA(search_backwards)
    start = nfa.new_state()
    if search_backwards:
        nfa.moves[start].append((frozenset(range(256)), start))
    final_states = []
    for pattern in patterns:
        parsed = syntax.parse(pattern.encode())
        ignore_case = bool(parsed.state.flags & re.IGNORECASE)
        final_states.append(nfa.add_sequence(parsed, nfa.follow(start), ignore_case))
    return _minimise(*_determinise(nfa, start, final_states))


@dataclass
class _NFA:
    """A Thompson NFA, with byte-set transitions (``moves``) and epsilon transitions (``free_moves``) per state."""

    backwards: bool
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free_moves: list[list[int]] = field(default_factory=list)

    def new_state(self) -> int:
        self.moves.append([])
        self.free_moves.append([])
        return len(self.moves) - 1

    def follow(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        next_state = self.new_state()
        for state in states:
            self.free_moves[state].append(next_state)
        return next_state

    def add_sequence(self, items: Sequence, state: int, ignore_case: bool) -> int:
        for opcode, value in reversed(list(items)) if self.backwards else items:
            state = self._add_item(opcode, value, state, ignore_case)
        return state

    def _add_item(
        self, opcode: object, value: object, state: int, ignore_case: bool
    ) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            ignore_case = (
                ignore_case or bool(add_flags & re.IGNORECASE)
            ) and not del_flags & re.IGNORECASE
            return self.add_sequence(items, state, ignore_case)
        if opcode is syntax.BRANCH:
            return self.follow(
                *(
                    self.add_sequence(items, self.follow(state), ignore_case)
                    for items in value[1]
                )
            )
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, items = value
            for _ in range(min_repeats):
                state = self.add_sequence(items, state, ignore_case)
            if max_repeats is syntax.MAXREPEAT:
                loop_state = self.follow(state)
                self.free_moves[
                    self.add_sequence(items, loop_state, ignore_case)
                ].append(loop_state)
                return self.follow(loop_state)
            for _ in range(max_repeats - min_repeats):
                state = self.follow(
                    state, self.add_sequence(items, self.follow(state), ignore_case)
                )
            return state
        next_state = self.new_state()
        self.moves[state].append((_byte_set(opcode, value, ignore_case), next_state))
        return next_state

    def closure(self, states: set[int]) -> frozenset[int]:
        stack = list(states)
        while stack:
            new_states = set(self.free_moves[stack.pop()]) - states
            states |= new_states
            stack.extend(new_states)
        return frozenset(states)


def _byte_set(opcode: object, value: object, ignore_case: bool) -> frozenset[int]:
    """Return the set of bytes matched by a literal, a dot or a character class."""
    if opcode is syntax.ANY:
        return _ALL_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _byte_set(syntax.LITERAL, value, ignore_case)
    if opcode is syntax.IN:
        members = frozenset().union(
            *(
                _byte_set(*item, ignore_case)
                for item in value
                if item[0] is not syntax.NEGATE
            )
        )
        return _ALL_BYTES - members if value[0][0] is syntax.NEGATE else members
    if opcode is syntax.LITERAL:
        matched = bytes([value])
    elif opcode is syntax.RANGE:
        matched = bytes(range(value[0], value[1] + 1))
    elif opcode is syntax.CATEGORY:
        matched = b"".join(re.findall(_CLASS_ESCAPES[value], bytes(range(256))))
    else:
        raise ValueError(f"A finite automaton cannot express {opcode}.")
    return _ALL_BYTES & frozenset(
        matched + matched.swapcase() if ignore_case else matched
    )


def _determinise(
    nfa: _NFA, start: int, final_states: list[int]
) -> tuple[np.ndarray, ...]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes. State 0 is the start."""
    byte_sets = list(
        {members for moves in nfa.moves for members, _ in moves} | {_ALL_BYTES}
    )
    membership = np.array(
        [[byte in members for members in byte_sets] for byte in range(256)]
    )
    _, representatives, classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure({start})]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        row = []
        for byte in representatives.tolist():
            target = nfa.closure(
                {next_state for members, next_state in moves if byte in members}
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            row.append(state_ids[target])
        transitions.append(row)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; use fewer counted repeats."
            )
    accepts = [
        sum(1 << index for index, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return (
        classes.ravel().astype(np.uint8),
        np.array(transitions),
        np.array(accepts, np.int64),
    )


def _minimise(
    classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimise the DFA with Moore's algorithm, refining the partition until each block's states are equivalent."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        converged = len(representatives) == blocks.max() + 1
        blocks = refined.ravel()
        if converged:
            break
    transitions = blocks[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(len(representatives))[:, None]).all(axis=1) & (
        accepts == 0
    )
    return Automaton(
        classes,
        transitions,
        accepts,
        int(blocks[0]),
        int(is_dead.argmax()) if is_dead.any() else None,
    )
