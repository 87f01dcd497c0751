"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, escapes, classes, ``.``, groups, ``|``, the quantifiers ``? * + {m,n}``
and ``(?i)`` at the start of a pattern or group. Anchors, lookarounds, lazy quantifiers and
backreferences are rejected.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
MAX_STATES = 200_000

ATOM = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\[^0-9ABbZ]|[^\\\[()|?*+{^$]"
)
QUANTIFIER = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
SHORT_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovAutomaton:
    """Glushkov (position) automaton with one state per atom of the parsed patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.bytes_of: list[np.ndarray] = []
        self.follow: list[set[int]] = []

    def read(self, pattern: str) -> _Fragment:
        self._pattern, self._at, self._flags = pattern, 0, re.NOFLAG
        root = self._group()
        if self._at < len(self._pattern) or root.optional:
            raise ValueError(
                f"{pattern!r} is not a plain regular expression that needs at least one byte"
            )
        return root

    def _skip(self, token: str) -> bool:
        is_match = self._pattern.startswith(token, self._at)
        self._at += len(token) * is_match
        return is_match

    def _join(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        if self.backwards:
            head, tail = tail, head
        for position in head.last:
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | tail.first if head.optional else head.first,
            tail.last | head.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )

    def _group(self) -> _Fragment:
        outer_flags = self._flags
        if self._skip("(?i)"):
            self._flags = re.IGNORECASE
        group = self._alternatives()
        self._flags = outer_flags
        return group

    def _alternatives(self) -> _Fragment:
        left = reduce(self._join, iter(self._repetition, None), _Fragment())
        if not self._skip("|"):
            return left
        right = self._alternatives()
        return _Fragment(
            left.first | right.first,
            left.last | right.last,
            left.optional or right.optional,
        )

    def _repetition(self) -> _Fragment | None:
        start, copies = self._at, [self._atom()]
        if copies[0] is None or not (
            match := QUANTIFIER.match(self._pattern, self._at)
        ):
            return copies[0]
        min_repeats, max_repeats = SHORT_QUANTIFIERS.get(match[0]) or (
            int(match[1]),
            None if match[2] and not match[3] else int(match[3] or match[1]),
        )
        while len(copies) < (max_repeats or min_repeats):
            self._at = start
            copies.append(self._atom())
        self._at = match.end()
        if max_repeats is None:
            self._join(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_repeats:max_repeats]
        ]
        return reduce(self._join, copies[:min_repeats] + optional_copies, _Fragment())

    def _atom(self) -> _Fragment | None:
        if self._skip("(?:") or self._skip("("):
            group = self._group()
            if not self._skip(")"):
                raise ValueError(f"unsupported group in {self._pattern!r}")
            return group
        if not (match := ATOM.match(self._pattern, self._at)):
            return None
        self._at = match.end()
        matched_bytes = b"".join(
            re.findall(match[0].encode("ascii"), bytes(range(SEPARATOR)), self._flags)
        )
        self.bytes_of.append(np.isin(np.arange(256), list(matched_bytes)))
        self.follow.append(set())
        position = frozenset([len(self.follow) - 1])
        return _Fragment(position, position, optional=False)


def _determinize(
    nfa: _GlushkovAutomaton, patterns: list[_Fragment], anywhere: bool
) -> tuple[np.ndarray, ...]:
    """Build a DFA by subset construction over byte equivalence classes. State 0 is the start state."""
    byte_classes, byte_to_class = np.unique(
        np.array(nfa.bytes_of).T, axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(mask).tolist()) for mask in byte_classes
    ]
    start_positions = frozenset().union(*(pattern.first for pattern in patterns))
    states = [None]
    state_ids = {None: 0}
    table = []
    accepts = []
    for state in states:
        active = state or frozenset()
        reachable = frozenset().union(*(nfa.follow[position] for position in active))
        if anywhere or state is None:
            reachable |= start_positions
        targets = [
            reachable & class_positions for class_positions in positions_by_class
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
        if len(states) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; replace long counted repeats by +"
            )
        table.append([state_ids[target] for target in targets])
        accepts.append(
            sum(
                1 << index
                for index, pattern in enumerate(patterns)
                if active & pattern.last
            )
        )
    return np.array(table), np.array(accepts, np.uint64), byte_to_class


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement. State 0 remains the start state."""
    partition = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([partition, partition[table]])
        _, representatives, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == partition.max() + 1:
            representatives, new_state_ids = np.unique(
                representatives[refined], return_inverse=True
            )
            return new_state_ids[table[representatives]], accepts[representatives]
        partition = refined


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``table[state, byte]`` is the next state and ``accepts[state]`` is a bitmask of matched patterns."""

    table: np.ndarray
    accepts: np.ndarray
    dead_state: int | None

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
    ):
        """Compile patterns into a DFA. ``anywhere`` allows unanchored matches; ``backwards`` is for reversed input."""
        if not 0 < len(patterns) <= MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {MAX_PATTERNS} patterns")
        nfa = _GlushkovAutomaton(backwards)
        table, accepts, byte_to_class = _determinize(
            nfa, list(map(nfa.read, patterns)), anywhere
        )
        table, accepts = _minimise_dfa(table, accepts)
        is_dead = (accepts == 0) & (table == np.arange(len(table))[:, None]).all(axis=1)
        byte_table = np.ascontiguousarray(table[:, byte_to_class], np.int32)
        return cls(
            byte_table, accepts, int(is_dead.argmax()) if is_dead.any() else None
        )

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, shortest first."""
        table = self.table.data
        accepts = self.accepts.data
        state = 0
        ends = []
        for end in range(start, len(data)):
            state = table[state, data[end]]
            if state == self.dead_state:
                break
            if accepts[state]:
                ends.append(end + 1)
        return ends

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into chunks that run speculatively in lockstep, each from the start state. Each
        chunk is then rerun from its actual initial state until both runs converge, usually within two bytes.
        """
        chunk_size = math.isqrt(len(data)) + 1
        bytes_by_step = (
            np.pad(data, (0, -len(data) % chunk_size)).reshape(-1, chunk_size).T.copy()
        )
        states_by_step = np.empty(bytes_by_step.shape, np.int32)
        states = np.int32(0)
        flat_table = self.table.ravel()
        for step_states, step_bytes in zip(states_by_step, bytes_by_step):
            states = flat_table.take(
                states * 256 + step_bytes, out=step_states, mode="wrap"
            )
        states_by_byte = states_by_step.T.ravel()[: len(data)]

        table = self.table.data
        states_view = states_by_byte.data
        data_view = data.data
        for offset in range(chunk_size, len(data), chunk_size):
            while (
                offset < len(data)
                and (state := table[states_view[offset - 1], data_view[offset]])
                != states_view[offset]
            ):
                states_view[offset] = state
                offset += 1
        return states_by_byte
