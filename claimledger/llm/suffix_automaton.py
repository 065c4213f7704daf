"""Generalised suffix automaton that accepts every substring of a set of sequences (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """An automaton whose states represent substrings with the same end positions. State 0 is the empty string.

    `lengths[state]` is the length of the state's longest substring. `links[state]` is its suffix link: the
    state of the longest suffix that also ends at other positions.
    """

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Iterable[int]]) -> "SuffixAutomaton":
        """Build the automaton in linear time, with at most two states per input symbol."""
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = automaton._extend(state, symbol)
        return automaton

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions, links, lengths = self
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._direct_successor(last_state, symbol)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._direct_successor(state, symbol)
        return new_state

    def _direct_successor(self, state: int, symbol: int) -> int:
        """Return the state reached on `symbol`, cloning it first if it also represents longer substrings."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self.links[target] = self._add(
            dict(self.moves[target]), self.links[target], length
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1
