"""Deterministic finite automata with lazily compiled transitions.

The full automata have far too many states to build up front, but a corpus visits few of them.
"""

from abc import ABC, abstractmethod
from collections.abc import Hashable


class State(dict):
    """A state's transition table: ``state[symbol]`` returns the next state and the transition's output."""

    __slots__ = ("label", "_machine")

    def __init__(self, label: Hashable, machine: "Machine"):
        self.label, self._machine = label, machine

    def __missing__(self, symbol: str) -> tuple["State", object]:
        self[symbol] = transition = self._machine.compile(self.label, symbol)
        return transition


class Machine(ABC):
    """A lazy automaton whose cache is cleared above ``max_transitions``. Clearing affects speed, not results."""

    def __init__(self, max_transitions: int):
        self._max_transitions = max_transitions
        self._transitions = 0
        self._states: dict[Hashable, State] = {}

    @abstractmethod
    def advance(self, label: Hashable, symbol: str) -> tuple[Hashable, object]:
        """Return the next state's label and the transition output for ``symbol``."""

    def state(self, label: Hashable) -> State:
        if label not in self._states:
            self._states[label] = State(label, self)
        return self._states[label]

    def compile(self, label: Hashable, symbol: str) -> tuple[State, object]:
        self._transitions += 1
        if self._transitions > self._max_transitions:
            for state in self._states.values():
                state.clear()
            self._states, self._transitions = {}, 0
        next_label, output = self.advance(label, symbol)
        return self.state(next_label), output
