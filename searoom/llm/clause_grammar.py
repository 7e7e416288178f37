"""A weighted finite-state grammar for detecting hostile clauses.

Five small transducers process token classes. The reported speech and negation transducers tag
hostile words in their scope; the insult and threat matchers emit matches at the end of a clause;
and the target transducer tags matches directed at a person. Each tag has a weight, and a match's
weight is the product of its tag weights. All five are composed into a single transition table, so
each token costs one lookup.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

Kind = IntEnum(
    "Kind", "WORD INSULT THREAT TARGET NEGATION REPORT QUOTE PAUSE END", start=0
)

# Multiplier for each tag before training. A threat word is a weak signal unless it has a target,
# e.g. "kill the process".
PRIOR_WEIGHTS = {
    "insult": 1.0,
    "threat": 0.1,
    "aimed_insult": 2.0,
    "aimed_threat": 30.0,
    "twice": 2.0,
    "thrice": 3.0,
    "negated": 0.1,
    "reported": 0.15,
}
NEGATION_SCOPE = 4
REPETITION_MARKS = {1: (), 2: ("twice",), 3: ("thrice",)}

Marks = tuple[str, ...]


class Symbol(NamedTuple):
    """A token class and its tags (``marks``). End-of-clause symbols also carry the matches."""

    kind: Kind
    marks: Marks = ()
    matches: tuple[Marks, ...] = ()

    def marked(self, tag: str) -> "Symbol":
        """Return the symbol with ``tag`` appended if it is an insult or threat, else unchanged."""
        is_hostile = self.kind in (Kind.INSULT, Kind.THREAT)
        return self._replace(marks=(*self.marks, tag)) if is_hostile else self


class Transducer(NamedTuple):
    """A start state and a transition function mapping (state, input) to (next state, output)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first``."""

    def step(states: tuple, symbol: Symbol) -> tuple[tuple, Symbol]:
        first_state, intermediate = first.step(states[0], symbol)
        second_state, output = second.step(states[1], intermediate)
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def _mark_reported_speech(voice: str, symbol: Symbol) -> tuple[str, Symbol]:
    if symbol.kind == Kind.END:
        return "own", symbol
    if symbol.kind == Kind.QUOTE:
        return "own" if voice == "quoted" else "quoted", symbol
    if voice == "own":
        return "reported" if symbol.kind == Kind.REPORT else "own", symbol
    return voice, symbol.marked("reported")


def _mark_negation(words_left: int, symbol: Symbol) -> tuple[int, Symbol]:
    if symbol.kind == Kind.NEGATION:
        return NEGATION_SCOPE, symbol
    if symbol.kind in (Kind.PAUSE, Kind.END) or not words_left:
        return 0, symbol
    return words_left - 1, symbol.marked("negated")


def _build_matcher(kind: Kind) -> Transducer:
    """Build a matcher for a clause's least mitigated ``kind`` tokens, counting up to three."""
    initial_state = (0, ())

    def step(
        state: tuple[int, Marks], symbol: Symbol
    ) -> tuple[tuple[int, Marks], Symbol]:
        count, mitigating_tags = state
        if symbol.kind == Kind.END and count:
            match = (kind.name.lower(), *REPETITION_MARKS[count], *mitigating_tags)
            return initial_state, symbol._replace(matches=(*symbol.matches, match))
        if symbol.kind == kind and (
            not count or len(symbol.marks) < len(mitigating_tags)
        ):
            return (1, symbol.marks), symbol
        if symbol.kind == kind and symbol.marks == mitigating_tags:
            return (min(count + 1, max(REPETITION_MARKS)), mitigating_tags), symbol
        return state, symbol

    return Transducer(initial_state, step)


def _mark_targeted(is_aimed: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    if symbol.kind != Kind.END:
        return is_aimed or symbol.kind == Kind.TARGET, symbol
    targeted_matches = tuple((*match, f"aimed_{match[0]}") for match in symbol.matches)
    return False, symbol._replace(matches=targeted_matches) if is_aimed else symbol


CASCADE = (
    Transducer("own", _mark_reported_speech),
    Transducer(0, _mark_negation),
    _build_matcher(Kind.INSULT),
    _build_matcher(Kind.THREAT),
    Transducer(False, _mark_targeted),
)


class Grammar:
    """A transition table over the cascade's reachable states, and the ``patterns`` it matches."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE) -> None:
        transducer = reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        pattern_ids = {}
        self._arcs: list[list[tuple[int, tuple[int, ...]]]] = []
        for state in states:
            arcs = []
            for kind in Kind:
                next_state, output = transducer.step(state, Symbol(kind))
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                matched_ids = tuple(
                    pattern_ids.setdefault(match, len(pattern_ids))
                    for match in output.matches
                )
                arcs.append((state_ids[next_state], matched_ids))
            self._arcs.append(arcs)
        self.patterns: list[Marks] = list(pattern_ids)

    def count_matches(self, kinds: Iterable[Kind]) -> list[int]:
        """Count the clauses in a text that match each pattern."""
        counts, state = [0] * len(self.patterns), 0
        for kind in (*kinds, Kind.END):
            state, matched_ids = self._arcs[state][kind]
            for pattern_id in matched_ids:
                counts[pattern_id] += 1
        return counts
