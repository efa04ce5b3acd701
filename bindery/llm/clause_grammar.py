"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process a text's token kinds. ``insult`` and ``threat`` mark the token that completes
their pattern. ``target``, ``negation`` and ``reported_speech`` weight each match by its context.
Weights multiply along the cascade, which is composed into a single transition table.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple


class TokenKind(IntEnum):
    """Categories of word and punctuation tokens."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    PERSON = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    CLAUSE_END = 8
    LINE_END = 9


class Symbol(NamedTuple):
    """A token kind and match flag, passed from one transducer to the next."""

    kind: TokenKind
    is_marked: bool = False


Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A start state and a transition function from ``(state, symbol)`` to ``(next_state, output, weight)``."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with ``other``, which consumes its output."""

        def composed_arc(state: tuple, symbol: Symbol) -> Arc:
            next_state, intermediate, weight = self.arc(state[0], symbol)
            other_next_state, output, other_weight = other.arc(state[1], intermediate)
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((self.start, other.start), composed_arc)


_BOUNDARY_KINDS = (TokenKind.CLAUSE_END, TokenKind.LINE_END)
# Number of following words that each cue applies to.
_CUE_SCOPE_WORDS = {TokenKind.INTENT: 3, TokenKind.NEGATION: 3, TokenKind.PERSON: 5}
# Weights are relative to an untargeted insult.
_EXPLICIT_THREAT_WEIGHT = 3.0
_VIOLENCE_WEIGHT = 0.25
_TARGETED_WEIGHT = 2.0
_NEGATED_WEIGHT = 0.1
_REPORTED_SPEECH_WEIGHT = 0.15
_MAX_CLAUSE_EVIDENCE = 4.0


def _remaining_scope(left: int, symbol: Symbol, cue: TokenKind) -> int:
    """Return the number of words left in the scope of the clause's most recent cue."""
    if symbol.kind == cue:
        return _CUE_SCOPE_WORDS[cue]
    return 0 if symbol.kind in _BOUNDARY_KINDS else max(left - 1, 0)


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    return (
        state,
        Symbol(symbol.kind, symbol.is_marked or symbol.kind == TokenKind.INSULT),
        1.0,
    )


def _threat_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Match a violence token followed by a person token, with a much higher weight after an intent cue."""
    intent_scope, pending_weight = state
    weight = (
        (_EXPLICIT_THREAT_WEIGHT if intent_scope else _VIOLENCE_WEIGHT)
        if symbol.kind == TokenKind.VIOLENCE
        else 0.0
    )
    next_state = _remaining_scope(intent_scope, symbol, TokenKind.INTENT), weight
    if pending_weight and symbol.kind == TokenKind.PERSON:
        return next_state, Symbol(symbol.kind, True), pending_weight
    return next_state, symbol, 1.0


def _target_transition(left: int, symbol: Symbol) -> Arc:
    is_targeted = left and symbol.kind == TokenKind.INSULT
    return (
        _remaining_scope(left, symbol, TokenKind.PERSON),
        symbol,
        _TARGETED_WEIGHT if is_targeted else 1.0,
    )


def _negation_transition(left: int, symbol: Symbol) -> Arc:
    is_negated = left and symbol.is_marked
    return (
        _remaining_scope(left, symbol, TokenKind.NEGATION),
        symbol,
        _NEGATED_WEIGHT if is_negated else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight matches after a reporting verb (until clause end) or a quote (until closed or line end)."""
    is_reported, is_quoted = state
    weight = (
        _REPORTED_SPEECH_WEIGHT
        if symbol.is_marked and (is_reported or is_quoted)
        else 1.0
    )
    is_reported = symbol.kind == TokenKind.REPORT or (
        is_reported and symbol.kind not in _BOUNDARY_KINDS
    )
    is_quoted = (
        is_quoted != (symbol.kind == TokenKind.QUOTE)
        and symbol.kind != TokenKind.LINE_END
    )
    return (is_reported, is_quoted), symbol, weight


CASCADE = (
    Transducer(None, _insult_transition)
    .then(Transducer((0, 0.0), _threat_transition))
    .then(Transducer(0, _target_transition))
    .then(Transducer(0, _negation_transition))
    .then(Transducer((False, False), _reported_speech_transition))
)


class Grammar:
    """A transition table over a transducer's reachable states: ``arcs[state][kind] = (next_state, evidence)``."""

    def __init__(self, transducer: Transducer = CASCADE):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs: list[list[tuple[int, float]]] = []
        while len(self.arcs) < len(states):
            row = []
            for kind in TokenKind:
                state, output, weight = transducer.arc(
                    states[len(self.arcs)], Symbol(kind)
                )
                if state not in state_ids:
                    state_ids[state] = len(states)
                    states.append(state)
                row.append((state_ids[state], weight * output.is_marked))
            self.arcs.append(row)

    def matched_clauses(
        self, tokens: Iterable[tuple[TokenKind, float]]
    ) -> Iterator[float]:
        """Yield the capped weight of each matching clause in a stream of ``(kind, strength)`` tokens."""
        state, weight = 0, 0.0
        for kind, strength in tokens:
            state, evidence = self.arcs[state][kind]
            weight += evidence * strength
            if weight and kind in _BOUNDARY_KINDS:
                yield min(weight, _MAX_CLAUSE_EVIDENCE)
                weight = 0.0
        if weight:
            yield min(weight, _MAX_CLAUSE_EVIDENCE)
