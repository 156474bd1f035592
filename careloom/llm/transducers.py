"""Pattern grammar for abusive clauses, composed of five weighted finite-state transducers.

Each reads a symbol and emits a weight and a symbol for the next transducer; weights multiply. The
first two emit a ``HIT`` at the end of an insult or threat, and the others adjust its weight.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

NEGATION_WINDOW = 5
INTENT_WINDOW = 3
VICTIM_WINDOW = 2


class Symbol(IntEnum):
    """Token classes, plus ``HIT`` to mark a matched pattern."""

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    THIRD_PARTY = 6
    NEGATION = 7
    REPORT = 8
    QUOTE = 9
    PAUSE = 10
    END = 11
    HIT = 12


# Hit multipliers for clauses that address someone, mention a third party, or have no target.
TARGET_WEIGHTS = {Symbol.TARGET: 1.5, Symbol.THIRD_PARTY: 1.25}
UNTARGETED_WEIGHT = 0.5

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. ``step`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]
    final_weight: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: Hashable, symbol: Symbol) -> Arc:
        first_state, first_output, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        step,
        lambda state: first.final_weight(state[0]) * second.final_weight(state[1]),
    )


def _insult_transition(stressed: bool, symbol: Symbol) -> Arc:
    """Emit a hit for an insult, weighted higher after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.HIT, 1.25 if stressed else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Emit a hit for violence against a person or group, weighted much higher after intent."""
    intent_window, victim_window = state
    if symbol in TARGET_WEIGHTS and victim_window:
        return (0, 0), Symbol.HIT, 2.5 if intent_window else 0.25
    if symbol == Symbol.INTENT:
        return (INTENT_WINDOW, 0), symbol, 1.0
    if symbol == Symbol.VIOLENCE:
        return (VICTIM_WINDOW if intent_window else 0, VICTIM_WINDOW), symbol, 1.0
    return (max(intent_window - 1, 0), max(victim_window - 1, 0)), symbol, 1.0


def _target_transition(aim: float, symbol: Symbol) -> Arc:
    """Track the weight of the clause's most direct target, whether before or after the hit."""
    return max(aim, TARGET_WEIGHTS.get(symbol, 0.0)), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Down-weight a hit inside the negation window. A pause closes the window."""
    if symbol == Symbol.NEGATION:
        return NEGATION_WINDOW, symbol, 1.0
    weight = 0.15 if reach and symbol == Symbol.HIT else 1.0
    return 0 if symbol == Symbol.PAUSE else max(reach - 1, 0), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight a hit that is quoted or follows a reporting verb."""
    reported, quoted = state
    weight = 0.3 if (reported or quoted) and symbol == Symbol.HIT else 1.0
    return (
        (reported or symbol == Symbol.REPORT, quoted != (symbol == Symbol.QUOTE)),
        symbol,
        weight,
    )


ABUSE_TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((0, 0), _threat_transition),
    Transducer(UNTARGETED_WEIGHT, _target_transition, lambda aim: aim),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


class ComposedTransducer:
    """Transducers composed in order and compiled into a transition table of reachable states."""

    def __init__(self, transducers: Sequence[Transducer]) -> None:
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            arcs = []
            for symbol in Symbol:
                next_state, output, weight = composed.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append(
                    (state_ids[next_state], weight if output == Symbol.HIT else 0.0)
                )
            self._arcs.append(arcs)
        self._final_weights = [composed.final_weight(state) for state in states]

    def weigh(self, symbols: Sequence[int], word_weights: Sequence[float]) -> float:
        """Score a clause as the sum of hit weight times word weight, scaled by the final weight."""
        state, total = 0, 0.0
        for symbol, word_weight in zip(symbols, word_weights):
            state, hit_weight = self._arcs[state][symbol]
            total += hit_weight * word_weight
        return total * self._final_weights[state]
