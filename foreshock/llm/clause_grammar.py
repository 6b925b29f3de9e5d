"""A weighted finite-state grammar for detecting abusive clauses, composed from five small transducers.

Each transducer reads one symbol per token and emits an output symbol and a weight. The first two emit ``ABUSE`` or
``THREAT`` when their pattern matches, and the others reweight matches based on the preceding context. Composition
feeds each transducer's output to the next and multiplies their weights, producing a single transition table.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import reduce

INPUT_SYMBOLS = range(18)
WORD, INSULT, VIOLENCE, ROUGHNESS, SEVERITY, HARM, INTENT, TARGET, NEGATION, OPINION = (
    INPUT_SYMBOLS[:10]
)
LIMITER, ADVERB, SPEAKER, REPORT, QUOTE, PAUSE, CONTRAST, STOP = INPUT_SYMBOLS[10:]
MATCH_SYMBOLS = ABUSE, THREAT = 18, 19
PHRASE_BOUNDARIES = PAUSE, CONTRAST, STOP

# Closed word classes. Insults are an open class and come from a lexicon.
WORD_CLASSES = {
    VIOLENCE: "kill murder stab shoot strangle choke hurt punch slap torture lynch rape",
    ROUGHNESS: "beat burn",
    SEVERITY: "up senseless bloody alive death pulp unconscious",
    HARM: "die suffer bleed dead killed murdered shot hanged stabbed beaten tortured raped",
    INTENT: "will i'll we'll you'll gonna going should must deserve deserves want wanna",
    TARGET: "you you're youre your yourself yourselves u ur him her them he's she's they're",
    NEGATION: "not never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't shouldn't ain't",
    OPINION: "think thinks thought believe believes find finds consider considers mean meant say saying call calling",
    LIMITER: "only just merely",
    ADVERB: "already also always even ever once twice often still then have had did",
    SPEAKER: "i we i've we've i'd we'd",
    REPORT: "said says wrote writes called calls told claimed claims shouted yelled quoted reported threatened",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
    CONTRAST: "but however",
    STOP: ". ! ? ;",
}

CONTEXT_WINDOW = 4
PILED_UP = 1.25
WITHOUT_INTENT = 0.25
AMBIGUOUS = 0.05
AIMED = 2.0
NEGATED = 0.05
REPORTED = 0.05

Arc = tuple[Hashable, int, float]


class Transducer:
    """A deterministic weighted transducer with start state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    def __init__(self, start: Hashable, step: Callable[[Hashable, int], Arc]) -> None:
        """Build the transition table by applying ``step`` to every state reachable from ``start``."""
        states = [start]
        state_ids = {start: 0}
        self.arcs = []
        for state in states:
            arcs = [step(state, symbol) for symbol in (*INPUT_SYMBOLS, *MATCH_SYMBOLS)]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in arcs
                ]
            )

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies ``other`` to this transducer's output."""

        def step(states: tuple[int, int], symbol: int) -> Arc:
            self_state, intermediate_symbol, self_weight = self.arcs[states[0]][symbol]
            other_state, output, other_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((0, 0), step)


def _insult_transition(after_insult: bool, symbol: int) -> Arc:
    """Match insults ('idiot'), giving consecutive insults ('stupid idiot') a higher weight."""
    if symbol == INSULT:
        return True, ABUSE, PILED_UP if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[str, int], symbol: int) -> Arc:
    """Match threats such as 'will ... kill ... you' or 'you should ... die', but not 'kill the process'.

    A match without stated intent ('kill you') is downweighted. So is 'will beat them', which could refer to a game,
    unless 'up' or 'to death' follows.
    """
    partial_match, remaining = state
    if symbol == TARGET and partial_match == "rough act":
        return ("roughed", 3), THREAT, AMBIGUOUS
    if symbol == TARGET and partial_match in ("act", "intended act"):
        return ("", 0), THREAT, WITHOUT_INTENT if partial_match == "act" else 1.0
    if (symbol == HARM and partial_match in ("fate", "roughed")) or (
        symbol == SEVERITY and partial_match == "roughed"
    ):
        return ("", 0), THREAT, 1.0
    if symbol == VIOLENCE:
        next_state = "intended act" if partial_match in ("intent", "fate") else "act", 2
    elif symbol == ROUGHNESS and partial_match in ("intent", "fate"):
        next_state = "rough act", 2
    elif symbol == INTENT:
        next_state = (
            "fate" if partial_match in ("victim", "fate") else "intent"
        ), CONTEXT_WINDOW
    elif symbol == TARGET and partial_match != "intent":
        next_state = "victim", 2
    else:
        next_state = (
            (partial_match, remaining - 1)
            if remaining and symbol not in PHRASE_BOUNDARIES
            else ("", 0)
        )
    return next_state, symbol, 1.0


def _target_transition(left: int, symbol: int) -> Arc:
    """Upweight matches within ``CONTEXT_WINDOW`` tokens after a reference to a person in the same phrase."""
    next_state = (
        CONTEXT_WINDOW
        if symbol == TARGET
        else 0 if symbol in PHRASE_BOUNDARIES else max(left - 1, 0)
    )
    return next_state, symbol, AIMED if left and symbol in MATCH_SYMBOLS else 1.0


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Downweight matches in a negation's scope, which ends at a plain verb's object: 'nobody likes you | idiot'."""
    remaining, after_plain_word = state
    ends_scope = symbol in (*PHRASE_BOUNDARIES, LIMITER) or (
        symbol == TARGET and after_plain_word
    )
    restarts_scope = symbol == NEGATION or (symbol == OPINION and remaining)
    scope = (
        CONTEXT_WINDOW if restarts_scope else 0 if ends_scope else max(remaining - 1, 0)
    )
    return (
        (scope, scope > 0 and symbol == WORD),
        symbol,
        NEGATED if remaining and symbol in MATCH_SYMBOLS else 1.0,
    )


def _reported_speech_transition(state: str, symbol: int) -> Arc:
    """Downweight matches inside quotation marks or between a reporting verb and the end of its clause.

    Text after 'I said' or 'I have already told' is the writer's own speech and keeps its full weight.
    """
    if symbol == QUOTE:
        next_state = "" if state == "quoted" else "quoted"
    elif state == "quoted" or (state == "reported" and symbol not in (CONTRAST, STOP)):
        next_state = state
    elif symbol == REPORT and state != "own":
        next_state = "reported"
    else:
        next_state = (
            "own"
            if symbol == SPEAKER or (state == "own" and symbol in (ADVERB, LIMITER))
            else ""
        )
    return (
        next_state,
        symbol,
        (
            REPORTED
            if state in ("quoted", "reported") and symbol in MATCH_SYMBOLS
            else 1.0
        ),
    )


def build_transducers() -> dict[str, Transducer]:
    return {
        "insult": Transducer(False, _insult_transition),
        "threat": Transducer(("", 0), _threat_transition),
        "target": Transducer(0, _target_transition),
        "negation": Transducer((0, False), _negation_transition),
        "reported speech": Transducer("", _reported_speech_transition),
    }


def compose_grammar() -> Transducer:
    return reduce(Transducer.compose, build_transducers().values())
