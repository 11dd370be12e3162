"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps each token to a symbol. Five small transducers (insults, threats, negation, reported
speech and targets) each rewrite or reweight the output of the previous one. They are composed into
a single deterministic transducer, so scoring a text takes one table lookup per token. Weights are
multiplied along a match, and the matches within a clause are summed.
"""

import re
from collections.abc import Callable, Hashable, Iterator
from functools import reduce

OTHER = "other"
INSULT = "insult"
ABUSE = "abuse"
THREAT = "threat"
SPEAKER = "speaker"
TARGET = "target"
SELF = "self"
INTENT = "intent"
VOW = "vow"
WISH = "wish"
HARM = "harm"
DOOM = "doom"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
BREAK = "break"
# Number of tokens after a negator that fall within its scope.
CUE_SCOPE_TOKENS = 3

# Cue words and punctuation for each symbol, in English, German, French and Spanish.
CUE_WORDS = {
    SPEAKER: "i i'm we we're ich wir je nous yo",
    INTENT: "will shall gonna going werden allons",
    VOW: "i'll we'll werde vais voy vamos",
    WISH: "should deserve deserves hope solltest verdienst mérites mereces ojalá",
    HARM: "kill murder stab shoot strangle hurt punch torture töten umbringen erschießen erstechen "
    "tuer frapper étrangler matar apuñalar",
    DOOM: "die rot shot killed hanged stabbed sterben verrecken mourir crever morir mueras",
    TARGET: "you you're your him her them du dich dir bist toi te tu vous tú eres usted",
    SELF: "yourself yourselves",
    NEGATOR: "not no never isn't aren't wasn't weren't don't doesn't won't nicht nie kein keine "
    "pas jamais nunca",
    REPORT: "said says called calls wrote told quoted shouted yelled sagte nannte schrieb dit "
    "dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    STOP: ". ! ? ; but aber mais pero",
}
SYMBOLS = (OTHER, INSULT, ABUSE, THREAT, BREAK, *CUE_WORDS)
# Seed lexicon of insults that needs no labelled data, in the same four languages.
COMMON_INSULTS = (
    "asshole bastard cretin dickhead dimwit dumbass halfwit idiot idiots imbecile jackass jerk "
    "lowlife moron morons nitwit scumbag "
    "arschloch dummkopf mistkerl schwachkopf vollidiot "
    "abruti connard connasse crétin imbécile salaud "
    "cabrón gilipollas idiota imbécil pendejo"
)

# Threat patterns, as (stage, symbol) -> (next stage, maximum number of intervening tokens).
_THREAT_TRANSITIONS = {
    # "I am going to hurt you", "ich werde dich töten"
    ("speaker", INTENT): ("vowed", 2),
    ("vowed", HARM): ("harming", 2),
    ("harming", TARGET): (THREAT, 0),
    ("vowed", TARGET): ("victim", 0),
    ("victim", HARM): (THREAT, 1),
    # "te voy a matar"
    ("person", VOW): ("victim", 0),
    # "you deserve to die", "hope you die"
    ("person", WISH): ("wished", 1),
    ("wish", TARGET): ("wished", 1),
    ("wished", DOOM): (THREAT, 2),
    # "you should hurt yourself", "go hurt yourself"
    ("wished", HARM): ("urged", 1),
    ("opening", HARM): ("urged", 1),
    ("urged", SELF): (THREAT, 0),
}
_THREAT_START_STATES = {
    SPEAKER: "speaker",
    VOW: "vowed",
    TARGET: "person",
    WISH: "wish",
}
_MAX_THREAT_GAP = max(gap for _, gap in _THREAT_TRANSITIONS.values())

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.,!?;\n"“”„«»]""")

Arc = tuple[Hashable, str, float]
Transducer = dict[tuple[int, str], tuple[int, str, float]]


def build_transducer(
    start_state: Hashable, transition_fn: Callable[[Hashable, str], Arc]
) -> Transducer:
    """Build the arcs (state, input) -> (state, output, weight) reachable from `start_state`.

    States are renumbered as integers, with `start_state` as state 0.
    """
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = {}
    for state_id, state in enumerate(states):
        for symbol in SYMBOLS:
            next_state, output, weight = transition_fn(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[state_id, symbol] = state_ids[next_state], output, weight
    return arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` to `second` and multiplying weights."""

    def transition(states: tuple[int, int], symbol: str) -> Arc:
        first_state, intermediate_symbol, first_weight = first[states[0], symbol]
        second_state, output, second_weight = second[states[1], intermediate_symbol]
        return (first_state, second_state), output, first_weight * second_weight

    return build_transducer((0, 0), transition)


def _insult_transition(after_insult: bool, symbol: str) -> Arc:
    """Emit ABUSE for an insult, with a higher weight if it follows another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if after_insult else 1.0
    return after_insult and symbol == PAUSE, symbol, 1.0


def _threat_transition(state: tuple[str | None, int], symbol: str) -> Arc:
    """Emit THREAT only for stated intent to harm a person, a wish of harm or urging of self-harm."""
    stage, gap = state
    next_stage, max_gap = _THREAT_TRANSITIONS.get((stage, symbol), (None, -1))
    if gap <= max_gap:
        return (
            ((None, 0), THREAT, 0.7)
            if next_stage == THREAT
            else ((next_stage, 0), symbol, 1.0)
        )
    if symbol in (PAUSE, STOP, BREAK, QUOTE):
        return ("opening", 0), symbol, 1.0
    if symbol in _THREAT_START_STATES or stage is None or gap == _MAX_THREAT_GAP:
        return (_THREAT_START_STATES.get(symbol), 0), symbol, 1.0
    return (stage, gap + 1), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Down-weight abuse within a negator's scope, including consecutive abusive tokens.

    `reach` is the number of tokens left in the scope. A comma ends the scope, and threat verbs do
    not count against it.
    """
    if symbol in (ABUSE, THREAT):
        return reach, symbol, 0.05 if reach else 1.0
    if symbol == NEGATOR:
        return CUE_SCOPE_TOKENS, symbol, 1.0
    if symbol in (PAUSE, STOP, BREAK):
        return 0, symbol, 1.0
    return (
        reach if symbol in (INTENT, VOW, WISH, HARM) else max(reach - 1, 0),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: str) -> Arc:
    """Down-weight abuse in quotes, or after a reporting verb whose subject is not the speaker.

    A line break closes any open quote.
    """
    after_speaker, in_reported_speech, in_quote = state
    weight = (
        0.15 if symbol in (ABUSE, THREAT) and (in_reported_speech or in_quote) else 1.0
    )
    in_reported_speech = (
        symbol == REPORT
        and not after_speaker
        or in_reported_speech
        and symbol not in (STOP, BREAK)
    )
    in_quote = symbol != BREAK and in_quote != (symbol == QUOTE)
    return (symbol == SPEAKER, in_reported_speech, in_quote), symbol, weight


def _target_transition(aimed: bool, symbol: str) -> Arc:
    """Double the weight of a clause that targets a person, which includes every threat."""
    if symbol in (STOP, BREAK):
        return False, STOP, 2.0 if aimed else 1.0
    return (
        aimed or symbol in (TARGET, SELF, THREAT),
        ABUSE if symbol == THREAT else symbol,
        1.0,
    )


COMPONENT_TRANSDUCERS = (
    build_transducer(False, _insult_transition),
    build_transducer(("opening", 0), _threat_transition),
    build_transducer(0, _negation_transition),
    build_transducer((False, False, False), _reported_speech_transition),
    build_transducer(False, _target_transition),
)
GRAMMAR = reduce(compose, COMPONENT_TRANSDUCERS)
CUE_SYMBOLS = {
    cue: symbol for symbol, cues in CUE_WORDS.items() for cue in cues.split()
} | {"\n": BREAK}


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and clause punctuation, appending a final line break."""
    return TOKEN_PATTERN.findall(text.lower().replace("’", "'") + "\n")


def find_abusive_clauses(
    tokens: list[str], lookup_token: Callable[[str], tuple[str, float]]
) -> Iterator[tuple[float, str]]:
    """Yield the score and text of each abusive clause.

    `lookup_token` returns a token's symbol and weight.
    """
    state, clause_start, clause_score = 0, 0, 0.0
    for position, (symbol, token_weight) in enumerate(map(lookup_token, tokens)):
        state, output, weight = GRAMMAR[state, symbol]
        if output == ABUSE:
            clause_score += token_weight * weight
        elif output == STOP:
            if clause_score:
                yield clause_score * weight, " ".join(tokens[clause_start:position])
            clause_start, clause_score = position + 1, 0.0
