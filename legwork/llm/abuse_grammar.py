"""A weighted pattern grammar for abuse detection, composed of five finite-state transducers.

Words and punctuation are mapped to :class:`Symbol` values. The insult and threat transducers rewrite
abusive words as ``ATTACK``; the negation and reported-speech transducers down-weight attacks in
their scope; and the target transducer emits a weight at the end of each clause based on its target.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cached_property, reduce

import numpy as np

from legwork.llm.arrays import concat_ranges
from legwork.llm.transducers import Arc, Transducer

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT HARM BOOSTER INTENT ADDRESSEE OTHERS NEGATOR REPORTER QUOTE UNQUOTE PAUSE CONTRAST STOP ATTACK",
    start=0,
)
_CLAUSE_ENDS = (Symbol.PAUSE, Symbol.CONTRAST, Symbol.STOP)

# Function words and a few seed words in English, German, French and Spanish. Other insults are learned.
WORD_CLASSES = {
    Symbol.INSULT: "idiot idiots moron morons stupid dumb fool loser losers scum jerk bastard imbecile cretin vermin"
    " dummkopf trottel imbécile crétin connard idiota imbécil estúpido",
    Symbol.HARM: "kill murder hurt stab shoot strangle beat punch töten umbringen tuer frapper matar golpear",
    Symbol.BOOSTER: "total totally utter utterly complete absolute bloody verdammter espèce maldito",
    Symbol.INTENT: "will shall gonna going i'll we'll should go werde werden vais allons voy vamos",
    Symbol.ADDRESSEE: "you you're your yourself dich dir dein bist tu toi vous te tú eres usted",
    Symbol.OTHERS: "he she they him her them people ihn sie leute il ils elles gens él ella ellos gente",
    Symbol.NEGATOR: "not no never nobody isn't aren't wasn't don't won't wouldn't"
    " nicht kein keine nie pas jamais nunca",
    Symbol.REPORTER: "said says wrote called claimed reported quoted shouted"
    " sagte schrieb nannte dit écrit dijo escribió",
    Symbol.QUOTE: '" “ „ « »',
    Symbol.UNQUOTE: "”",
    Symbol.PAUSE: ", ; : —",
    Symbol.CONTRAST: "but aber sondern mais pero",
    Symbol.STOP: ". ! ? … 。",
}


@dataclass(frozen=True)
class AbuseGrammar:
    """Abuse grammar configured by word classes, pattern weights, and the scope of intent and negation in tokens."""

    word_classes: Mapping[Symbol, str] = field(default_factory=WORD_CLASSES.copy)
    boosted: float = 1.5
    threat: float = 2.0
    at_addressee: float = 2.0
    at_others: float = 1.5
    negated: float = 0.1
    reported: float = 0.2
    reach: int = 3

    @cached_property
    def symbols(self) -> dict[str, Symbol]:
        return {
            word: symbol
            for symbol, words in self.word_classes.items()
            for word in words.split()
        }

    @cached_property
    def machine(self) -> Transducer:
        stages = (
            (False, self._insult),
            (0, self._threat),
            (1.0, self._target),
            (0, self._negation),
            ((False, False), self._reported_speech),
        )
        return reduce(
            Transducer.compose,
            (Transducer.build(list(Symbol), start, arc_fn) for start, arc_fn in stages),
        )

    def attacks(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, weight and clause end of each attack. ``symbols`` must end with ``STOP``.

        ``STOP`` resets the transducer, so it only runs on sentences containing ``INSULT`` or ``HARM``.
        """
        sentence_offsets = np.append(0, np.flatnonzero(symbols == Symbol.STOP) + 1)
        trigger_positions = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
        )
        candidates = np.unique(
            np.searchsorted(sentence_offsets, trigger_positions, "right") - 1
        )
        positions = concat_ranges(
            sentence_offsets[candidates], np.diff(sentence_offsets)[candidates]
        )

        output, weights = self.machine.run(symbols[positions])
        attacks = np.flatnonzero(output == Symbol.ATTACK)
        clause_ends = np.flatnonzero(np.isin(output, _CLAUSE_ENDS))
        attack_clause_ends = clause_ends[np.searchsorted(clause_ends, attacks)]
        return (
            positions[attacks],
            weights[attacks] * weights[attack_clause_ends],
            positions[attack_clause_ends],
        )

    def _insult(self, after_booster: bool, symbol: int) -> Arc:
        """Tag an insult as an attack, with a higher weight after a booster ("utter fool")."""
        if symbol == Symbol.INSULT:
            return False, Symbol.ATTACK, self.boosted if after_booster else 1
        return symbol == Symbol.BOOSTER, symbol, 1

    def _threat(self, remaining_scope: int, symbol: int) -> Arc:
        """Tag a harm verb as an attack only in the scope of an intent word ("will hurt", but not "it hurt")."""
        if symbol == Symbol.HARM and remaining_scope:
            return 0, Symbol.ATTACK, self.threat
        return self._scope(remaining_scope, symbol, Symbol.INTENT), symbol, 1

    def _target(self, weight: float, symbol: int) -> Arc:
        """Up-weight a clause that mentions the addressee or a third party, before or after the attack."""
        if symbol in _CLAUSE_ENDS:
            return 1.0, symbol, weight
        target_weight = {
            Symbol.ADDRESSEE: self.at_addressee,
            Symbol.OTHERS: self.at_others,
        }.get(symbol, 1.0)
        return max(weight, target_weight), symbol, 1

    def _negation(self, remaining_scope: int, symbol: int) -> Arc:
        """Down-weight attacks that closely follow a negator in the same clause ("not a stupid fool")."""
        if symbol == Symbol.ATTACK and remaining_scope:
            return remaining_scope, symbol, self.negated
        return self._scope(remaining_scope, symbol, Symbol.NEGATOR), symbol, 1

    def _reported_speech(self, state: tuple[bool, bool], symbol: int) -> Arc:
        """Down-weight attacks inside quotes, or after a reporting verb and before any contrast word ("but").

        Both states reset at the end of a sentence, so an unclosed quote cannot down-weight the rest of the text.
        """
        if symbol == Symbol.STOP:
            return (False, False), symbol, 1
        in_report, in_quote = state
        weight = (
            self.reported if symbol == Symbol.ATTACK and (in_report or in_quote) else 1
        )
        in_report = symbol == Symbol.REPORTER or (
            in_report and symbol != Symbol.CONTRAST
        )
        in_quote = symbol != Symbol.UNQUOTE and in_quote != (symbol == Symbol.QUOTE)
        return (in_report, in_quote), symbol, weight

    def _scope(self, remaining_scope: int, symbol: int, trigger: Symbol) -> int:
        if symbol == trigger:
            return self.reach
        return 0 if symbol in _CLAUSE_ENDS else max(remaining_scope - 1, 0)
