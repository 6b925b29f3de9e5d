"""Score texts for toxicity based on the abusive clauses they contain."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foreshock.llm.clause_grammar import (
    ABUSE,
    ADVERB,
    HARM,
    INSULT,
    QUOTE,
    ROUGHNESS,
    STOP,
    THREAT,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    compose_grammar,
)
from foreshock.llm.frames import expand_struct
from foreshock.llm.lexicon import WORD_PATTERN, Lexicon, fold, find_matching_terms
from foreshock.llm.tasks import apply_per_row

THRESHOLD = 0.3

# Evidence is -log(1 - probability), so it is additive. The cap stops one insult from outweighing negation or quotation.
MAX_INSULT_EVIDENCE = 1.5
THREAT_EVIDENCE = 2.5

TOKEN_PATTERN = re.compile(rf"{WORD_PATTERN}|[\"“”„«»,:.!?;]|$")
# Quotation marks must be paired within a line, so that an unmatched one cannot lower the score of all text after it.
QUOTATION_PATTERN = re.compile(
    r'(?<!\w)"[^"]*"|“[^“”]*”|„[^„“”]*[“”]|«[^«»]*»|»(?=\w)[^«»]*«'
)
TOXICITY_SCHEMA = "score double, clauses array<struct<start: int, end: int, kind: string, score: double>>"


class ClauseScorer:
    """Scores a text by running the composed grammar over each line that contains an insult or a violent word."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.arcs = compose_grammar().arcs
        self.base_rate = lexicon.base_rate
        self.evidence = {
            term: -math.log1p(-min(weight, 0.999))
            for term, weight in lexicon.weights.items()
        }
        self.classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        violent_words = [
            word
            for word, symbol in self.classes.items()
            if symbol in (VIOLENCE, ROUGHNESS, HARM)
        ]
        for term in (*self.evidence, *violent_words):
            self.triggers.add_word(term.rstrip("*"))
        self.triggers.make_automaton()

    def __call__(self, text: str | None) -> tuple[float, list[tuple]]:
        clauses, offset = [], 0
        for line in (text or "").split("\n"):
            if next(self.triggers.iter(fold(line)), None):
                clauses += self._clauses(line, offset)
            offset += len(line) + 1
        return (
            1 - (1 - self.base_rate) * math.prod(1 - clause[-1] for clause in clauses),
            clauses,
        )

    def _clauses(self, line: str, offset: int) -> Iterator[tuple[int, int, str, float]]:
        state = 0
        start = None
        abuse_evidence = 0.0
        threat_evidence = 0.0
        paired_quote_positions = {
            pos
            for match in QUOTATION_PATTERN.finditer(line)
            for pos in (match.start(), match.end() - 1)
        }
        for token in TOKEN_PATTERN.finditer(line):
            start = token.start() if start is None else start
            symbol, evidence = self._classify(fold(token[0]))
            if symbol == QUOTE and token.start() not in paired_quote_positions:
                continue
            state, output, weight = self.arcs[state][symbol]
            if output == ABUSE:
                abuse_evidence += weight * evidence
            elif output == THREAT:
                threat_evidence += weight * THREAT_EVIDENCE
            elif output == STOP:
                if abuse_evidence or threat_evidence:
                    kind = "threat" if threat_evidence > abuse_evidence else "insult"
                    yield offset + start, offset + token.end(), kind, -math.expm1(
                        -abuse_evidence - threat_evidence
                    )
                start = None
                abuse_evidence = 0.0
                threat_evidence = 0.0

    def _classify(self, word: str) -> tuple[int, float]:
        if word in self.classes or not word:
            return self.classes.get(word, STOP), 0.0
        evidence = sum(map(self.evidence.get, find_matching_terms(word, self.evidence)))
        if evidence:
            return INSULT, min(evidence, MAX_INSULT_EVIDENCE)
        return ADVERB if word.endswith("ly") else WORD, 0.0


def toxicity(text: Column | str, lexicon: Lexicon | None = None) -> Column:
    """Return a struct column of ``score`` and ``clauses``; see :func:`score_toxicity`."""
    return apply_per_row(ClauseScorer(lexicon or Lexicon()), TOXICITY_SCHEMA, text)


def score_toxicity(documents: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``clauses`` to ``documents``, based only on ``text``.

    Insults and threats are weighted higher when they target someone, and much lower when negated, quoted or reported.
    The score is the probability that at least one clause is toxic. Clause offsets are in code points, with ``end``
    exclusive. The grammar's function words are English; ``lexicon`` can supply insults in any language.

    Null or empty texts get the lexicon's base rate. Texts are processed in linear time and never truncated. Rows are
    scored independently, so duplicates and nulls in other columns are preserved. Empty input produces empty output.
    """
    return expand_struct(documents, toxicity("text", lexicon))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(toxicity(col("text"), lexicon)["score"] < threshold)
