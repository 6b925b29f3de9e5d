"""Learn a lexicon of insults, in any language, from documents labelled toxic or clean.

A *term* is a word, or a stem such as ``idiot*`` shared by several words. Spark counts every term per label and selects
the candidates. Their weights are then fitted with a noisy-OR model, in which any one term can make a document toxic.
This explains away harmless words that merely co-occur with toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Container, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    split,
    xxhash64,
)

from foreshock.llm.tasks import apply_per_row
from foreshock.operators.joins import LookupTable
from foreshock.sources.workspace import materialize

WORD_PATTERN = r"\w+(?:['’]\w+)*"
STEM_LENGTHS = range(3, 9)
STEM_BRANCHES = 3

MAX_EXAMPLES = 20_000
MIN_EVIDENCE = 10.0
EM_ITERATIONS = 30
MIN_WEIGHT = 0.01

# Seed list of common English insults. Each starts with a prior weight that labelled data can override.
KNOWN_INSULTS = (
    "asshole bastard bitch cretin dickhead dimwit douchebag dumbass fuckwit halfwit idiot idiotic idiots imbecile "
    "jackass loser lowlife moron moronic morons pathetic scum scumbag shithead slut stupid twat wanker whore worthless"
).split()
KNOWN_WEIGHT = 0.5
KNOWN_PRIOR_DOCUMENTS = 5
BASE_RATE = 0.01


def fold(text: str) -> str:
    return text.lower().replace("’", "'")


def find_matching_terms(word: str, terms: Container[str]) -> list[str]:
    """Return the ``terms`` that match ``word`` exactly or by stem. ``word`` must already be normalized by ``fold``."""
    stems = [word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)]
    return [term for term in (word, *stems) if term in terms]


@dataclass(frozen=True)
class Lexicon:
    """Per-term probabilities that one occurrence makes a text toxic, plus the base rate for texts with no match."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, KNOWN_WEIGHT)
    )
    base_rate: float = BASE_RATE


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Lexicon:
    """Fit a lexicon on the full texts of up to ``max_examples`` hash-sampled ``labels`` (``doc_id``, ``toxic``).

    Labels with a null id, a null value or no matching document are ignored. Conflicting labels for an id resolve to
    toxic. Examples are deduplicated by word set and label, and a null text has no words. Returns the default lexicon
    of known insults unless both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = LookupTable(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = sampled_labels.join_to(
        documents.select("doc_id", "text"), ["doc_id"], ["text"], "inner"
    )
    examples = materialize(
        texts.select(
            apply_per_row(_distinct_words, "string", "text").alias("words"), "toxic"
        ).distinct()
    )
    toxic_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return Lexicon()

    words = examples.select(explode(split("words", " ")).alias("word"), "toxic")
    counts = materialize(
        words.groupBy("word").agg(
            count_if("toxic").alias("toxic"), count("*").alias("uses")
        )
    )
    weights, base_rate = _fit_noisy_or(
        examples, _select_candidate_terms(counts, toxic_rate)
    )

    seed_counts = {
        row.word: (row.toxic, row.uses)
        for row in counts.filter(col("word").isin(KNOWN_INSULTS)).collect()
    }
    for word in KNOWN_INSULTS:
        n_toxic, n_total = seed_counts.get(word, (0, 0))
        smoothed_rate = (n_toxic + KNOWN_WEIGHT * KNOWN_PRIOR_DOCUMENTS) / (
            n_total + KNOWN_PRIOR_DOCUMENTS
        )
        weights[word] = max(weights.get(word, 0.0), min(smoothed_rate, KNOWN_WEIGHT))
    return Lexicon(weights, min(base_rate, BASE_RATE))


def _distinct_words(text: str | None) -> str:
    return " ".join(sorted(set(map(fold, set(re.findall(WORD_PATTERN, text or ""))))))


def _select_candidate_terms(counts: DataFrame, toxic_rate: float) -> list[str]:
    """Return terms that occur mostly in toxic examples, with a log-likelihood ratio of at least ``MIN_EVIDENCE``."""
    stems = counts.selectExpr(
        "*", f"explode(sequence({STEM_LENGTHS[0]}, {STEM_LENGTHS[-1]})) AS length"
    )
    # Hash the next character into a bitmask to estimate a stem's distinct continuations without a second shuffle.
    branch_bit = expr(
        "if(toxic > 0, shiftleft(1L, hash(substr(word, length + 1, 1))), 0)"
    )
    by_stem = stems.filter("length <= length(word)").groupBy(
        expr("left(word, length) || '*' AS word")
    )
    stem_counts = by_stem.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("uses").alias("uses"),
        bit_count(bit_or(branch_bit)).alias("branches"),
    )
    terms = counts.unionByName(
        stem_counts.filter(col("branches") >= STEM_BRANCHES).drop("branches")
    )
    n_toxic = col("toxic")
    n_clean = col("uses") - col("toxic")
    n_total = col("uses")
    llr = n_toxic * log(n_toxic / n_total / toxic_rate) + coalesce(
        n_clean * log(n_clean / n_total / (1 - toxic_rate)), lit(0)
    )
    candidates = terms.filter(
        (n_toxic >= max(0.5, toxic_rate) * n_total)
        & (llr >= MIN_EVIDENCE)
        & (col("word") != "")
    )
    return sorted(row.word for row in candidates.select("word").collect())


def _fit_noisy_or(
    examples: DataFrame, terms: list[str]
) -> tuple[dict[str, float], float]:
    """Fit term weights and the base rate by expectation maximisation, with one clean pseudocount per term."""
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    prefixes = {term[: STEM_LENGTHS[0]] for term in terms}

    def encode_terms(words: str) -> list[int]:
        candidates = (
            word for word in words.split() if word[: STEM_LENGTHS[0]] in prefixes
        )
        return [
            term_to_id[term]
            for word in candidates
            for term in find_matching_terms(word, term_to_id)
        ]

    patterns = (
        examples.groupBy(
            apply_per_row(encode_terms, "array<int>", "words").alias("terms"), "toxic"
        )
        .count()
        .toArrow()
    )
    row_ids = pc.list_parent_indices(patterns["terms"]).to_numpy()
    term_ids = pc.list_flatten(patterns["terms"]).to_numpy()
    counts = patterns["count"].to_numpy()
    toxic_counts = counts * patterns["toxic"].to_numpy()

    term_counts = np.bincount(term_ids, counts[row_ids], len(terms))
    weights = np.full(len(terms), KNOWN_WEIGHT)
    base_rate = BASE_RATE
    for _ in range(EM_ITERATIONS):
        toxic_prob = -np.expm1(
            np.log1p(-base_rate)
            + np.bincount(row_ids, np.log1p(-weights[term_ids]), len(counts))
        )
        posterior_scale = toxic_counts / toxic_prob
        weights = (
            weights
            * np.bincount(term_ids, posterior_scale[row_ids], len(terms))
            / (term_counts + 1)
        )
        base_rate = (base_rate * posterior_scale.sum() + BASE_RATE) / (counts.sum() + 1)
    rounded = dict(zip(terms, weights.round(6).tolist()))
    return {
        term: weight for term, weight in rounded.items() if weight >= MIN_WEIGHT
    }, round(float(base_rate), 6)
