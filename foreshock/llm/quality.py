"""Quality filtering: reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce
from itertools import compress, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    json_array_length,
    lit,
    size,
    sqrt,
    struct,
    to_json,
)

from foreshock.llm.covariance import (
    SUPPORT_FRACTION,
    MinimumCovariance,
    chi_square_quantile,
)
from foreshock.llm.tasks import apply_per_row, utf8_bytes
from foreshock.operators.joins import LookupTable
from foreshock.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PRIOR_POINTS = 20
REJECTION_LEVEL = 0.9999

CORPUS_GROUP = "[]"
ESTIMATE_BYTES = 1024

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)
SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
PUNCTUATION = string.punctuation.encode()
# Bytes excluded when counting code points in words: whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Feature expressions and their minimum standard deviations. The log and arcsine square root transforms stabilise the
# variance of lengths and proportions. Repetition is bursty even in good prose, so those features get a higher floor.
FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def text_statistics(text: str) -> Column:
    """Return a ``STATISTICS`` struct for column ``text``, splitting words on ASCII whitespace and lines on line feeds.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    return apply_per_row(
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        utf8_bytes(text),
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = (
        compress(count(), [counts[trigram] > 1 for trigram in trigrams])
        if len(counts) < len(trigrams)
        else ()
    )
    return (
        len(words),
        len(text) - count_occurrences(NON_WORD_BYTES),
        count_occurrences(SYMBOLS),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
        len(lines),
        count_occurrences(CAPITALS),
        count_occurrences(PUNCTUATION),
    )


def evaluate_quality(
    documents: DataFrame,
    confidence_level: float = REJECTION_LEVEL,
    support_fraction: float = SUPPORT_FRACTION,
    prior_points: float = PRIOR_POINTS,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept``, ``distance`` and ``own_weight`` per document.

    A document fails the base check if it has under 50 words or over half of them are in repeated trigrams. The rest
    become feature vectors, and an MCD estimate is fitted to the distinct vectors of each ``lang`` and ``source``. A
    document is rejected if its Mahalanobis ``distance`` exceeds the ``confidence_level`` quantile for normally
    distributed data. Small samples give noisy estimates, so each source's estimate is shrunk toward its language's,
    and each language's toward the corpus's. A group with ``n`` vectors has an ``own_weight`` of
    ``n / (n + prior_points)``, so the same rule applies to groups of any size.

    Null or empty texts have no words and fail. Texts are never truncated, and length is not a feature. A null language
    or source forms its own group, and ids are only passed through. Duplicate rows and texts get identical results and
    count once in the fit, since they could otherwise collapse the covariance. Vectors tied at the support boundary
    share the remaining weight. Extra columns are ignored. Empty input returns no rows.
    """
    estimator = MinimumCovariance(
        list(FEATURE_STDDEV_FLOORS.values()), support_fraction
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = materialize(
        documents.select(
            "doc_id", "lang", "source", text_statistics("text").alias("counts")
        )
    )
    features = stats.select("doc_id", "lang", "source", "counts.*").selectExpr(
        "*",
        f"{failure_condition} AS base_failed",
        f"if({failure_condition}, NULL, array({', '.join(FEATURE_STDDEV_FLOORS)})) AS point",
        "to_json(array(string(lang), string(source))) AS source_group",
    )

    groups = array("source_group", _parent_group("source_group"), lit(CORPUS_GROUP))
    points = materialize(
        features.filter("NOT base_failed")
        .select(explode(groups).alias("group"), "point")
        .distinct()
    )
    fitted = estimator.fit(points).rows.withColumn(
        "own_weight", col("n_points") / (col("n_points") + prior_points)
    )
    levels = [fitted.filter(json_array_length("group") == depth) for depth in range(3)]
    estimates = LookupTable(
        reduce(_shrink_estimates, levels).withColumnRenamed("group", "source_group"),
        ESTIMATE_BYTES,
    )

    distance = sqrt(estimator.squared_distance())
    scored = estimates.join_to(features, ["source_group"], ["doc_id"]).withColumn(
        "distance", distance
    )
    max_distance = chi_square_quantile(confidence_level, estimator.dimensions) ** 0.5
    return scored.selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        f"NOT base_failed AND distance <= {max_distance} AS kept",
        "distance",
        "own_weight",
    )


def _parent_group(group_col: str) -> Column:
    """Return the parent group's key by dropping the last element of the JSON ``[lang, source]`` path."""
    path = from_json(group_col, "array<string>")
    return to_json(F.slice(path, 1, size(path) - 1))


def _shrink_estimates(parents: DataFrame, estimates: DataFrame) -> DataFrame:
    """Shrink each estimate toward its parent's, giving the parent a weight of ``1 - own_weight``."""
    priors = parents.select(
        col("group").alias("parent"), struct("centre", "whitening").alias("wider")
    )
    children = estimates.withColumn("parent", _parent_group("group"))
    joined = LookupTable(priors, ESTIMATE_BYTES).join_to(
        children, ["parent"], ["group"]
    )
    blend_sql = "zip_with({0}, wider.{0}, (own, other) -> own_weight * own + (1 - own_weight) * other) AS {0}"
    return joined.selectExpr(
        "group", "own_weight", blend_sql.format("centre"), blend_sql.format("whitening")
    )
