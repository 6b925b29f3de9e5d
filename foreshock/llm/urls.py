"""Filtering pages by URL: allow and block rules first, and a classifier of host and path where no rule fits."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from foreshock.llm.frames import pack_rows, unpack_rows
from foreshock.sources.workspace import materialize, new_scratch_path

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**16
MAX_EXAMPLES = 100_000
REGULARISATION = 1e-6
THRESHOLD = 0.5


class Rule(NamedTuple):
    """Fits a host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased; else empty."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path, the two kept apart.

    It is trained on at most ``max_examples`` distinct rows of ``labelled`` (``url``, ``blocked``), drawn by hash.
    Rows with a null in either column are ignored. If only one verdict occurs it is given to every URL, and without
    examples none is blocked.
    """

    def __init__(self, labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> None:
        known = labelled.select(
            "url", col("blocked").cast("boolean").cast("double").alias("label")
        ).dropna()
        drawn = materialize(
            known.distinct()
            .orderBy(xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        self._blocked_share = drawn.agg(avg("label")).first()[0] or 0.0
        self._model = None
        if 0 < self._blocked_share < 1:
            examples = _with_features(
                drawn.withColumns({"host": url_host("url"), "path": url_path("url")})
            )
            fitted = LogisticRegression(
                regParam=REGULARISATION, standardization=False, tol=1e-4
            ).fit(examples)
            # A fresh model's training summary holds the session, which cannot be sent to tasks once it has observed
            # a metric. A loaded model has no summary.
            fitted.save(
                path := new_scratch_path(labelled.sparkSession, "url-classifier")
            )
            self._model = LogisticRegressionModel.load(path)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls``, which has ``host`` and ``path``, with the chance ``score`` that each should be blocked."""
        if self._model is None:
            return urls.withColumn("score", lit(self._blocked_share))
        scored = self._model.transform(_with_features(urls))
        score = when(
            size("grams") > 0, vector_to_array(col("probability"))[1]
        ).otherwise(0.0)
        return scored.select(*urls.columns, score.alias("score"))


def _with_features(urls: DataFrame) -> DataFrame:
    def grams(part: str, length: int) -> Column:
        marked = concat(lit("^"), lower(part), lit("$"))
        return transform(
            regexp_extract_all(marked, lit(f"(?s)(?=(.{{{length}}}))")),
            lambda gram: concat(lit(part), gram),
        )

    listed = urls.withColumn(
        "grams",
        concat(
            *[
                grams(part, length)
                for part in ("host", "path")
                for length in NGRAM_LENGTHS
            ]
        ),
    )
    hashed = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="grams", outputCol="present"
    ).transform(listed)
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of their ``url``, a ``score``, the ``rule`` that fits and a ``verdict``.

    The longest fitting rule decides; of equally long ones, that with the longer host, and then a block. Without one,
    a page is blocked if it scores above ``threshold``. Nothing is shuffled.

    A null URL, or one without ``://``, has an empty host and path; it fits no rule, and a fitted model scores it 0.
    URLs of any length are read whole. Rows are judged one by one, so repeats and nulls in other columns pass through.
    No rows give no rows.
    """
    scored = classifier.score(
        pack_rows(pages, host=url_host("url"), path=url_path("url"))
    )
    by_score = when(col("score") > threshold, "block").otherwise("allow")
    decision = struct(lit(None).cast("string").alias("rule"), by_score.alias("verdict"))
    for rule in sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == "block",
        ),
    ):
        fits = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        ruled = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        decision = when(fits, ruled).otherwise(decision)
    return unpack_rows(
        scored.withColumn("decision", decision).select(*scored.columns, "decision.*")
    )
