from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foreshock.llm import queries
from foreshock.llm.covariance import MinimumCovariance, chi_square_quantile
from foreshock.llm.quality import STATISTICS, evaluate_quality
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    frame,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)

BASE_COLUMNS = ["doc_id", *STATISTICS[:5], "base_failed"]


def reference_statistics(doc_id: int | None, text: str | None, *_: object) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_word_count = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(i - 2, 0), i + 1)
        )
        for i in range(len(words))
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    duplicate_line_count = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_recorded_corpus_matches_reference_statistics_and_labels(
    default_spark, corpus_dir
):
    quality_df = queries.quality_outliers(default_spark, corpus_dir)
    assert quality_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert [dtype for _, dtype in quality_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    rows = {row.doc_id: row for row in quality_df.collect()}
    assert_same_rows(
        [row[:7] for row in rows.values()],
        [reference_statistics(*row) for row in recorded(corpus_dir, "documents")],
    )
    confusion = Counter(
        (good, rows[doc_id].kept)
        for doc_id, good, _ in recorded(corpus_dir, "labels")
        if not rows[doc_id].base_failed
    )
    assert confusion[1, True] > 50 * confusion[1, False]
    assert confusion[0, False] > 10 * confusion[0, True]


@pytest.mark.parametrize(
    ("level", "degrees", "quantile"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 6, 22.458)],
)
def test_chi_square_quantile_matches_tabulated_values(level, degrees, quantile):
    assert chi_square_quantile(level, degrees) == pytest.approx(quantile, abs=1e-3)


def test_covariance_estimate_is_robust_to_20_percent_correlation_outliers(small):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 4000),
            rng.normal([6.5, -6.5], 0.1, (1000, 2)),
        ]
    )
    points_df = frame(
        small,
        "group string, point array<double>",
        [("g", point) for point in points.tolist()],
    )
    [estimate] = MinimumCovariance([1e-3, 1e-3]).fit(points_df).rows.collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert estimate.n_points == 5000
    np.testing.assert_allclose(estimate.centre, [5, -5], atol=0.08)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.2
    )
    assert np.cov(points.T)[0, 1] < 0.5


def test_detects_outliers_per_source_and_handles_edge_cases(as_if_large):
    def generate_table_text(seed: int) -> str:
        return generate_prose(seed, 150 + seed).replace(" ", "| ")

    rows = [(i, generate_prose(i, 150 + i), "en", "web") for i in range(70)] + [
        (i, generate_table_text(i), "en", "tables") for i in range(100, 170)
    ]
    rows += [
        (i, generate_prose(i, 150 + i), "fr", f"blog {i}") for i in range(200, 270)
    ]
    # Duplicates make up most of their source but must not determine its baseline.
    outliers = [(i, generate_table_text(1), "en", "web") for i in range(300, 600)] + [
        (700, generate_prose(2, 150), "en", "tables"),
        (701, generate_table_text(3), "fr", None),
    ]
    all_rows = rows + outliers + edge_case_documents()
    results = evaluate_quality(
        with_conflicting_columns(documents(as_if_large, all_rows))
    ).collect()
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results],
        [reference_statistics(*row) for row in all_rows],
    )
    assert {row.doc_id for row in results if not row.kept and not row.base_failed} == {
        row[0] for row in outliers
    }
    assert not any(row.kept for row in results if row.base_failed)
    assert all((row.distance is None) == row.base_failed for row in results)
    weights = {row.doc_id: row.own_weight for row in results}
    assert [weights[doc_id] for doc_id in (700, 701, 906)] == [71 / 91, 1 / 21, 2 / 22]


def test_rejects_low_quality_text_regardless_of_language_group_size(small):
    sizes = (1, 3, 59, 60)
    rows = [
        (100 * size + i, generate_prose(i, 150 + i), f"l{size}", "web")
        for size in sizes
        for i in range(1, size)
    ]
    rows += [
        (
            size,
            " ".join("#$%&"[i % 4] * 3 + str(i) for i in range(80)),
            f"l{size}",
            "web",
        )
        for size in sizes
    ]
    rejected = {
        row.doc_id: row.distance
        for row in evaluate_quality(documents(small, rows)).filter("NOT kept").collect()
    }
    assert set(rejected) == set(sizes) and rejected[59] == pytest.approx(
        rejected[60], rel=0.01
    )


def test_covariance_estimate_matches_exhaustive_subset_search(small):
    rng, groups = np.random.default_rng(2), {}
    for name in "abcd":
        inliers = rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 9)
        groups[name] = np.vstack([inliers, rng.normal(12, 4, (3, 2))])
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    estimates = MinimumCovariance([1e-2, 1e-2]).fit(
        frame(small, "group string, point array<double>", rows)
    )
    assert estimates.count == len(groups)
    for estimate in estimates.rows.collect():
        subsets = map(np.array, combinations(groups[estimate.group], 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        whitening = np.reshape(estimate.whitening, (2, 2))
        scale = np.linalg.inv(whitening.T @ whitening) / np.cov(best_subset.T)
        np.testing.assert_allclose(estimate.centre, best_subset.mean(axis=0))
        np.testing.assert_allclose(scale, scale[0, 0], rtol=0.01)


def test_empty_input(small):
    assert evaluate_quality(documents(small, [])).collect() == []
