"""Record-at-a-time reference implementations of the labelling rule and the models, used to verify Spark's results."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd

STEPS = range(1, 8)


def clip(value: float, low: float, high: float) -> float:
    return min(max(value, low), high)


def bucket(load: float) -> int:
    return math.floor(clip(load, 0, 100) * 479 / 100 + 0.5)


def auc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def labels(
    alarms: Sequence[bool], violations: Sequence[bool], lookahead: int = 50
) -> list[tuple[str, int | None]]:
    """Return the label and lead time of each record."""
    count = len(alarms)
    hits = [
        next(
            (v for v in range(r, min(r + lookahead + 1, count)) if violations[v]), None
        )
        for r in range(count)
    ]
    outcomes = []
    for r, hit in enumerate(hits):
        has_later_tp = any(
            alarms[a] and hits[a] is not None and hits[a] < r + lookahead
            for a in range(r + 1, count)
        )
        if alarms[r] and hit is not None:
            outcomes.append(("TP", lookahead - (hit - r)))
        elif alarms[r]:
            outcomes.append(("PENDING" if r + lookahead >= count else "FP", None))
        else:
            outcomes.append(
                ("FN" if hit is not None and not has_later_tp else "TN", None)
            )
    return outcomes


def confusion_metrics(outcomes: Sequence[tuple[str, int | None]]) -> tuple:
    """Return the TP, FP, TN and FN counts, the mean lead time and the accuracy."""
    tp, fp, tn, fn = (
        sum(label == name for label, _ in outcomes) for name in ("TP", "FP", "TN", "FN")
    )
    return (
        tp,
        fp,
        tn,
        fn,
        sum(lead or 0 for _, lead in outcomes) / tp if tp else None,
        (tp + tn) / len(outcomes),
    )


class LoadModel:
    """Reference implementation of the three online models. Stores every observed load change by context and step."""

    def __init__(self, model: int) -> None:
        self.model = model
        self.changes: dict[tuple, list[int]] = defaultdict(list)

    def context(
        self, cpu: Sequence[int], mem: Sequence[int], index: int
    ) -> tuple[int, int]:
        trend = int((cpu[index] - cpu[index - 8]) / 15) if index >= 8 else 0
        return (
            cpu[index] // 10,
            {1: 0, 2: clip(trend, -2, 2), 3: mem[index] // 20}[self.model],
        )

    def score(self, cpu: Sequence[int], mem: Sequence[int], index: int) -> float:
        context = self.context(cpu, mem, index - 1)
        history = self.changes[context, 1] if index else []
        if not history:
            return 1.0
        excess = abs(
            cpu[index] - cpu[index - 1] - statistics.fmean(history)
        ) - statistics.pstdev(history)
        if self.model == 3:
            mem_rms = math.sqrt(
                statistics.fmean(change**2 for change in self.changes[context, "mem"])
            )
            excess = max(excess, abs(mem[index] - mem[index - 1]) - mem_rms)
        return (
            round(
                (1 - len(history) / (len(history) + 1) * (1 - clip(excess / 21, 0, 1)))
                * 1e6
            )
            / 1e6
        )

    def learn(self, cpu: Sequence[int], mem: Sequence[int], index: int) -> None:
        for step in STEPS[:index]:
            self.changes[self.context(cpu, mem, index - step), step].append(
                cpu[index] - cpu[index - step]
            )
        if index:
            self.changes[self.context(cpu, mem, index - 1), "mem"].append(
                mem[index] - mem[index - 1]
            )

    def path(self, cpu: Sequence[int], mem: Sequence[int], index: int) -> list[int]:
        means = [
            statistics.fmean(self.changes[self.context(cpu, mem, index), step] or [0])
            for step in STEPS
        ]
        return [clip(cpu[index] + round(mean), 0, 479) for mean in means]

    def train(self, records: pd.DataFrame) -> list[tuple]:
        """Train the model and return each record's number, load, score, earlier forecasts and running mean errors."""
        cpu, mem = bucketize_records(records)
        forecasts, errors, log = [], defaultdict(list), []
        for index, actual in enumerate(records["cpu"]):
            score = self.score(cpu, mem, index)
            self.learn(cpu, mem, index)
            predicted = [
                forecasts[index - step][step - 1] if index >= step else None
                for step in STEPS
            ]
            for step in STEPS[:index]:
                errors[step].append(abs(predicted[step - 1] - actual))
            mean_errors = [
                statistics.fmean(errors[step]) if errors[step] else None
                for step in STEPS
            ]
            forecasts.append(
                [
                    round(level * 100 / 479 * 10) / 10
                    for level in self.path(cpu, mem, index)
                ]
            )
            log.append(
                (
                    index + 1,
                    actual,
                    score,
                    *((None, None) if self.model == 3 else (predicted, mean_errors)),
                )
            )
        return log

    def watch(self, records: pd.DataFrame) -> list[tuple[float, float]]:
        """Return each record's score and the maximum score across the record and its forecast steps."""
        cpu, mem = bucketize_records(records)
        scores = []
        for index in range(len(cpu)):
            series = [*cpu[: index + 1], *self.path(cpu, mem, index)]
            current_score = self.score(cpu, mem, index)
            forecast_scores = [
                self.score(series, [0] * len(series), index + step)
                for step in STEPS
                if self.model != 3
            ]
            scores.append((current_score, max([current_score, *forecast_scores])))
        return scores


def bucketize_records(records: pd.DataFrame) -> tuple[list[int], list[int]]:
    return list(map(bucket, records["cpu"])), list(map(bucket, records["mem"]))


class SequenceMemory:
    """Reference sequence memory that stores segments separately for each of its 2048 columns."""

    def __init__(self) -> None:
        self.segments: dict[int, set[tuple[frozenset, frozenset]]] = defaultdict(set)
        self.runs_after: dict[tuple[frozenset, frozenset], set[int]] = defaultdict(set)

    def expectations(
        self, patterns: Sequence[tuple], learning: bool
    ) -> list[list[int]]:
        """For each pattern, return the start sites of the first-bank runs predicted by the segments it activates."""
        predictions, active_cells = [], None
        for pattern in patterns:
            if learning and active_cells:
                self.runs_after[active_cells].add(pattern[0])
            active_cells = self._cells(pattern)
            predicted_runs = (
                runs
                for segment, runs in self.runs_after.items()
                if self._hears(segment, active_cells)
            )
            predictions.append(sorted(set().union(*predicted_runs)))
        return predictions

    def run(
        self,
        patterns: Sequence[tuple],
        learning: bool,
        queries: Sequence[tuple] | None = None,
    ) -> list[set[int]]:
        """Return the unpredicted columns of each pattern. A pattern holds the start sites of its two runs and its cell.

        If ``queries`` is given, the memory still advances on ``patterns`` but reports the query patterns' columns.
        """
        unpredicted, active = [], None
        for pattern, query in zip(patterns, queries or patterns):
            unpredicted.append(
                {
                    col
                    for bank in self._banks(*query)
                    for col in bank
                    if not self._predicts(col, active)
                }
            )
            if learning and active:
                for column in (
                    column for bank in self._banks(*pattern) for column in bank
                ):
                    self.segments[column].add(active)
            active = self._cells(pattern)
        return unpredicted

    def _cells(self, pattern: tuple) -> tuple[frozenset, ...]:
        return tuple(
            frozenset((column, pattern[2]) for column in bank)
            for bank in self._banks(*pattern)
        )

    def _hears(
        self,
        segment: tuple[frozenset, frozenset],
        active_cells: tuple[frozenset, frozenset],
    ) -> bool:
        return (
            len(segment[0] & active_cells[0]) >= 6
            and len(segment[1] & active_cells[1]) >= 6
        )

    def _banks(self, site_a: int, site_b: int, cell: int) -> list[range]:
        assert 0 <= 4 * site_a <= 1004 and 0 <= 4 * site_b <= 1004 and 0 <= cell < 12
        return [range(start, start + 20) for start in (4 * site_a, 1024 + 4 * site_b)]

    def _predicts(
        self, column: int, active_cells: tuple[frozenset, frozenset] | None
    ) -> bool:
        return bool(active_cells) and any(
            self._hears(segment, active_cells) for segment in self.segments[column]
        )
