"""Helpers for writing test input to streaming file sources."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

from foreshock.streaming.micro_batches import ProgressTable
from tests.made_up import epoch_to_datetime, write_table

EARLIEST = {"start": "earliest"}


class Inbox:
    """A streaming source directory that receives the files of one table."""

    def __init__(self, directory: Path, table: str) -> None:
        directory.mkdir()
        self.path = str(directory)
        self._table = table
        self._files = 0
        self._messages = 0

    def put(self, *rows: tuple) -> None:
        """Write the rows to a new file atomically, so that a running stream never reads a partial file."""
        self._files += 1
        Path(write_table(f"{self.path}/_writing", self._table, rows)).rename(
            f"{self.path}/{self._files}.parquet"
        )

    def backdate(self, seconds: float) -> None:
        """Set the latest file's modification time to ``seconds`` ago."""
        os.utime(f"{self.path}/{self._files}.parquet", (time.time() - seconds,) * 2)

    def send(self, *messages: tuple[float, str], series: str = "web") -> None:
        """Write one file of messages, each given as (arrival time in epoch seconds, payload)."""
        numbered = enumerate(messages, start=self._messages)
        self._messages += len(messages)
        self.put(
            *[
                (number, series, epoch_to_datetime(arrival), payload)
                for number, (arrival, payload) in numbered
            ]
        )


def progress(spark, job_dir: str, *metrics: str) -> tuple:
    return (
        ProgressTable(spark, f"{job_dir}/progress")
        .read()
        .selectExpr(*[f"sum({name})" for name in metrics])
        .first()
    )


def set_mtimes_in_name_order(directory: str) -> None:
    """Stagger modification times by file name, since files written in the same millisecond have no defined order."""
    for age, file in enumerate(
        sorted(Path(directory).iterdir(), reverse=True), start=1
    ):
        os.utime(file, (file.stat().st_mtime - age,) * 2)


def feed_line(
    epoch: int, cpu: float = 5, violations: int = 0, **extra_fields: str
) -> str:
    return json.dumps(
        {
            "timestamp": epoch,
            "cpu": cpu,
            "mem": 6,
            "violations": violations,
            "mean": 9,
            **extra_fields,
        }
    )


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return str(path.parent)
