"""Generators for small tables of edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from foreshock.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

# Start shortly before midnight so that the series cross hour and day boundaries.
START_EPOCH = 1_753_315_200 - 70
SERIES_LENGTHS = {"busy": 260, "BUSY": 70, "": 125, "nœud/夜 =1": 52, "single": 1}
EDGE_CASE_LOADS = [None, math.nan, math.inf, -math.inf, -3.0, 0.0, 100.0, 140.5]


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def write_table(path: Path | str, name: str, rows: Sequence[tuple]) -> str:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, rows in tables.items():
        write_table(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


def _load(rng: Random, second: int, inject_leak: bool) -> int:
    leak = max(second % 90 - 45, 0) if inject_leak else 0
    return round(40 + 8 * math.sin(second / 3) + rng.gauss(0, 1)) + leak


def _with_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend increasing IDs, counting from a negative base with irregular and occasionally very large gaps."""
    rows_with_ids, next_id = [], -40
    for row in rows:
        next_id += rng.choices([1, 2, 50, 10**12], [70, 25, 4, 1])[0]
        rows_with_ids.append((next_id, *row))
    return rows_with_ids


def _messages(rng: Random, is_stats: bool) -> list[tuple]:
    corruption_templates = [
        *[
            "{}\r\n",
            " {} ",
            "{},retry",
            "+{}",
            "-{}",
            "\ufeff{}",
            "{};",
            "{}.5",
            ",{}",
            "\x0b{}\n,",
        ],
        *[
            "",
            "7",
            "7,",
            "None,null,1",
            "４２,1,1",
            "12345678901,12345678901,1",
            "\x1f{}",
            "{}\u00a0",
        ],
    ]
    rows = []
    for series, length in SERIES_LENGTHS.items():
        for second in range(min(length, 150)):
            is_gap = second % 41 > 36 if is_stats else second % 29 == 0
            for _ in range(
                0 if is_gap else rng.choice([1, 1, 1, 2] if is_stats else [1, 2, 4])
            ):
                epoch = (
                    START_EPOCH
                    + second
                    + (3600 if series == "BUSY" and second == 60 else 0)
                )
                if is_stats:
                    cpu = rng.choices(
                        [_load(rng, second, True), 0, 100, 101, -1], [92, 2, 2, 2, 2]
                    )[0]
                    payload = (
                        f"{epoch},{cpu},{30 if series == '' else rng.randint(28, 31)}"
                    )
                else:
                    is_slow = second % 90 > 78 or rng.random() < 0.03
                    payload = f"{rng.choice([70, 71, 900] if is_slow else [0, -7, 12, 15, 69])},{epoch}"
                if rng.random() < 0.08:
                    payload = rng.choice(
                        [
                            None,
                            *[
                                template.format(payload)
                                for template in corruption_templates
                            ],
                        ]
                    )
                lag = rng.choices(
                    [0, 0.5, 1, 1.000001, 4, 5, 6, 60, 61, 200],
                    [30, 30, 20, 5, 3, 4, 4, 1, 1, 2],
                )[0]
                rows.append(
                    (
                        None if rng.random() < 0.01 else series,
                        epoch_to_datetime(START_EPOCH + second + lag),
                        payload,
                    )
                )
    rows += [
        (
            "ancient",
            epoch_to_datetime(START_EPOCH),
            f"{epoch},5,5" if is_stats else f"-5,{epoch}",
        )
        for epoch in (-61, -1, 0, 9)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return _with_ids(rng, rows)


def _generate_feed_payload(rng: Random, second: int, phase: str) -> str | None:
    cpu = _load(rng, second, phase == "test")
    record = {
        "timestamp": START_EPOCH + second - (rng.random() < 0.05),
        "cpu": cpu,
        "mem": 30 + second // 40,
    }
    record |= {
        "summation": 90,
        "count": 3,
        "max": 40,
        "violations": int(cpu > 80),
        "mean": 70 if cpu > 76 else 30,
    }
    if rng.random() < 0.1:
        edge_values = [
            None,
            "",
            "None",
            "null",
            "37",
            "37%",
            " 37",
            "37\n",
            "007",
            "1e2",
            "1e999",
            35.5,
            -4,
            250,
            True,
        ]
        record[rng.choice(list(record))] = rng.choice(
            [*edge_values, [1], {"cpu": 1}, 12345678901, 0]
        )
    text = json.dumps(record)
    if rng.random() > 0.08:
        return text
    return rng.choice(
        [
            *[
                None,
                "",
                "null",
                "{}",
                text[:30],
                text + text,
                f"{text},{text}",
                f"[{text}]",
                f"{text}]",
                f"{text} x",
            ],
            *[
                f" {text}\r\n",
                text.replace('"', "'"),
                text.replace("cpu", "CPU"),
                text[:-1] + ', "cpu": 1}',
            ],
            *[
                text[:-1] + ', "mem": null}',
                text[:-1] + ', "note": "夜 }]", "_end": "1"}',
            ],
        ]
    )


def _generate_recordings() -> list[tuple[int, str, str]]:
    """Return interleaved (second, series, phase) tuples. One series is test-only and another is train-only."""
    phases = {name: ["train", "test"] for name in SERIES_LENGTHS} | {
        "BUSY": ["test"],
        "untested": ["train"],
    }
    seconds = {name: range(SERIES_LENGTHS.get(name, 9)) for name in phases}
    return sorted(
        (second, name, phase)
        for name in phases
        for phase in phases[name]
        for second in seconds[name]
    )


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    for second, series, phase in _generate_recordings():
        cpu = _load(rng, second, phase == "test") + (
            rng.randrange(10) / 10 if series == "" else 0.0
        )
        loads = [
            rng.choice(EDGE_CASE_LOADS) if rng.random() < 0.04 else load
            for load in (cpu, 30.0 + second // 70)
        ]
        sequence = rng.choices([second // 50, None, 0], [94, 3, 3])[0]
        reset = rng.choices([second % 50 == 0, None, True], [90, 8, 2])[0]
        rows.append(
            (
                series,
                phase,
                sequence,
                reset,
                START_EPOCH + second - rng.choices([0, 3], [95, 5])[0],
                *loads,
            )
        )
    return _with_ids(rng, rows)


def _generate_detector_log(rng: Random) -> list[tuple]:
    def maybe_corrupt_array(values: list[float]) -> list[float] | None:
        values = [
            rng.choice(EDGE_CASE_LOADS[:4]) if rng.random() < 0.03 else value
            for value in values
        ]
        return rng.choices(
            [values, None, [], values[:3], values + values[:2]], [88, 3, 3, 3, 3]
        )[0]

    rows = []
    for series, length in (SERIES_LENGTHS | {"fifty": 50, "sixty": 60}).items():
        for model in (1,) if series == "BUSY" else (1, 2, 3):
            epoch = START_EPOCH
            for second in range(length):
                epoch += rng.choices([1, 2, 50, 51], [94, 4, 1, 1])[0]
                upper_bound = rng.choices(
                    [20, 34, 40], [90 - 10 * model, 10, 4 * model]
                )[0]
                scores = [rng.randint(-1, upper_bound) / 40 for _ in range(7)] + [
                    1.5 if rng.random() < 0.01 else 0.07
                ]
                cpu = (
                    rng.choice(EDGE_CASE_LOADS)
                    if rng.random() < 0.05
                    else float(_load(rng, second, True))
                )
                forecast = (
                    None
                    if model == 3
                    else maybe_corrupt_array([rng.uniform(30, 50) for _ in range(7)])
                )
                violations = rng.choices(
                    [int(second % 110 > 104), None, 2], [96, 3, 1]
                )[0]
                mean = rng.choices([20, None, 69, 70], [90, 6, 3.5, 0.5])[0]
                rows.append(
                    (
                        series,
                        model,
                        epoch,
                        cpu,
                        forecast,
                        maybe_corrupt_array(scores),
                        violations,
                        mean,
                    )
                )
    return rows + rng.choices(rows, k=60)


def _generate_faults(rng: Random) -> list[tuple]:
    rows = []
    for series in [*SERIES_LENGTHS, "absent"]:
        for _ in range(12):
            start = START_EPOCH + rng.randint(-30, 200)
            end = rng.choice(
                [None, start, start - 5, start + 1, start + 20, start + 45]
            )
            rows.append(
                (
                    series,
                    rng.choice(["cpu", "cpu", "mem", "disk"]),
                    start,
                    end,
                    rng.random() < 0.5,
                )
            )
    for executed in (False, True):
        rows += [
            ("busy", "cpu", START_EPOCH + 230, 2**62, executed),
            ("BUSY", "mem", START_EPOCH - 5000, START_EPOCH + 9, executed),
        ]
    return _with_ids(rng, rows + rng.sample(rows, 6))


def _generate_reply(rng: Random) -> str | None:
    keys = ["itemId=", "userId=", "to=", "goto=", "&page="]
    keys += ["name=to value=", "name=maxQty value=", "name=minBid value="]
    values = [
        "7",
        "42",
        "901",
        "+5",
        "-3",
        "007",
        "2147483647",
        "2147483648",
        "",
        " 8",
        "1.50",
        "1.",
        "٣",
        "9\n",
        "x",
    ]
    fragments = [
        rng.choice(keys) + rng.choice(values) + rng.choice(['"', "?", "&", ">", ""])
        for _ in range(6)
    ]
    fragments += ['<IMG SRC="/a.png">', '<IMG SRC="">', '<IMG SRC="two\nlines ">']
    fragments += ['<img src="b">', '<IMG SRC="open', "夜 𝄞"]
    sampled = rng.sample(fragments, rng.randint(0, 7)) + rng.choices(
        ["", "ERROR", "Sorry", "error"], [7, 1, 1, 1]
    )
    return None if rng.random() < 0.05 else "".join(sampled)


def _requests(rng: Random) -> list[tuple]:
    rows = []
    for thread, num_sessions in enumerate([14, 4, 3, 1]):
        timestamp = START_EPOCH + rng.random()
        for session_index in range(num_sessions):
            session = f"{rng.choice('aZé𝄞～')}-{thread}-{session_index}"
            series = rng.choice(list(SERIES_LENGTHS)[:3])
            length = rng.choice([1, 3, 9, 24, 25, 40])
            for seq in range(1, length + 1):
                timestamp = round(
                    timestamp
                    + rng.choices(
                        [0, 0.25, 1.000499, 30, 30.000001], [20, 50, 27, 2, 1]
                    )[0],
                    6,
                )
                if rng.random() < 0.05:
                    continue
                server = series if rng.random() < 0.97 else "single"
                state = rng.choice([0, 1, 1, 2, 3, 99, 2**60 + 1])
                elapsed_ms = rng.choice([None, 0, -1500, 9, 70, 999])
                user_left = seq == length and rng.random() < 0.4
                rows.append(
                    (
                        session,
                        seq,
                        server,
                        thread,
                        epoch_to_datetime(timestamp),
                        state,
                        None,
                        elapsed_ms,
                        _generate_reply(rng),
                        user_left,
                    )
                )
    return rows + rng.choices(rows, k=30)


def _generate_training_logs(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(600):
        model = rng.randint(1, 3)
        array_fields = [
            "["
            + ", ".join(rng.choices(["36.0", "-1", "-1.0", "1e-05", " 2 "], k=7))
            + "]"
            for _ in range(2)
        ]
        score = rng.choice(["0.85", "0.875", "0", "2.5E-2"])
        time_ms = rng.choice(["3", "007", "41", "999999999"])
        line = "|".join(["37.0", *([] if model == 3 else array_fields), score, time_ms])
        malformed_lines = [None, "", line[:-9], line + line, line + "0" * 9, line + "|"]
        malformed_lines += [line.replace("37.0", "None"), "1|0.5|2"]
        parseable_lines = [
            line + "\r",
            line.replace("|", " |\t"),
            line.replace(", ", ",\t"),
            line.replace("[", "[1, "),
        ]
        header = "actualVal|anomalyScore|time(ms)"
        output_line = (
            line
            if rng.random() < 0.85
            else rng.choice([*malformed_lines, *parseable_lines, header])
        )
        rows.append((rng.choice(["busy", "busy", ""]), model, output_line))
    return _with_ids(rng, rows)


def _generate_sweep_reports(rng: Random) -> list[tuple]:
    def generate_block() -> str:
        tp, fp = rng.choice([0, 3]), rng.choice([5, 5, 6])
        counts = f"TP: {tp} FP: {fp} TN: 10 FN: {5 - tp}"
        lines = ["0.5", counts, "Avg leadtime 31.5", f"Model accuracy{(tp + 10) / 20}"]
        text = "\n".join(lines if tp else lines[:2] + lines[3:])
        edge_cases = [
            text[:20],
            text.lower(),
            f"{text}\n{text}",
            text.replace("0.5", ".5"),
            text.replace("\n", " \r\n\t"),
        ]
        return rng.choice(
            [text] * 8 + edge_cases + ["1\nTP: 0 FP: 0 TN: 0 FN: 0\nModel accuracy0"]
        )

    bodies = [
        "".join(generate_block() + rng.choice(["\n\n", "\n \n\r\n"]) for _ in range(9))
        for _ in range(6)
    ]
    bodies += [
        None,
        None,
        "",
        " \n",
        "junk",
        f"\n\n{bodies[0]}",
        *[bodies[1].strip()] * 20,
    ]
    return _with_ids(
        rng,
        [
            (rng.choice(list(SERIES_LENGTHS)), rng.randint(1, 3), body)
            for body in bodies
        ],
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    feed = [
        (series, phase, _generate_feed_payload(rng, second, phase))
        for second, series, phase in _generate_recordings()
    ]
    tables = {
        "response_msgs": _messages(rng, is_stats=False),
        "stats_msgs": _messages(rng, is_stats=True),
        "feed_lines": _with_ids(rng, feed),
        "sensor_rows": _generate_readings(rng),
        "detector_log": _generate_detector_log(rng),
        "fault_injections": _generate_faults(rng),
        "request_log": _requests(rng),
        "page_states": [
            (0, "search", "browse"),
            (1, "start", "browse"),
            (2, "place_bid", "bid"),
            (3, "start", "sell"),
        ],
        "training_logs": _generate_training_logs(rng),
        "sweep_reports": _generate_sweep_reports(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
