"""Test queries on small synthetic tables against hand-computed results."""

from __future__ import annotations

import json
import math

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import epoch_to_datetime, write_tables
from tests.results import QueryResultCache

# (arrival time, payload). Second 106 closes the windows for 100 and 101, so the fifth response is six seconds late.
RESPONSES = [
    (100, "10,100"),
    (100, "15,100"),
    (102, "70,102"),
    (106, "90,106"),
    (107, "5,100"),
    (112, "80,112"),
]
STATS = [
    (100, "100,0,30"),
    (101, "100,40,50"),
    (106, "106,20,10"),
    (108, "107,5,5"),
    (109, "109,None,5"),
]

# (session, sequence number, epoch, page, latency in ms, reply, whether the user left). The third row is a duplicate.
REQUESTS = [
    (
        "a",
        1,
        0,
        0,
        10,
        '<a href="?itemId=7&userId=x"><IMG SRC="p.gif"><img src="q"><IMG SRC="">',
        False,
    ),
    ("a", 2, 1, 1, None, "Sorry", False),
    ("a", 2, 1, 1, None, "Sorry", False),
    ("a", 3, 4, 0, 5, None, True),
    ("b", 1, 9, 0, 75, "ERROR itemId=9>userId=3 itemId=4", False),
    ("b", 2, 11, 9, 10, "name=minBid value=2.50>itemId=2147483648", False),
]

# The training values encode to buckets 48, 53, 48, 53 and the test values to 48, 57, null, 479.
LOADS = [
    *[("train", load) for load in (10.0, 11.0, 10.0, 11.0)],
    *[("test", load) for load in (10.0, 12.0, math.nan, 140.0)],
]

# The first four of 54 records are evaluated. Only the fourth has the violation (record 54) in its lookahead window.
SCORES = {2: 0.3, 3: 0.9, 4: 0.95}
FORECASTS = {1: [3.0, 1.0], 53: [50.0, 50.0]}

FEED = [
    {"timestamp": epoch, "cpu": 1, "mem": 1, "violations": 0, "mean": mean}
    for epoch, mean in [(5, 9), (8, 70), (20, 99)]
]

# The second block is deliberately malformed. The third is inconsistent both internally and with the first.
REPORT = (
    "0.5\nTP: 1 FP: 1 TN: 2 FN: 0\nAvg leadtime 3.5\nModel accuracy0.75\n\ncut\n\n"
    "1\nTP: 0 FP: 0 TN: 4 FN: 1\nModel accuracy0.9"
)

TABLES = {
    "training_logs": [
        (line_id, "web", 3, line)
        for line_id, line in enumerate(["37.0|0.9|3", "37.0|None|3", "38|0.5|7"])
    ],
    "sweep_reports": [(1, "web", 1, REPORT), (2, "web", 2, REPORT + "\n")],
    "response_msgs": [
        (msg_id, "web", epoch_to_datetime(arrival), payload)
        for msg_id, (arrival, payload) in enumerate(RESPONSES)
    ],
    "stats_msgs": [
        (msg_id, "web", epoch_to_datetime(arrival), payload)
        for msg_id, (arrival, payload) in enumerate(STATS)
    ],
    "request_log": [
        (session, seq, "web", 1, epoch_to_datetime(epoch), page, None, *rest)
        for session, seq, epoch, page, *rest in REQUESTS
    ],
    "page_states": [(0, "start", "browse"), (1, "search", "buy")],
    "sensor_rows": [
        (row_id, "web", phase, 1, False, row_id, cpu, 50.0)
        for row_id, (phase, cpu) in enumerate(LOADS)
    ],
    "detector_log": [
        ("web", 1, r, float(r), FORECASTS.get(r), [SCORES.get(r, 0.0)], r // 54, 9)
        for r in range(1, 55)
    ],
    "fault_injections": [
        (1, "web", "cpu", 1, 3, False),
        (2, "web", "cpu", 5, 20, True),
        (3, "web", "cpu", 19, None, True),
        (4, "web", "mem", 1, None, False),
    ],
    "feed_lines": [
        (line_id, "web", "test", json.dumps(record))
        for line_id, record in enumerate(FEED)
    ],
}

BUCKETS = [48, 53, 48, 53, 48, 57, None, 479]

# Threshold range -> (TP, FP, TN, FN, lead time, accuracy, precision, recall, F1).
SWEEP = {
    range(30): (1, 2, 1, 0, 0.0, 0.5, 1 / 3, 1.0, 0.5),
    range(30, 90): (1, 1, 2, 0, 0.0, 0.75, 0.5, 1.0, 2 / 3),
    range(90, 95): (1, 0, 3, 0, 0.0, 1.0, 1.0, 1.0, 1.0),
    range(95, 101): (0, 0, 3, 1, None, 0.75, None, 0.0, 0.0),
}

EXPECTED = {
    "parse_response_messages": [
        (msg_id, "web", "valid", ms, epoch, epoch_to_datetime(epoch))
        for msg_id, (ms, epoch) in enumerate(
            [(10, 100), (15, 100), (70, 102), (90, 106), (5, 100), (80, 112)]
        )
    ],
    "parse_stats_messages": [
        (0, "web", "valid", 100, epoch_to_datetime(100), 0, 30),
        (1, "web", "valid", 100, epoch_to_datetime(100), 40, 50),
        (2, "web", "valid", 106, epoch_to_datetime(106), 20, 10),
        (3, "web", "valid", 107, epoch_to_datetime(107), 5, 5),
        (4, "web", "not_integer", None, None, None, None),
    ],
    "aggregator_backfill": [
        ("web", 100, 40, 50, 30, 3, 15, 0, 10),
        ("web", 106, 20, 10, 90, 1, 90, 1, 90),
    ],
    "dedupe_samples_stream": [
        ("web", 100, 0, 0, 30),
        ("web", 106, 2, 20, 10),
        ("web", 107, 3, 5, 5),
    ],
    "latest_stats_upsert": [
        ("web", 100, 1, 40, 50, 2),
        ("web", 106, 2, 20, 10, 1),
        ("web", 107, 3, 5, 5, 1),
    ],
    "request_violations_stream": [
        (2, "web", 102, 70),
        (3, "web", 106, 90),
        (5, "web", 112, 80),
    ],
    "topic_start_policy_stream": [
        ("earliest", "responsetime", "web", 6, 0, 5),
        ("earliest", "stats", "web", 5, 0, 4),
        ("latest", "responsetime", "web", 2, 4, 5),
        ("latest", "stats", "web", 2, 3, 4),
    ],
    "sliding_rollup_stream": [
        ("web", 50, 5, 2, 0.4, 38.0, 90),
        *[("web", start, 6, 3, 0.5, 45.0, 90) for start in range(60, 110, 10)],
        ("web", 110, 1, 1, 1.0, 80.0, 80),
    ],
    "latency_by_load": [(40, 50, 1, 0, 3, 10.0, 0.0), (20, 10, 1, 1, 1, 90.0, 1.0)],
    "load_lead_correlation": [("web", 0, 2, -1.0, -1.0), ("web", 6, 1, None, None)],
    "fault_kind_impact": [("web", "cpu", 2, 1, 30.0, 30.0, 30.0)],
    "read_feed_records": [
        (0, "web", "test", 1, 5, 1.0, 1.0, 0, 9),
        (1, "web", "test", 2, 8, 1.0, 1.0, 0, 70),
        (2, "web", "test", 3, 20, 1.0, 1.0, 0, 99),
    ],
    "feed_missing_values": [
        *[
            ("web", field, 3, 0, 0, 3, 0)
            for field in ("timestamp", "cpu", "mem", "violations", "mean")
        ],
        *[("web", field, 3, 0, 3, 0, 0) for field in ("summation", "count", "max")],
    ],
    "slo_attainment_hourly": [("web", 0, 3, 2, 2, 1 / 3)],
    "read_training_logs": [
        (0, "web", 3, 1, 37.0, None, None, 0.9, 3),
        (2, "web", 3, 2, 38.0, None, None, 0.5, 7),
    ],
    "training_progress": [(3, 0, 2, 0.7, 1, 5.0, 7, 7)],
    "read_sweep_reports": [
        *[(report_id, 1, 0.5, 1, 1, 2, 0, 3.5, 0.75) for report_id in (1, 2)],
        *[(report_id, 3, 1.0, 0, 0, 4, 1, None, 0.9) for report_id in (1, 2)],
    ],
    "audit_sweep_reports": [(1, "web", 1, 2, 1, 1, None), (2, "web", 2, 2, 1, 1, 1)],
    "profile_fields": [
        ("web", "train", "cpu", 4, 0, 0, 10.0, 11.0, 10.5),
        ("web", "test", "cpu", 4, 1, 1, 10.0, 140.0, 54.0),
        *[
            ("web", phase, "mem", 4, 0, 0, 50.0, 50.0, 50.0)
            for phase in ("train", "test")
        ],
    ],
    "sequence_check": [
        (row_id, "web", 1, row_id == 0, False, row_id == 0, False)
        for row_id in range(8)
    ],
    "encode_cpu": [
        *[
            (row_id, bucket, bucket + 20, bucket * 100 / 479, row_id == 7)
            for row_id, bucket in enumerate(BUCKETS)
            if bucket
        ],
        (6, None, None, None, None),
    ],
    "encode_cpu_mem": [
        *[
            (row_id, cpu, 240, [*range(cpu, cpu + 21), *range(740, 761)])
            for row_id, cpu in enumerate(BUCKETS)
            if cpu
        ],
        (6, None, 240, [*range(740, 761)]),
    ],
    "forecast_steps": [
        *[
            (4, step, support, bucket, bucket * 100 / 479, 1.0)
            for step, support, bucket in [(1, 2, 53), (2, 1, 48), (3, 1, 53)]
        ],
        *[
            (row_id, step, 0, None, None, None)
            for row_id in (4, 5, 7)
            for step in range(4 if row_id == 4 else 1, 8)
        ],
    ],
    "merge_transitions_stream": [
        ("web", *transition)
        for transition in [
            (1, 48, 53, 2),
            (1, 53, 48, 1),
            (2, 48, 48, 1),
            (2, 53, 53, 1),
            (3, 48, 53, 1),
        ]
    ],
    "score_two_level": [(4, 0, 1.0), (5, 1, 4 / 21), (7, 0, 1.0)],
    "score_cpu_mem": [(4, 48, 240, 1.0), (5, 57, 240, 4 / 42), (7, 479, 240, 1.0)],
    "lookahead_scores": [
        (4, 1, [1.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0], 1.0, 5, False),
        (5, 2, [4 / 21] + [1.0] * 7, 1.0, 7, True),
        (7, 3, [1.0] * 8, 1.0, 8, True),
    ],
    "novelty_alarms_stream": [(7, "web", 3, 7, 1.0)],
    "inject_memory_leak": [
        (0, "web", 0, None, None, 50.0),
        *[
            (row_id, "web", row_id, 4, row_id - 1, mem)
            for row_id, mem in enumerate([51.0, 52.0, 54.0, 58.0, 66.0, 82.0, 100.0], 1)
        ],
    ],
    "injection_drill": [(1, "web", 2, 1, 1, 1.0)],
    "publish_responses": [("a", 1, "web", "10,0"), ("b", 2, "web", "10,11")],
    "client_run_report": [
        ("web", 0, "start", 3, 0.6, 1, 1, 3, 5, 75, 30.0),
        ("web", 1, "search", 1, 0.2, 0, 0, 0, None, None, None),
        ("web", 9, "unknown", 1, 0.2, 0, 0, 1, 10, 10, 10.0),
    ],
    "state_latency_under_load": [
        (0, -1, 3, 1, 1, 30.0),
        (1, -1, 1, 0, 0, None),
        (9, -1, 1, 0, 0, 10.0),
    ],
    "capped_sessions": [
        *[
            ("a", seq, seq, page, ms, 0)
            for seq, page, ms in [(1, 0, 10), (2, 1, None), (3, 0, 5)]
        ],
        *[("b", seq, seq, page, ms, 0) for seq, page, ms in [(1, 0, 75), (2, 9, 10)]],
    ],
    "state_mix_by_step": [
        ("web", step, page, 3.0 ** -(step // 2))
        for step in range(1, 26)
        for page in ([0] if step % 2 else [1, 9])
    ],
    "expected_requests_left": [
        ("web", 0, 3, 1, 2.5),
        ("web", 1, 1, 0, 3.5),
        ("web", 9, 1, 1, 1.0),
    ],
    "gap_sessions_stream": [(1, epoch_to_datetime(0), epoch_to_datetime(11), 5, 1)],
    "response_per_second": [
        ("web", 100, 30, 3, 15, 0, 10),
        *[
            ("web", epoch, ms, 1, ms, 1, ms)
            for epoch, ms in [(102, 70), (106, 90), (112, 80)]
        ],
    ],
    "aggregator_stream": [
        ("web", 100, 40, 50, 25, 2, 15, 0, 12),
        ("web", 106, 20, 10, 90, 1, 90, 1, 90),
    ],
    "late_correction_merge": [
        ("web", 100, 40, 50, 30, 3, 15, 0, 10, 1, "updated"),
        ("web", 106, 20, 10, 90, 1, 90, 1, 90, 0, "unchanged"),
    ],
    "incomplete_seconds": [
        ("web", 102, "stats", 1, 1),
        ("web", 107, "responsetime", 1, 0),
        ("web", 112, "stats", 1, 1),
    ],
    "late_messages": [("responsetime", 4, "web", 100, 106, 6)],
    "second_close_order": [
        ("web", 100, epoch_to_datetime(100), epoch_to_datetime(106), 1, 6000),
        ("web", 102, epoch_to_datetime(102), epoch_to_datetime(108), 2, 6000),
        ("web", 106, epoch_to_datetime(106), epoch_to_datetime(112), 3, 6000),
        ("web", 107, epoch_to_datetime(108), epoch_to_datetime(112), 4, 5000),
        ("web", 112, epoch_to_datetime(112), None, None, None),
    ],
    "close_delay_sweep": [
        *[("web", "responsetime", delay, 6, 1, 1 / 6) for delay in range(2, 8)],
        *[("web", "responsetime", delay, 6, 0, 0.0) for delay in range(8, 61)],
        *[("web", "stats", delay, 4, 0, 0.0) for delay in range(2, 61)],
    ],
    "sampler_gaps": [("web", 101, 105, 5, 1, 1)],
    "violation_episodes": [
        ("web", 102, 106, 2, 2, 90, 2),
        ("web", 112, 112, 1, 1, 80, 1),
    ],
    "tumbling_rollups": [
        ("web", *window, 2, 1, 4, 1, 90, 30.0, 30.0, 40, 30.0)
        for window in [(10, 100), (60, 60), (3600, 0)]
    ],
    "latency_percentiles": [
        ("web", *window, 6, 90, 15, 90, 90) for window in [(60, 60), (3600, 0)]
    ],
    "state_latency_percentiles": [(0, 3, 10, 75, 75), (9, 1, 10, 10, 10)],
    "session_durations": [
        ("a", 3, epoch_to_datetime(0), "left", 4005),
        ("b", 2, epoch_to_datetime(9), "aborted", None),
    ],
    "running_mean_response": [
        ("a", 1, 1, 1, 10, 10),
        ("a", 2, 1, 1, 10, 10),
        ("a", 3, 1, 2, 15, 7),
        ("b", 1, 1, 3, 90, 30),
        ("b", 2, 1, 4, 100, 25),
    ],
    "transition_matrix": [
        ("web", 0, 1, 1, 0.5, 1000.0),
        ("web", 0, 9, 1, 0.5, 2000.0),
        ("web", 1, 0, 1, 1.0, 3000.0),
    ],
    "workload_mix": [
        ("web", "browse", 3, 0.6, 90, 0.9),
        ("web", "buy", 1, 0.2, 0, 0.0),
        ("web", "unknown", 1, 0.2, 10, 0.1),
    ],
    "recovery_steps": [
        ("a", 2, 1, "no_match", 0, 0, True),
        ("b", 1, 0, "error", 0, 9, False),
    ],
    "image_links": [("a", 1, 1, "p.gif"), ("a", 1, 2, "")],
    "extract_reply_values": [
        *[(*request, None, -1, -1, -1, -1.0) for request in [("a", 1), ("b", 1)]],
        *[("a", seq, -1, -1, -1, -1, -1.0) for seq in (2, 3)],
        ("b", 2, -1, -1, -1, -1, 2.5),
    ],
    "carry_forward_ids": [
        ("a", 1, 7, False, -1, False),
        ("a", 2, 7, True, -1, False),
        ("a", 3, 7, True, -1, False),
        ("b", 1, 9, False, -1, False),
        ("b", 2, 9, True, -1, False),
    ],
    "encoding_overlap": [
        *[(row_id, row_id - 1, 16, 21, 37 / 42) for row_id in (1, 2, 3)],
        (5, 4, 12, 21, 33 / 42),
        (7, 5, 0, 21, 0.5),
    ],
    "prequential_probability": [
        (1, "web", 48, 53, 0, 0, None),
        (2, "web", 53, 48, 0, 0, None),
        (3, "web", 48, 53, 1, 1, 1.0),
    ],
    "fit_transitions": [("web", 48, 53, 2, 1.0), ("web", 53, 48, 1, 1.0)],
    "score_novelty": [
        (4, "web", 48, None, 1.0),
        (5, "web", 57, 4, 4 / 21),
        (7, "web", 479, None, 1.0),
    ],
    "inject_cpu_ramp": [
        *[
            (row_id, "web", row_id, None, None, cpu)
            for row_id, cpu in [
                (0, 10.0),
                (3, 11.0),
                (4, 10.0),
                (5, 12.0),
                (6, None),
                (7, 140.0),
            ]
        ],
        (1, "web", 1, 1, 0, 13.0),
        (2, "web", 2, 1, 1, 13.0),
    ],
    "onset_delay": [(2, "web", "cpu", 2, 3, 2.0), (3, "web", "cpu", 1, 1, 2.0)],
    "tune_threshold": [
        ("web", 1, objective, 94, 1.0, 1.0, 0.0, 0.75, True)
        for objective in ("accuracy", "f1")
    ],
    "threshold_sweep_report": [
        ("web", 1, threshold, *metrics[:6])
        for thresholds, metrics in SWEEP.items()
        for threshold in thresholds
    ],
    "compare_models": [
        (1, threshold, 1, *metrics, 1)
        for thresholds, metrics in SWEEP.items()
        for threshold in thresholds
    ],
    "raise_alarms": [("web", 1, 3, 3, 1, 0.9, 0), ("web", 1, 4, 4, 1, 0.95, 0)],
    "label_outcomes": [
        *[
            ("web", 1, r, r, r == 3, False, label, None, None)
            for r, label in enumerate(["TN", "TN", "FP"], start=1)
        ],
        ("web", 1, 4, 4, True, False, "TP", 50, 0),
        *[("web", 1, r, r, False, r == 54, "FN", None, None) for r in range(5, 55)],
    ],
    "label_outcomes_by_time": [
        *[
            ("web", 1, epoch, None, label)
            for epoch, label in enumerate(["TN", "TN", "FP"], start=1)
        ],
        *[
            ("web", 1, epoch, 54 - epoch, "TP" if epoch == 4 else "FN")
            for epoch in range(4, 55)
        ],
    ],
    "lead_time_distribution": [(1, 50, 0, 1, 1.0)],
    "confusion_stats": [("web", 1, 4, 1, 1, 2, 0, 0.0, 0.75, 0.5, 1.0, 2 / 3)],
    "score_ranking_quality": [(1, 1, 2, 1.0, 1.0)],
    "alarm_outcomes_stream": [
        ("web", 1, 3, "FP", 54, None),
        ("web", 1, 4, "TP", 54, 0),
    ],
    "match_alarms_feedback_stream": [
        ("web", 1, "alarm", 3, None, None, "FP"),
        ("web", 1, "alarm", 4, 54, 50, "TP"),
        ("web", 1, "violation", 54, 4, 50, "warned"),
    ],
    "closing_rule_losses": [("web", "time", 2, 1, 1), ("web", "count", 0, 5, 0)],
    "context_tree_forecast": [(row_id, "web", 0, 4, 48, 0.5) for row_id in (4, 5, 7)],
    "injection_detection": [
        (2, 1, None, None, None, "quiet"),
        (3, 1, None, 54, None, "missed"),
    ],
    "running_horizon_error": [
        ("web", 1, 1, 1, [0] * 7, [None] * 7),
        ("web", 1, 2, 2, [1] + [0] * 6, [1.0] + [None] * 6),
        *[
            ("web", 1, r, r, [1, 1] + [0] * 5, [1.0, 2.0] + [None] * 5)
            for r in range(3, 54)
        ],
        ("web", 1, 54, 54, [2, 1] + [0] * 5, [2.5, 2.0] + [None] * 5),
    ],
    "align_forecasts": [
        ("web", 1, 2, 1, 2, 1, 3.0, 2.0, 1.0),
        ("web", 1, 3, 2, 3, 1, 1.0, 3.0, 2.0),
        ("web", 1, 54, 1, 54, 53, 50.0, 54.0, 4.0),
    ],
    "horizon_error": [("web", 1, 1, 2, 2.5, 4.0, 1.0), ("web", 1, 2, 1, 2.0, 2.0, 2.0)],
}


@pytest.fixture(scope="module")
def examples(default_spark, pool, tmp_path_factory, request) -> QueryResultCache:
    results = QueryResultCache(
        default_spark, write_tables(tmp_path_factory.mktemp("examples"), **TABLES), pool
    )
    results.start(
        *[
            item.callspec.params["name"]
            for item in request.session.items
            if item.module is request.module
        ]
    )
    return results


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(examples, name):
    assert_same_rows(examples.rows(name), EXPECTED[name])
