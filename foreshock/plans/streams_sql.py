"""Reference SQL for the expected output of each streaming query once all input has been processed."""

from foreshock.plans.detectors_sql import LABELLED, LABEL_COUNTS
from foreshock.plans.messages_sql import (
    CLOSED_BY_COUNT,
    TIMED_MESSAGES,
    VALID_MESSAGES,
    VALID_RESPONSES,
    VALID_STATS,
    latest_samples_sql,
    complete_records_sql,
)
from foreshock.plans.requests_sql import REQUESTS
from foreshock.plans.sensors_sql import (
    CONTEXT_TREE_SURPRISE,
    STEP_PAIRS,
    TEST_STEPS,
    novelty_score_sql,
)

AGGREGATOR_STREAM = f"""
WITH kept AS (SELECT * FROM {TIMED_MESSAGES} WHERE NOT late AND epoch + 5 <= final_epoch)
{complete_records_sql("kept")}"""

CLOSE_BY_COUNT_STREAM = f"""
WITH closed AS {CLOSED_BY_COUNT},
kept AS (SELECT * FROM {VALID_MESSAGES} JOIN closed USING (series_id, epoch) WHERE arrived_at <= closed_at)
SELECT * FROM closed JOIN ({complete_records_sql("kept")}) USING (series_id, epoch)"""

TOPIC_START_POLICY_STREAM = """
WITH messages AS (
    SELECT 'responsetime' AS topic, * FROM response_msgs UNION ALL SELECT 'stats' AS topic, * FROM stats_msgs),
received AS (
    SELECT 'earliest' AS policy, * FROM messages
    UNION ALL
    SELECT 'latest', * FROM messages
    WHERE 2 * epoch_us(arrived_at) > (SELECT min(epoch_us(arrived_at)) + max(epoch_us(arrived_at)) FROM messages))
SELECT policy, topic, series_id, count(*) AS messages, first(msg_id ORDER BY arrived_at, msg_id) AS first_msg_id,
       last(msg_id ORDER BY arrived_at, msg_id) AS last_msg_id
FROM received WHERE series_id IS NOT NULL GROUP BY ALL"""

REQUEST_VIOLATIONS_STREAM = f"""
SELECT msg_id, series_id, epoch, response_ms FROM {VALID_RESPONSES} WHERE response_ms >= 70"""

SLIDING_ROLLUP_STREAM = f"""
SELECT series_id, window_start, count(*) AS requests, count(*) FILTER (response_ms >= 70) AS violations,
       violations / requests AS violation_share, avg(response_ms) AS avg_ms, max(response_ms) AS max_ms
FROM (SELECT *, floor(epoch / 10)::BIGINT * 10 - unnest(range(0, 60, 10)) AS window_start FROM {VALID_RESPONSES}
      WHERE abs(floor(epoch_us(arrived_at) / 1000000) - epoch) <= 60)
GROUP BY series_id, window_start"""

DEDUPE_SAMPLES_STREAM = f"""
SELECT series_id, epoch, msg_id, cpu::INT AS cpu, mem::INT AS mem FROM {VALID_STATS}
QUALIFY row_number() OVER (PARTITION BY series_id, epoch ORDER BY arrived_at, msg_id) = 1"""

LATEST_STATS_UPSERT = f"SELECT * FROM {latest_samples_sql(VALID_STATS)}"

SESSIONIZE_STREAM = f"""
WITH pauses AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY thread_id ORDER BY ts)) AS pause FROM {REQUESTS})
SELECT thread_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests, count(*) FILTER (error) AS errors
FROM (SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY thread_id ORDER BY ts) AS visit FROM pauses)
GROUP BY thread_id, visit"""

MERGE_TRANSITIONS_STREAM = STEP_PAIRS

NOVELTY_ALARMS_STREAM = f"""
SELECT reading_id, series_id, r, epoch, score FROM {novelty_score_sql(TEST_STEPS)} WHERE r > 1 AND score > 0.85"""

CONTEXT_ALARMS_STREAM = f"""
SELECT reading_id, series_id, r, epoch, context_order, surprise_bits
FROM ({CONTEXT_TREE_SURPRISE}) JOIN {TEST_STEPS} USING (reading_id, series_id) WHERE r > 1 AND surprise_bits > 14"""

ALARM_OUTCOMES_STREAM = f"""
WITH watched AS (
    SELECT series_id, model, epoch, alarm,
           min(epoch) FILTER (violation) OVER (detector RANGE BETWEEN CURRENT ROW AND 50 FOLLOWING) AS confirmed,
           min(epoch) OVER (detector RANGE BETWEEN 51 FOLLOWING AND UNBOUNDED FOLLOWING) AS refuted
    FROM {LABELLED} WINDOW detector AS (PARTITION BY series_id, model ORDER BY epoch))
SELECT series_id, model, epoch, if(confirmed IS NULL, 'FP', 'TP') AS label,
       coalesce(confirmed, refuted) AS settled_epoch, (50 - (confirmed - epoch))::INT AS lead_s
FROM watched WHERE alarm AND settled_epoch IS NOT NULL"""

MATCH_ALARMS_FEEDBACK_STREAM = f"""
WITH matched AS (
    SELECT series_id, model, epoch, alarm, violation, max(epoch) OVER (PARTITION BY series_id, model) AS last_epoch,
           min(epoch) FILTER (violation) OVER (detector RANGE BETWEEN CURRENT ROW AND 50 FOLLOWING) AS confirmed,
           min(epoch) FILTER (alarm) OVER (detector RANGE BETWEEN 50 PRECEDING AND CURRENT ROW) AS warned
    FROM {LABELLED} WINDOW detector AS (PARTITION BY series_id, model ORDER BY epoch))
SELECT series_id, model, 'alarm' AS kind, epoch, confirmed AS matched_epoch, (confirmed - epoch)::INT AS gap_s,
       CASE WHEN confirmed IS NOT NULL THEN 'TP' WHEN epoch + 50 > last_epoch THEN 'PENDING' ELSE 'FP' END AS outcome
FROM matched WHERE alarm
UNION ALL
SELECT series_id, model, 'violation', epoch, warned, (epoch - warned)::INT, if(warned IS NULL, 'missed', 'warned')
FROM matched WHERE violation"""

JOIN_ALARMS_FEEDBACK_STREAM = f"""
WITH records AS {LABELLED},
events AS (
    SELECT series_id, model, 'alarm' AS kind, epoch, epoch AS first_epoch FROM records WHERE alarm
    UNION ALL
    SELECT series_id, model, 'violation', epoch, epoch - 50 FROM records WHERE violation),
matched AS (
    SELECT e.series_id, e.model, e.kind, e.epoch, min(p.epoch) AS matched_epoch, count(p.epoch)::INT AS matches
    FROM events e LEFT JOIN events p ON p.series_id = e.series_id AND p.model = e.model AND p.kind != e.kind
                                    AND p.epoch BETWEEN e.first_epoch AND e.first_epoch + 50
    GROUP BY ALL)
SELECT series_id, model, kind, epoch, matched_epoch, abs(matched_epoch - epoch)::INT AS gap_s,
       CASE WHEN kind = 'violation' THEN if(matches > 0, 'warned', 'missed') WHEN matches > 0 THEN 'TP'
            WHEN epoch + 50 > (SELECT max(epoch) FROM records) THEN 'PENDING' ELSE 'FP' END AS outcome, matches
FROM matched"""

PERIODIC_STATS_STREAM = f"""
WITH labelled AS {LABELLED},
reports AS (SELECT series_id, model, r, epoch FROM labelled WHERE r % 60 = 0)
SELECT p.series_id, p.model, p.r, p.epoch, {LABEL_COUNTS}
FROM reports p JOIN labelled l ON l.series_id = p.series_id AND l.model = p.model AND l.r <= p.r - 50
GROUP BY 1, 2, 3, 4"""
