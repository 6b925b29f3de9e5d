"""SQL equivalents of the queries over executed and planned fault injections."""

from foreshock.plans.detectors_sql import LABELLED
from foreshock.plans.feed_sql import READ_FEED_RECORDS
from foreshock.plans.messages_sql import AGGREGATOR_BACKFILL
from foreshock.plans.sensors_sql import cpu_steps_sql, novelty_score_sql

_FAULT_JOIN_CONDITION = """f.series_id = x.series_id AND x.epoch >= start_epoch
    AND x.epoch < coalesce(end_epoch, start_epoch::HUGEINT + 100)"""


def _inject_leak_sql(kind: str, leak_expr: str) -> str:
    return f"""
    SELECT reading_id, x.series_id, epoch, injection_id, epoch - start_epoch AS secs,
           if(isfinite({kind}), if(injection_id IS NULL, {kind}, least({leak_expr}, 100)), NULL) AS {kind}_out
    FROM sensor_rows x
    LEFT JOIN (SELECT * FROM fault_injections WHERE kind = '{kind}' AND NOT executed) f ON {_FAULT_JOIN_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY start_epoch, injection_id) = 1"""


INJECT_CPU_RAMP = _inject_leak_sql("cpu", "cpu + secs + 2")

INJECT_MEMORY_LEAK = _inject_leak_sql("mem", "if(secs > 1023, 100, mem + pow(2, secs))")

ONSET_DELAY = f"""
SELECT injection_id, f.series_id, kind, count(*) AS records,
       min(epoch - start_epoch) FILTER (violations > 0 OR mean >= 70) AS delay_s,
       avg(delay_s) OVER (PARTITION BY kind) AS kind_avg_delay_s
FROM fault_injections f JOIN ({READ_FEED_RECORDS}) x ON {_FAULT_JOIN_CONDITION}
WHERE executed GROUP BY injection_id, f.series_id, kind"""

FAULT_KIND_IMPACT = f"""
WITH states AS (
    SELECT *, (SELECT if(count(DISTINCT kind) = 2, 'both', coalesce(min(kind), 'none')) FROM fault_injections f
               WHERE executed AND kind IN ('cpu', 'mem') AND {_FAULT_JOIN_CONDITION}) AS fault_state
    FROM ({AGGREGATOR_BACKFILL}) x)
SELECT series_id, fault_state, count(*) AS seconds, count(*) FILTER (violations > 0) AS violating_seconds,
       avg(cpu) AS avg_cpu, avg(mem) AS avg_mem, sum(summation) / sum("count") AS avg_ms
FROM states GROUP BY 1, 2"""

INJECTION_DETECTION = f"""
SELECT injection_id, model, min(epoch) FILTER (alarm) AS first_alarm, min(epoch) FILTER (violation) AS first_violation,
       first_violation - first_alarm AS warning_s,
       CASE WHEN warning_s >= 0 THEN 'warned' WHEN warning_s < 0 THEN 'late' WHEN bool_or(violation) THEN 'missed'
            WHEN bool_or(alarm) THEN 'alarm_only' ELSE 'quiet' END AS outcome
FROM fault_injections f JOIN {LABELLED} x ON {_FAULT_JOIN_CONDITION} WHERE executed GROUP BY injection_id, model"""

INJECTION_DRILL = f"""
WITH replayed AS (
    SELECT i.*, phase, cpu_out AS cpu FROM ({INJECT_CPU_RAMP}) i JOIN sensor_rows USING (reading_id)
    WHERE phase = 'train')
SELECT injection_id, series_id, count(*) AS readings, count(*) FILTER (r > 1 AND score > 0.85) AS alarms,
       min(secs) FILTER (r > 1 AND score > 0.85) AS detect_after_s, max(score) AS peak_score
FROM {novelty_score_sql(cpu_steps_sql("replayed"))} WHERE injection_id IS NOT NULL GROUP BY 1, 2"""
