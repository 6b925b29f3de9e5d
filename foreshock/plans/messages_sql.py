"""SQL queries over the response-time and stats topics."""

_INTEGER_PATTERN = r"'[ \t\n\v\f\r]*[+-]?[0-9]{1,10}[ \t\n\v\f\r]*'"


def _field(position: int) -> str:
    field_expr = f"string_split(payload, ',')[{position}]"
    return f"CASE WHEN regexp_full_match({field_expr}, {_INTEGER_PATTERN}) THEN regexp_extract({field_expr}, '[+-]?[0-9]+')::BIGINT END"


_CHECKED_RESPONSES = f"""(
    SELECT *, CASE WHEN series_id IS NULL THEN 'no_series'
                   WHEN payload IS NULL OR len(string_split(payload, ',')) < 2 THEN 'short'
                   WHEN response_ms IS NULL OR epoch IS NULL THEN 'not_integer'
                   ELSE 'valid' END AS status
    FROM (SELECT *, {_field(1)} AS response_ms, {_field(2)} AS epoch FROM response_msgs))"""

_CHECKED_STATS = f"""(
    SELECT *, CASE WHEN series_id IS NULL THEN 'no_series'
                   WHEN payload IS NULL OR len(string_split(payload, ',')) < 3 THEN 'short'
                   WHEN epoch IS NULL OR cpu IS NULL OR mem IS NULL THEN 'not_integer'
                   WHEN least(cpu, mem) < 0 OR greatest(cpu, mem) > 100 THEN 'out_of_range'
                   ELSE 'valid' END AS status
    FROM (SELECT *, {_field(1)} AS epoch, {_field(2)} AS cpu, {_field(3)} AS mem FROM stats_msgs))"""

VALID_RESPONSES = f"(SELECT 'responsetime' AS topic, * FROM {_CHECKED_RESPONSES} WHERE status = 'valid')"
VALID_STATS = (
    f"(SELECT 'stats' AS topic, * FROM {_CHECKED_STATS} WHERE status = 'valid')"
)
VALID_MESSAGES = f"(FROM {VALID_RESPONSES} UNION ALL BY NAME FROM {VALID_STATS})"

TIMED_MESSAGES = f"""(
    SELECT *, coalesce(newest_epoch - epoch >= 5, false) AS late
    FROM (SELECT *, max(epoch) OVER (PARTITION BY series_id ORDER BY epoch_us(arrived_at)
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_epoch,
                    max(epoch) OVER (PARTITION BY series_id) AS final_epoch
          FROM {VALID_MESSAGES}))"""

CLOSED_BY_COUNT = f"""(
    WITH opened AS (SELECT series_id, epoch, min(arrived_at) AS opened_at FROM {VALID_MESSAGES} GROUP BY ALL)
    SELECT series_id, epoch, (SELECT later.opened_at FROM opened later
                              WHERE later.series_id = own.series_id AND later.epoch > own.epoch
                              ORDER BY later.opened_at LIMIT 1 OFFSET 4) AS closed_at
    FROM opened own)"""


def _response_metrics_sql(messages: str) -> str:
    return f"""(
    SELECT series_id, epoch, sum(response_ms)::BIGINT AS summation, count(*) AS "count", max(response_ms) AS "max",
           count(*) FILTER (response_ms >= 70) AS violations, floor(sum(response_ms) / count(*))::BIGINT AS mean
    FROM {messages} WHERE topic = 'responsetime' GROUP BY ALL)"""


def latest_samples_sql(messages: str) -> str:
    return f"""(
    SELECT series_id, epoch, msg_id, cpu::INT AS cpu, mem::INT AS mem,
           count(*) OVER (PARTITION BY series_id, epoch) AS samples
    FROM {messages} WHERE topic = 'stats'
    QUALIFY row_number() OVER (PARTITION BY series_id, epoch ORDER BY arrived_at DESC, msg_id DESC) = 1)"""


def complete_records_sql(messages: str) -> str:
    return f"""
    SELECT series_id, epoch, cpu, mem, summation, "count", "max", violations, mean
    FROM {_response_metrics_sql(messages)} JOIN {latest_samples_sql(messages)} USING (series_id, epoch)"""


PARSE_RESPONSE_MESSAGES = f"""
SELECT msg_id, m.series_id, m.status, v.response_ms, v.epoch, to_timestamp(v.epoch) AS ts
FROM {_CHECKED_RESPONSES} m LEFT JOIN {VALID_RESPONSES} v USING (msg_id)"""

PARSE_STATS_MESSAGES = f"""
SELECT msg_id, m.series_id, m.status, v.epoch, to_timestamp(v.epoch) AS ts, v.cpu::INT AS cpu, v.mem::INT AS mem
FROM {_CHECKED_STATS} m LEFT JOIN {VALID_STATS} v USING (msg_id)"""

AGGREGATOR_BACKFILL = complete_records_sql(VALID_MESSAGES)

RESPONSE_PER_SECOND = f"SELECT * FROM {_response_metrics_sql(VALID_RESPONSES)}"

INCOMPLETE_SECONDS = f"""
SELECT series_id, epoch, if(min(topic) = 'stats', 'responsetime', 'stats') AS missing_topic,
       count(*) AS messages, count(*) FILTER (response_ms >= 70) AS violations
FROM {VALID_MESSAGES} GROUP BY series_id, epoch HAVING count(DISTINCT topic) = 1"""

LATE_MESSAGES = f"""
SELECT topic, msg_id, series_id, epoch, newest_epoch, newest_epoch - epoch AS behind_s
FROM {TIMED_MESSAGES} WHERE late"""

SECOND_CLOSE_ORDER = f"""
WITH opened AS (SELECT series_id, epoch, min(arrived_at) AS opened_at FROM {VALID_MESSAGES} GROUP BY ALL),
closed AS (
    SELECT *, min(opened_at) OVER (PARTITION BY series_id ORDER BY epoch
                                   RANGE BETWEEN 5 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM opened)
SELECT *, if(closed_at IS NULL, NULL, row_number() OVER (PARTITION BY series_id ORDER BY epoch)) AS close_no,
       floor((epoch_us(closed_at) - epoch * 1000000) / 1000)::BIGINT AS staleness_ms
FROM closed WHERE closed_at IS NULL OR closed_at >= opened_at"""

CLOSE_DELAY_SWEEP = f"""
SELECT series_id, topic, delay::INT AS delay, count(*) AS messages,
       count(*) FILTER (behind >= delay - 1) AS late, count(*) FILTER (behind >= delay - 1) / count(*) AS late_share
FROM (SELECT series_id, topic, newest_epoch - epoch AS behind, unnest(range(2, 61)) AS delay FROM {TIMED_MESSAGES})
GROUP BY series_id, topic, delay"""

LATE_CORRECTION_MERGE = f"""
WITH history AS (
    SELECT series_id, epoch, count(*) FILTER (late) AS late_count, count(DISTINCT topic) FILTER (NOT late) AS sides
    FROM {TIMED_MESSAGES} GROUP BY ALL)
SELECT r.*, late_count,
       CASE WHEN late_count = 0 THEN 'unchanged' WHEN sides < 2 THEN 'inserted' ELSE 'updated' END AS action
FROM ({AGGREGATOR_BACKFILL}) r JOIN history USING (series_id, epoch)"""

TUMBLING_ROLLUPS = f"""
SELECT series_id, width_s, floor(epoch / width_s)::BIGINT * width_s AS window_start, count(*) AS seconds,
       count(*) FILTER (r.violations > 0) AS violating_seconds, sum("count")::BIGINT AS requests,
       sum(r.violations)::BIGINT AS violations, max("max") AS max_ms, sum(summation) / sum("count") AS avg_ms,
       avg(cpu) AS avg_cpu, max(cpu) AS max_cpu, avg(mem) AS avg_mem
FROM (SELECT *, unnest([10, 60, 3600]) AS width_s FROM ({AGGREGATOR_BACKFILL})) r GROUP BY 1, 2, 3"""

VIOLATION_EPISODES = f"""
WITH seconds AS ({RESPONSE_PER_SECOND}),
slow AS (
    SELECT *, coalesce(epoch - lag(epoch) OVER (PARTITION BY series_id ORDER BY epoch) > 5, true) AS opens
    FROM seconds WHERE violations > 0),
episodes AS (
    SELECT series_id, min(epoch) AS start_epoch, max(epoch) AS end_epoch, count(*) AS violating_seconds,
           sum(violations)::BIGINT AS violations, max("max") AS peak_ms
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY series_id ORDER BY epoch) AS episode FROM slow)
    GROUP BY series_id, episode)
SELECT e.*, sum(s."count")::BIGINT AS requests
FROM episodes e JOIN seconds s ON s.series_id = e.series_id AND s.epoch BETWEEN start_epoch AND end_epoch
GROUP BY ALL"""

SAMPLER_GAPS = f"""
WITH gaps AS (
    SELECT series_id, epoch + 1 AS gap_start, lead(epoch) OVER (PARTITION BY series_id ORDER BY epoch) - 1 AS gap_end
    FROM (SELECT DISTINCT series_id, epoch FROM {VALID_STATS}) QUALIFY gap_end >= gap_start)
SELECT g.*, gap_end - gap_start + 1 AS missing_seconds, count(msg_id) AS requests,
       count(*) FILTER (response_ms >= 70) AS violations
FROM gaps g LEFT JOIN {VALID_RESPONSES} r ON r.series_id = g.series_id AND r.epoch BETWEEN gap_start AND gap_end
GROUP BY ALL"""

LATENCY_BY_LOAD = f"""
SELECT cpu // 10 * 10 AS cpu_band, mem // 10 * 10 AS mem_band, count(*) AS seconds,
       count(*) FILTER (violations > 0) AS violating_seconds, sum("count")::BIGINT AS requests,
       sum(summation) / sum("count") AS avg_ms, sum(violations) / sum("count") AS violation_share
FROM ({AGGREGATOR_BACKFILL}) GROUP BY 1, 2"""

LOAD_LEAD_CORRELATION = f"""
WITH records AS ({AGGREGATOR_BACKFILL}),
correlations AS (
    SELECT a.series_id, lead_s::INT AS lead_s, count(*) AS pairs,
           if(min(a.cpu) < max(a.cpu) AND min(b.mean) < max(b.mean), corr(a.cpu, b.mean), NULL) AS by_cpu,
           if(min(a.mem) < max(a.mem) AND min(b.mean) < max(b.mean), corr(a.mem, b.mean), NULL) AS by_mem
    FROM (SELECT *, unnest(range(51)) AS lead_s FROM records) a
    JOIN records b ON b.series_id = a.series_id AND b.epoch = a.epoch + lead_s GROUP BY 1, 2)
SELECT series_id, lead_s, pairs,
       if(abs(by_cpu) < 1e-9, 0, by_cpu) AS cpu_corr, if(abs(by_mem) < 1e-9, 0, by_mem) AS mem_corr
FROM correlations"""

CLOSING_RULE_LOSSES = f"""
WITH judged AS (
    SELECT series_id, 'time' AS close_by, epoch, topic, late, epoch + 5 <= final_epoch AS closed FROM {TIMED_MESSAGES}
    UNION ALL
    SELECT series_id, 'count', epoch, topic, coalesce(arrived_at > closed_at, false), closed_at IS NOT NULL
    FROM {VALID_MESSAGES} JOIN {CLOSED_BY_COUNT} USING (series_id, epoch))
SELECT series_id, close_by, count(*) FILTER (closed AND topics = 2) AS records,
       count(*) FILTER (NOT closed) AS open_seconds, sum(lost)::BIGINT AS dropped
FROM (SELECT series_id, close_by, epoch, closed, count(DISTINCT topic) FILTER (NOT late) AS topics,
             count(*) FILTER (late) AS lost
      FROM judged GROUP BY ALL)
GROUP BY ALL"""


def _with_lanes_sql(table: str) -> str:
    return f"""(
    SELECT *, if(ordered_by = 'series', series_id, '') AS lane
    FROM (SELECT *, unnest(['series', 'topic']) AS ordered_by FROM {table}))"""


def _next_arrival_join_sql(table: str, alias: str) -> str:
    join_condition = f"{alias}.ordered_by = p.ordered_by AND {alias}.lane = p.lane"
    return f"ASOF LEFT JOIN {_with_lanes_sql(table)} {alias} ON {join_condition} AND p.closed_at < {alias}.arrived_at"


RECORD_RELEASE_TIMES = f"""
WITH closed AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY series_id ORDER BY epoch
                                    RANGE BETWEEN 5 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM {VALID_MESSAGES}),
published AS (
    SELECT series_id, epoch, closed_at FROM closed WHERE arrived_at <= closed_at
    GROUP BY ALL HAVING count(DISTINCT topic) = 2)
SELECT p.ordered_by, p.series_id, epoch, closed_at,
       CASE WHEN r.arrived_at > s.arrived_at THEN r.arrived_at
            WHEN r.arrived_at <= s.arrived_at THEN s.arrived_at END AS released_at
FROM {_with_lanes_sql("published")} p {_next_arrival_join_sql("response_msgs", "r")} {_next_arrival_join_sql("stats_msgs", "s")}"""

LANE_HOLD_PERCENTILES = f"""
SELECT ordered_by, series_id, records, records - len(times) AS still_held, list_avg(times) AS mean_ms,
       times[(50 * len(times) + 99) // 100] AS p50_ms, times[(95 * len(times) + 99) // 100] AS p95_ms,
       times[(99 * len(times) + 99) // 100] AS p99_ms, times[-1] AS max_ms
FROM (SELECT ordered_by, series_id, count(*) AS records,
             coalesce(list(ms ORDER BY ms) FILTER (ms IS NOT NULL), []) AS times
      FROM (SELECT *, (epoch_us(released_at) - epoch_us(closed_at)) / 1000 AS ms FROM ({RECORD_RELEASE_TIMES}))
      GROUP BY ALL)"""
