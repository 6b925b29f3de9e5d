"""SQL queries over the client request log."""

from foreshock.plans.messages_sql import VALID_STATS, latest_samples_sql

REQUESTS = "(SELECT DISTINCT *, coalesce(contains(html, 'ERROR'), false) AS error FROM request_log)"
_THREAD_WINDOW = (
    "(PARTITION BY thread_id ORDER BY ts, session_id, seq ROWS UNBOUNDED PRECEDING)"
)

_TRANSITIONS = f"""(
    SELECT a.series_id, a.state AS from_state, b.state AS to_state, (epoch_us(b.ts) - epoch_us(a.ts)) / 1000 AS gap_ms
    FROM {REQUESTS} a JOIN {REQUESTS} b
      ON a.session_id = b.session_id AND a.series_id = b.series_id AND a.seq::HUGEINT + 1 = b.seq)"""


def _extract_after_key_sql(key: str, pattern: str, data_type: str) -> str:
    value_expr = f"""regexp_split_to_array(substr(html, instr(html, '{key}') + {len(key)}), '["?&>]')[1]"""
    is_number = (
        f"contains(html, '{key}') AND regexp_full_match({value_expr}, '{pattern}')"
    )
    return f"if({is_number}, try_cast({value_expr} AS {data_type}), NULL)"


def _value(key: str, pattern: str = "[+-]?[0-9]+", data_type: str = "INT") -> str:
    return f"if(contains(html, '{key}'), {_extract_after_key_sql(key, pattern, data_type)}, -1)"


PUBLISH_RESPONSES = f"""
SELECT session_id, seq, series_id AS message_key,
       elapsed_ms || ',' || floor((epoch_us(ts) + elapsed_ms * 1000) / 1000000)::BIGINT AS payload
FROM {REQUESTS} WHERE html IS NOT NULL AND NOT error AND elapsed_ms IS NOT NULL"""

CLIENT_RUN_REPORT = f"""
SELECT series_id, state, coalesce(any_value(state_name), 'unknown') AS state_name, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share, count(*) FILTER (error) AS errors,
       count(*) FILTER (html IS NULL) AS no_reply, count(elapsed_ms) AS timed,
       min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms, avg(elapsed_ms) AS avg_ms
FROM {REQUESTS} LEFT JOIN page_states USING (state) GROUP BY series_id, state"""

WORKLOAD_MIX = f"""
WITH mix AS (
    SELECT series_id, coalesce(activity, 'unknown') AS activity, count(*) AS requests,
           sum(coalesce(elapsed_ms, 0))::BIGINT AS total_ms
    FROM {REQUESTS} LEFT JOIN page_states USING (state) GROUP BY 1, 2)
SELECT series_id, activity, requests, requests / sum(requests) OVER (PARTITION BY series_id) AS request_share,
       total_ms, total_ms / nullif(sum(total_ms) OVER (PARTITION BY series_id), 0) AS time_share
FROM mix"""

STATE_LATENCY_UNDER_LOAD = f"""
SELECT state, coalesce(cpu // 10 * 10, -1) AS cpu_band, count(*) AS requests, count(*) FILTER (error) AS errors,
       count(*) FILTER (elapsed_ms >= 70) AS slow, avg(elapsed_ms) AS avg_ms
FROM {REQUESTS} r LEFT JOIN {latest_samples_sql(VALID_STATS)} s
  ON s.series_id = r.series_id AND s.epoch = floor(epoch_us(ts) / 1000000)::BIGINT
GROUP BY 1, 2"""

SESSION_DURATIONS = f"""
SELECT session_id, count(*) AS requests, min(ts) AS started_at,
       CASE WHEN bool_or(at_end) THEN 'left' WHEN max(seq) >= 25 THEN 'capped' ELSE 'aborted' END AS ending,
       if(ending = 'aborted', NULL,
          floor((max(epoch_us(ts) + coalesce(elapsed_ms, 0) * 1000) - epoch_us(min(ts))) / 1000)::BIGINT) AS duration_ms
FROM {REQUESTS} GROUP BY session_id"""

CAPPED_SESSIONS = f"""
SELECT session_id, seq, row_number() OVER (PARTITION BY session_id ORDER BY seq)::INT AS step_no, state, elapsed_ms,
       greatest(count(*) OVER (PARTITION BY session_id) - 25, 0) AS dropped
FROM {REQUESTS} QUALIFY step_no <= 25"""

RUNNING_MEAN_RESPONSE = f"""
SELECT session_id, seq, thread_id, count(elapsed_ms) OVER thread AS timed,
       coalesce(sum(elapsed_ms) OVER thread, 0)::BIGINT AS total_ms, total_ms // nullif(timed, 0) AS mean_ms
FROM {REQUESTS} WINDOW thread AS {_THREAD_WINDOW}"""

TRANSITION_MATRIX = f"""
SELECT series_id, from_state, to_state, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY series_id, from_state) AS probability, avg(gap_ms) AS avg_gap_ms
FROM {_TRANSITIONS} GROUP BY series_id, from_state, to_state"""

STATE_MIX_BY_STEP = f"""
WITH RECURSIVE visits AS (SELECT series_id, state AS from_state, count(*) AS requests FROM {REQUESTS} GROUP BY ALL),
chances AS MATERIALIZED (
    SELECT series_id, from_state, to_state, count(*) / any_value(requests) AS chance
    FROM {_TRANSITIONS} JOIN visits USING (series_id, from_state) GROUP BY 1, 2, 3),
mix AS (
    SELECT series_id, 1 AS step, state, count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS probability
    FROM {REQUESTS} WHERE seq = 1 GROUP BY series_id, state
    UNION ALL
    SELECT m.series_id, step + 1, to_state, sum(probability * chance)
    FROM mix m JOIN chances c ON c.series_id = m.series_id AND c.from_state = m.state
    WHERE step < 25 GROUP BY 1, 2, 3)
SELECT * FROM mix"""

RECOVERY_STEPS = f"""
WITH setbacks AS (
    SELECT r.session_id, r.seq, r.state, if(r.error, 'error', 'no_match') AS cause,
           if(r.error, (SELECT min(state) FROM page_states WHERE state_name = 'start'), earlier.state)
               AS expected_state,
           later.state AS next_state
    FROM {REQUESTS} r
    LEFT JOIN {REQUESTS} earlier ON earlier.session_id = r.session_id AND earlier.seq = r.seq::HUGEINT - 1
    LEFT JOIN {REQUESTS} later ON later.session_id = r.session_id AND later.seq = r.seq::HUGEINT + 1
    WHERE r.error OR contains(r.html, 'Sorry'))
SELECT *, expected_state = next_state AS followed FROM setbacks"""

IMAGE_LINKS = f"""
SELECT session_id, seq, generate_subscripts(found, 1)::INT AS position, unnest(found) AS src
FROM (SELECT session_id, seq, regexp_extract_all(html, '<IMG SRC="([^"]*)"', 1) AS found FROM {REQUESTS})"""

EXTRACT_REPLY_VALUES = f"""
SELECT session_id, seq, {_value("userId=")} AS user_id, {_value("to=")} AS to_user,
       {_value("name=to value=")} AS form_to_user, {_value("name=maxQty value=")} AS max_qty,
       {_value("name=minBid value=", "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")} AS min_bid
FROM {REQUESTS}"""

CARRY_FORWARD_IDS = f"""
WITH shown AS (
    SELECT *, {_extract_after_key_sql("itemId=", "[0-9]+", "INT")} AS own_item, {_extract_after_key_sql("userId=", "[0-9]+", "INT")} AS own_user
    FROM {REQUESTS})
SELECT session_id, seq,
       coalesce(last_value(own_item IGNORE NULLS) OVER thread, -1) AS item_id,
       own_item IS NULL AND item_id >= 0 AS item_carried,
       coalesce(last_value(own_user IGNORE NULLS) OVER thread, -1) AS user_id,
       own_user IS NULL AND user_id >= 0 AS user_carried
FROM shown WINDOW thread AS {_THREAD_WINDOW}"""
