"""SQL queries over sensor readings: data quality checks, encodings and count-based models."""


def bucket_sql(column: str) -> str:
    return f"if(isfinite({column}), floor(least(greatest({column}, 0), 100) * 479 / 100 + 0.5)::INT, NULL)"


_RECORDING_WINDOW = "(PARTITION BY series_id, phase ORDER BY reading_id)"


def cpu_steps_sql(readings: str) -> str:
    return f"""(
    SELECT *, row_number() OVER recording AS r, lag(bucket) OVER recording AS from_bucket,
           lag(bucket, 2) OVER recording AS older_bucket
    FROM (SELECT *, {bucket_sql("cpu")} AS bucket FROM {readings} WHERE isfinite(cpu))
    WINDOW recording AS {_RECORDING_WINDOW})"""


_TRAIN_STEPS = f"(SELECT * FROM {cpu_steps_sql('sensor_rows')} WHERE phase = 'train')"
TEST_STEPS = f"(SELECT * FROM {cpu_steps_sql('sensor_rows')} WHERE phase = 'test')"

_CPU_MEM_STEPS = f"""(
    SELECT *, lag(reading_id) OVER recording AS previous_id, lag(cpu_bucket) OVER recording AS from_cpu,
           lag(mem_bucket) OVER recording AS from_mem
    FROM (SELECT *, {bucket_sql("cpu")} AS cpu_bucket, {bucket_sql("mem")} AS mem_bucket
          FROM sensor_rows WHERE isfinite(cpu) AND isfinite(mem))
    WINDOW recording AS {_RECORDING_WINDOW})"""


def _successors_sql(context_columns: str) -> str:
    return f"""(
    SELECT series_id, {context_columns}, bucket AS successor,
           count(*) * 1000 >= 15 * sum(count(*)) OVER (PARTITION BY series_id, {context_columns}) AS expected
    FROM {_TRAIN_STEPS} GROUP BY series_id, {context_columns}, bucket)"""


def novelty_score_sql(steps: str) -> str:
    return f"""(
    SELECT *, least(coalesce(distance, 21), 21) / 21 AS score
    FROM (SELECT *, (SELECT min(abs(successor - s.bucket)) FROM {_successors_sql("from_bucket")} e
                     WHERE expected AND e.series_id = s.series_id AND e.from_bucket = s.from_bucket) AS distance
          FROM {steps} s))"""


STEP_PAIRS = f"""
SELECT a.series_id, step::INT AS step, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS pairs
FROM (SELECT *, unnest(range(1, 8)) AS step FROM {_TRAIN_STEPS}) a
JOIN {_TRAIN_STEPS} b ON b.series_id = a.series_id AND b.r = a.r + step GROUP BY 1, 2, 3, 4"""

PROFILE_FIELDS = """
WITH fields AS (SELECT series_id, phase, unnest(['cpu', 'mem']) AS field, unnest([cpu, mem]) AS raw FROM sensor_rows)
SELECT series_id, phase, field, count(*) AS readings, count(*) - count(value) AS missing,
       count(*) FILTER (value < 0 OR value > 100) AS out_of_range,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM (SELECT *, if(isfinite(raw), raw, NULL) AS value FROM fields) GROUP BY 1, 2, 3"""

SEQUENCE_CHECK = """
WITH marked AS (
    SELECT *, coalesce(reset_flag, false) AS reset, lag(epoch) OVER series AS last_epoch,
           row_number() OVER series = 1 OR sequence_id IS DISTINCT FROM lag(sequence_id) OVER series AS changed,
           row_number() OVER (PARTITION BY series_id, sequence_id ORDER BY reading_id) > 1 AS had_before
    FROM sensor_rows WINDOW series AS (PARTITION BY series_id ORDER BY reading_id))
SELECT reading_id, series_id,
       count(*) FILTER (changed OR reset) OVER (PARTITION BY series_id ORDER BY reading_id) AS sequence_no,
       changed OR reset AS new_sequence, changed AND had_before AS broken_sequence,
       changed AND NOT reset AS reset_missing, NOT (changed OR reset) AND epoch < last_epoch AS time_went_back
FROM marked"""

ENCODE_CPU = f"""
SELECT reading_id, {bucket_sql("cpu")} AS bucket, bucket + 20 AS last_bit, bucket * 100 / 479 AS decoded,
       if(isfinite(cpu), cpu < 0 OR cpu > 100, NULL) AS clipped
FROM sensor_rows"""

ENCODE_CPU_MEM = f"""
SELECT reading_id, {bucket_sql("cpu")} AS cpu_bucket, {bucket_sql("mem")} AS mem_bucket,
       (coalesce(range(cpu_bucket, cpu_bucket + 21), []) || coalesce(range(mem_bucket + 500, mem_bucket + 521), []))
           ::INT[] AS active_bits
FROM sensor_rows"""

ENCODING_OVERLAP = f"""
SELECT reading_id, previous_id, greatest(21 - abs(cpu_bucket - from_cpu), 0) AS cpu_bits,
       greatest(21 - abs(mem_bucket - from_mem), 0) AS mem_bits, (cpu_bits + mem_bits) / 42 AS overlap
FROM {_CPU_MEM_STEPS} WHERE previous_id IS NOT NULL"""

FIT_TRANSITIONS = f"""
SELECT series_id, from_bucket, bucket AS to_bucket, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY series_id, from_bucket) AS probability
FROM {_TRAIN_STEPS} WHERE r > 1 GROUP BY series_id, from_bucket, bucket"""

PREQUENTIAL_PROBABILITY = f"""
SELECT reading_id, series_id, from_bucket, bucket AS to_bucket,
       row_number() OVER (PARTITION BY series_id, from_bucket ORDER BY r) - 1 AS context_seen,
       row_number() OVER (PARTITION BY series_id, from_bucket, bucket ORDER BY r) - 1 AS transition_seen,
       transition_seen / nullif(context_seen, 0) AS probability
FROM {_TRAIN_STEPS} WHERE r > 1"""

FORECAST_STEPS = f"""
WITH best AS (
    SELECT *, sum(pairs) OVER (PARTITION BY series_id, step, from_bucket)::BIGINT AS all_pairs FROM ({STEP_PAIRS})
    QUALIFY row_number() OVER (PARTITION BY series_id, step, from_bucket ORDER BY pairs DESC, to_bucket) = 1)
SELECT reading_id, t.step::INT AS step, coalesce(all_pairs, 0) AS support, to_bucket AS forecast_bucket,
       to_bucket * 100 / 479 AS forecast_cpu, pairs / all_pairs AS confidence
FROM (SELECT *, unnest(range(1, 8)) AS step FROM {TEST_STEPS}) t
LEFT JOIN best b ON b.series_id = t.series_id AND b.step = t.step AND b.from_bucket = t.bucket"""

SCORE_NOVELTY = f"SELECT reading_id, series_id, bucket, distance, score FROM {novelty_score_sql(TEST_STEPS)}"

SCORE_TWO_LEVEL = f"""
WITH candidates AS (
    SELECT reading_id, 2 AS level, if(expected, abs(successor - bucket), 21) AS distance
    FROM {TEST_STEPS} JOIN {_successors_sql("older_bucket, from_bucket")} USING (series_id, older_bucket, from_bucket)
    UNION ALL
    SELECT reading_id, 1, if(expected, abs(successor - bucket), 21)
    FROM {TEST_STEPS} JOIN {_successors_sql("from_bucket")} USING (series_id, from_bucket)
    UNION ALL
    SELECT reading_id, 0, 21 FROM {TEST_STEPS})
SELECT reading_id, level, least(distance, 21) / 21 AS score FROM candidates
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY level DESC, distance) = 1"""

SCORE_CPU_MEM = f"""
WITH expected AS (
    SELECT series_id, from_cpu, from_mem, cpu_bucket AS to_cpu, mem_bucket AS to_mem
    FROM {_CPU_MEM_STEPS} WHERE phase = 'train' GROUP BY series_id, from_cpu, from_mem, cpu_bucket, mem_bucket
    QUALIFY count(*) * 1000 >= 15 * sum(count(*)) OVER (PARTITION BY series_id, from_cpu, from_mem))
SELECT reading_id, cpu_bucket, mem_bucket,
       min(least(abs(cpu_bucket - to_cpu), 21) + least(abs(mem_bucket - to_mem), 21)) / 42 AS score
FROM {_CPU_MEM_STEPS} LEFT JOIN expected USING (series_id, from_cpu, from_mem) WHERE phase = 'test' GROUP BY 1, 2, 3"""

LOOKAHEAD_SCORES = f"""
WITH walk AS (
    SELECT reading_id, series_id, r, 0 AS step, from_bucket, bucket FROM {TEST_STEPS}
    UNION ALL
    SELECT reading_id, series_id, r, step,
           if(step = 1, bucket, lag(forecast_bucket) OVER (PARTITION BY reading_id ORDER BY step)), forecast_bucket
    FROM {TEST_STEPS} JOIN ({FORECAST_STEPS}) USING (reading_id))
SELECT reading_id, r, list(score ORDER BY step) AS scores, max(score) AS peak_score,
       count(*) FILTER (score > 0.85)::INT AS over_threshold, r > 1 AND over_threshold > 0 AS alarm
FROM {novelty_score_sql("walk")} GROUP BY reading_id, r"""

CONTEXT_TREE_FORECAST = f"""
WITH recent AS (
    SELECT *, list(bucket) OVER (recording ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS buckets
    FROM {cpu_steps_sql("sensor_rows")} WINDOW recording AS {_RECORDING_WINDOW}),
orders AS (SELECT *, list_reverse(buckets) AS backward, unnest(range(9)) AS k FROM recent),
counts AS (
    SELECT series_id, backward[2:k + 1] AS context, bucket, count(*) AS n
    FROM orders WHERE phase = 'train' AND k < r GROUP BY ALL),
kept AS (
    SELECT series_id, context, sum(n)::BIGINT AS total, first(bucket ORDER BY n DESC, bucket) AS best, max(n) AS top
    FROM counts GROUP BY ALL HAVING total >= 5 OR len(context) = 0)
SELECT reading_id, o.series_id, k::INT AS context_order, coalesce(total, 0) AS support, best AS forecast_bucket,
       top / total AS confidence
FROM orders o LEFT JOIN kept ON kept.series_id = o.series_id AND context = backward[1:k]
WHERE phase = 'test' AND k <= r AND (k = 0 OR total IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY k DESC) = 1"""

_CONTEXT_CHANCES = f"""
WITH RECURSIVE recent AS (
    SELECT *, list_reverse(list(bucket) OVER (recording ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) AS backward
    FROM {cpu_steps_sql("sensor_rows")} WINDOW recording AS {_RECORDING_WINDOW}),
orders AS (SELECT *, backward[2:k + 1] AS context FROM (SELECT *, unnest(range(9)) AS k FROM recent) WHERE k < r),
counts AS (SELECT series_id, context, bucket, count(*) AS n FROM orders WHERE phase = 'train' GROUP BY ALL),
kept AS (
    SELECT series_id, context, sum(n)::BIGINT AS total, count(*) AS kinds
    FROM counts GROUP BY ALL HAVING total >= 5 OR len(context) = 0),
known AS MATERIALIZED (
    SELECT reading_id, series_id, bucket, k, coalesce(n, 0) AS n, total, kinds
    FROM orders JOIN kept USING (series_id, context) LEFT JOIN counts USING (series_id, context, bucket)
    WHERE phase = 'test'),
chances AS (
    SELECT reading_id, series_id, bucket, k, (n + kinds / 480) / (total + kinds) AS chance FROM known WHERE k = 0
    UNION ALL
    SELECT own.reading_id, own.series_id, own.bucket, own.k, (n + kinds * parent.chance) / (total + kinds)
    FROM chances parent JOIN known own ON own.reading_id = parent.reading_id AND own.k = parent.k + 1)"""

CONTEXT_TREE_SURPRISE = f"""{_CONTEXT_CHANCES}
SELECT reading_id, series_id, bucket, k::INT AS context_order, chance AS probability, -log2(chance) AS surprise_bits
FROM chances QUALIFY k = max(k) OVER (PARTITION BY reading_id)"""

CONTEXT_ORDER_CHOICE = f"""{_CONTEXT_CHANCES},
limits AS (SELECT series_id, k::INT AS max_order, count(*) AS reached FROM chances GROUP BY ALL),
cut AS (
    SELECT series_id, max_order, reached, reading_id, max_by(chance, k) AS chance
    FROM limits JOIN chances USING (series_id) WHERE k <= max_order GROUP BY ALL),
losses AS (SELECT series_id, max_order, reached, avg(-log2(chance)) AS loss_bits FROM cut GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY round(loss_bits, 9), max_order) = 1 AS chosen
FROM losses"""
