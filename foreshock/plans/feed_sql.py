"""SQL equivalents of the JSON feed queries that do not require a trained model."""

from foreshock.plans.sensors_sql import bucket_sql

_NUMBER_PATTERN = r"'-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

# One row per line and field. For duplicate JSON keys, keep the text of the last occurrence.
_FIELD_TEXTS = f"""(
    WITH checked AS (
        SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS readable
        FROM feed_lines),
    entries AS (
        SELECT line_id, e.key AS field, arg_max_null(e.value ->> '$', e.id) AS text
        FROM checked, json_each(if(readable, payload, NULL)) e GROUP BY 1, 2),
    wanted AS (
        SELECT *, unnest(['timestamp', 'cpu', 'mem', 'summation', 'count', 'max', 'violations', 'mean']) AS field
        FROM checked)
    SELECT line_id, series_id, phase, readable, field, text,
           if(regexp_full_match(text, {_NUMBER_PATTERN}) AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
               AS number,
           if(regexp_full_match(text, '-?[0-9]{{1,10}}'), try_cast(text AS BIGINT), NULL) AS whole
    FROM wanted LEFT JOIN entries USING (line_id, field))"""

READ_FEED_RECORDS = f"""
WITH typed AS (
    SELECT line_id, series_id, phase, max(whole) FILTER (field = 'timestamp') AS epoch,
           max(number) FILTER (field = 'cpu') AS cpu, max(number) FILTER (field = 'mem') AS mem,
           max(whole) FILTER (field = 'violations') AS violations, max(whole) FILTER (field = 'mean') AS mean
    FROM {_FIELD_TEXTS} GROUP BY ALL)
SELECT line_id, series_id, phase, row_number() OVER (PARTITION BY series_id, phase ORDER BY line_id) AS r,
       epoch, cpu, mem, violations, mean
FROM typed WHERE COLUMNS(*) IS NOT NULL"""

FEED_MISSING_VALUES = f"""
WITH classes AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
                   WHEN text IS NULL OR text IN ('', 'None', 'null') THEN 'missing'
                   WHEN number IS NOT NULL THEN 'usable' ELSE 'wrong_form' END AS class
    FROM {_FIELD_TEXTS})
SELECT series_id, field, count(*) AS lines, count(*) FILTER (class = 'unreadable') AS unreadable,
       count(*) FILTER (class = 'missing') AS missing, count(*) FILTER (class = 'usable') AS usable,
       count(*) FILTER (class = 'wrong_form') AS wrong_form
FROM classes GROUP BY ALL"""

SLO_ATTAINMENT_HOURLY = f"""
SELECT series_id, floor(epoch / 3600)::BIGINT * 3600 AS hour_start, count(*) AS records,
       count(*) FILTER (violations > 0 OR mean >= 70) AS violating,
       count(*) FILTER (mean >= 70 AND NOT violations > 0) AS by_mean_only,
       (records - violating) / records AS attainment
FROM ({READ_FEED_RECORDS}) GROUP BY 1, 2"""

# Transition-count probabilities per test record and step, used as the baseline for the trained forecasts.
COUNTED_PROBABILITIES = f"""
WITH records AS (SELECT series_id, phase, r, {bucket_sql("cpu")} AS bucket FROM ({READ_FEED_RECORDS})),
pairs AS (
    SELECT a.*, b.bucket AS actual_bucket FROM (SELECT *, unnest(range(1, 8))::INT AS step FROM records) a
    JOIN records b ON b.series_id = a.series_id AND b.phase = a.phase AND b.r = a.r + step),
counted AS (
    SELECT *, count(*) FILTER (phase = 'train') OVER (PARTITION BY series_id, step, bucket, actual_bucket) AS alike,
           count(*) FILTER (phase = 'train') OVER (PARTITION BY series_id, step, bucket) AS started
    FROM pairs)
SELECT series_id, r, step, actual_bucket, (alike + 1 / 480) / (started + 1) AS counted_probability
FROM counted WHERE phase = 'test' AND series_id IN (SELECT series_id FROM records WHERE phase = 'train')"""
