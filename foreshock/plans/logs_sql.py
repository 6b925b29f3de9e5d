"""SQL equivalents of the training log and sweep report queries."""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_LIST_PATTERN = rf"\[ *{_NUMBER_PATTERN} *(, *{_NUMBER_PATTERN} *){{6}}\]"
_DECIMAL_PATTERN = "[0-9]+([.][0-9]+)?"

READ_TRAINING_LOGS = f"""
WITH split AS (
    SELECT *, list_transform(string_split(line, '|'), lambda field: trim(field, {_WHITESPACE_CHARS})) AS f FROM training_logs),
valid AS MATERIALIZED (
    SELECT * FROM split
    WHERE len(f) = if(model = 3, 3, 5) AND regexp_full_match(f[1], '{_NUMBER_PATTERN}')
      AND regexp_full_match(f[-2], '{_NUMBER_PATTERN}') AND regexp_full_match(f[-1], '[0-9]{{1,9}}')
      AND (model = 3 OR regexp_full_match(f[2], '{_LIST_PATTERN}') AND regexp_full_match(f[3], '{_LIST_PATTERN}')))
SELECT line_id, series_id, model, row_number() OVER (PARTITION BY series_id, model ORDER BY line_id) AS r,
       f[1]::DOUBLE AS actual,
       if(model = 3, NULL, list_transform(try_cast(f[2] AS DOUBLE[]), lambda v: nullif(v, -1))) AS predictions,
       if(model = 3, NULL, try_cast(f[3] AS DOUBLE[])) AS avg_error, f[-2]::DOUBLE AS anomaly_score,
       f[-1]::INT AS time_ms
FROM valid"""

TRAINING_PROGRESS = f"""
SELECT model, (r - 1) // 60 AS block, count(*) AS records, avg(anomaly_score) AS avg_score,
       count(*) FILTER (anomaly_score > 0.85) AS surprises, avg(time_ms) AS avg_time_ms, max(time_ms) AS max_time_ms,
       list(time_ms ORDER BY time_ms)[(95 * count(*) + 99) // 100] AS p95_time_ms
FROM ({READ_TRAINING_LOGS}) GROUP BY 1, 2"""

READ_SWEEP_REPORTS = f"""
WITH lines AS (
    SELECT report_id, generate_subscripts(parts, 1) AS line_no, trim(unnest(parts), {_WHITESPACE_CHARS}) AS line
    FROM (SELECT report_id, string_split(body, chr(10)) AS parts FROM sweep_reports)),
runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS run FROM lines WHERE line <> ''),
blocks AS (
    SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY run)::INT AS block_no,
           list(line ORDER BY line_no) AS l
    FROM runs GROUP BY report_id, run),
valid AS MATERIALIZED (
    SELECT *, string_split(l[2], ' ') AS counts FROM blocks
    WHERE (len(l) = 3 OR len(l) = 4 AND regexp_full_match(l[3], 'Avg leadtime {_DECIMAL_PATTERN}'))
      AND regexp_full_match(l[1], '{_DECIMAL_PATTERN}') AND regexp_full_match(l[-1], 'Model accuracy{_DECIMAL_PATTERN}')
      AND regexp_full_match(l[2], replace('TP: # FP: # TN: # FN: #', '#', '[0-9]{{1,9}}')))
SELECT report_id, block_no, l[1]::DOUBLE AS threshold, counts[2]::BIGINT AS tp, counts[4]::BIGINT AS fp,
       counts[6]::BIGINT AS tn, counts[8]::BIGINT AS fn,
       try_cast(replace(l[3], 'Avg leadtime ', '') AS DOUBLE) AS avg_lead,
       replace(l[-1], 'Model accuracy', '')::DOUBLE AS accuracy
FROM valid"""

AUDIT_SWEEP_REPORTS = f"""
WITH blocks AS (
    SELECT *, tp + fp + tn + fn AS total, arg_min(total, block_no) OVER (PARTITION BY report_id) AS first_total
    FROM ({READ_SWEEP_REPORTS})),
bodies AS (SELECT *, nullif(trim(body, {_WHITESPACE_CHARS}), '') AS text FROM sweep_reports),
reports AS (
    SELECT *, if(text IS NULL, NULL, nullif(min(report_id) OVER (PARTITION BY text), report_id)) AS original
    FROM bodies)
SELECT report_id, series_id, model, count(block_no) AS blocks,
       count(*) FILTER (total = 0 OR abs(accuracy - (tp + tn) / nullif(total, 0)) > 0.000001) AS wrong_accuracy,
       count(*) FILTER (total <> first_total) AS wrong_total, original AS copy_of
FROM reports LEFT JOIN blocks USING (report_id) GROUP BY report_id, series_id, model, original"""
