"""SQL equivalents of the detector evaluation queries. The sweep here labels every record at every threshold."""

RECORDS = """(
    SELECT *, row_number() OVER (PARTITION BY series_id, model ORDER BY epoch) AS r,
           count(*) OVER (PARTITION BY series_id, model) AS n,
           list_max(list_filter(scores, lambda s: isfinite(s))) AS peak_score,
           coalesce(violations > 0, false) OR coalesce(mean_ms >= 70, false) AS violation
    FROM (SELECT DISTINCT * FROM detector_log))"""


def _labelled_sql(thresholds: str) -> str:
    return f"""(
    WITH flagged AS (
        SELECT *, r > 1 AND coalesce(peak_score > threshold_pct / 100, false) AS alarm
        FROM (SELECT series_id, model, r, n, epoch, peak_score, violation, hit, unnest({thresholds}) AS threshold_pct
              FROM (SELECT *, min(r) FILTER (violation) OVER (PARTITION BY series_id, model ORDER BY r
                                                              ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS hit
                    FROM {RECORDS}))),
    followed AS (
        SELECT *, min(hit) FILTER (alarm) OVER (PARTITION BY series_id, model, threshold_pct ORDER BY r
                                                ROWS BETWEEN 1 FOLLOWING AND 49 FOLLOWING) AS later_hit
        FROM flagged)
    SELECT *, CASE WHEN alarm AND hit IS NOT NULL THEN 'TP'
                   WHEN alarm THEN if(r + 50 > n, 'PENDING', 'FP')
                   WHEN hit IS NOT NULL AND (later_hit IS NULL OR later_hit > r + 49) THEN 'FN'
                   ELSE 'TN' END AS label,
           if(alarm, hit - r, NULL)::INT AS gap, 50 - gap AS lead_time
    FROM followed)"""


LABELLED = _labelled_sql("[85]")

LABEL_COUNTS = """count(*) FILTER (label = 'TP') AS tp, count(*) FILTER (label = 'FP') AS fp,
       count(*) FILTER (label = 'TN') AS tn, count(*) FILTER (label = 'FN') AS fn, avg(lead_time) AS avg_lead,
       (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy"""

_DERIVED_METRICS = """tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

RAISE_ALARMS = f"""
SELECT series_id, model, r, epoch, count(*)::INT AS over_threshold, peak_score, (min(place) - 1)::INT AS first_step
FROM (SELECT *, unnest(scores) AS score, generate_subscripts(scores, 1) AS place FROM {RECORDS})
WHERE r > 1 AND isfinite(score) AND score > 0.85 GROUP BY series_id, model, r, epoch, peak_score"""

LABEL_OUTCOMES = f"SELECT series_id, model, r, epoch, alarm, violation, label, gap, lead_time FROM {LABELLED}"

LABEL_OUTCOMES_BY_TIME = f"""
WITH timed AS (
    SELECT series_id, model, epoch, alarm, max(epoch) OVER (PARTITION BY series_id, model) AS last_epoch,
           min(epoch) FILTER (violation) OVER (PARTITION BY series_id, model ORDER BY epoch
                                               RANGE BETWEEN CURRENT ROW AND 50 FOLLOWING) - epoch AS wait
    FROM {LABELLED})
SELECT series_id, model, epoch, wait::INT AS gap_s,
       CASE WHEN wait IS NOT NULL THEN if(alarm, 'TP', 'FN')
            WHEN epoch + 50 > last_epoch THEN 'PENDING' ELSE if(alarm, 'FP', 'TN') END AS label
FROM timed"""

LEAD_TIME_DISTRIBUTION = f"""
SELECT model, gap, lead_time, count(*) AS alarms,
       sum(count(*)) OVER (PARTITION BY model ORDER BY gap DESC) / sum(count(*)) OVER (PARTITION BY model)
           AS share_at_least
FROM {LABELLED} WHERE label = 'TP' AND r <= n - 50 GROUP BY model, gap, lead_time"""

CONFUSION_STATS = f"""
SELECT series_id, model, count(label) AS judged, {LABEL_COUNTS}, {_DERIVED_METRICS}
FROM (SELECT DISTINCT series_id, model FROM detector_log)
LEFT JOIN (SELECT * FROM {LABELLED} WHERE r <= n - 50) USING (series_id, model) GROUP BY series_id, model"""

THRESHOLD_SWEEP_REPORT = f"""
SELECT series_id, model, threshold_pct::INT AS threshold_pct, {LABEL_COUNTS}
FROM {_labelled_sql("range(101)")} WHERE r <= n - 50 GROUP BY 1, 2, 3"""

COMPARE_MODELS = f"""
WITH swept AS (SELECT DISTINCT series_id, model FROM {RECORDS} WHERE n > 50),
kept AS (SELECT series_id FROM swept GROUP BY ALL HAVING count(*) = (SELECT count(DISTINCT model) FROM swept)),
pooled AS (
    SELECT model, threshold_pct::INT AS threshold_pct, count(DISTINCT series_id) AS series,
           {LABEL_COUNTS}, {_DERIVED_METRICS}
    FROM {_labelled_sql("range(101)")} JOIN kept USING (series_id) WHERE r <= n - 50 GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY threshold_pct ORDER BY coalesce(f1, 0) DESC)::INT AS place FROM pooled"""

# Point estimates of the F1 differences between logged models, for the bootstrap confidence intervals.
POOLED_F1_DIFFERENCES = f"""
WITH rated AS (SELECT * REPLACE (coalesce(f1, 0) AS f1) FROM ({CONFUSION_STATS}) WHERE judged > 0)
SELECT a.model AS candidate_a, b.model AS candidate_b, count(*) AS series,
       count(*) FILTER (a.f1 > b.f1) AS won_a, count(*) FILTER (b.f1 > a.f1) AS won_b,
       sum(2 * a.tp) / greatest(sum(2 * a.tp + a.fp + a.fn), 1) AS f1_a,
       sum(2 * b.tp) / greatest(sum(2 * b.tp + b.fp + b.fn), 1) AS f1_b, f1_b - f1_a AS difference
FROM rated a JOIN rated b ON a.series_id = b.series_id AND a.model < b.model GROUP BY 1, 2"""

TUNE_THRESHOLD = f"""
WITH rated AS (
    SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1, unnest(['accuracy', 'f1']) AS goal
    FROM ({THRESHOLD_SWEEP_REPORT})),
silent AS (
    SELECT series_id, model, count(*) FILTER (hit IS NULL) / count(*) AS silent_accuracy
    FROM {LABELLED} WHERE r <= n - 50 GROUP BY 1, 2)
SELECT series_id, model, goal, threshold_pct, accuracy, f1, avg_lead, silent_accuracy,
       accuracy > silent_accuracy AS beats_silence
FROM rated JOIN silent USING (series_id, model)
QUALIFY row_number() OVER (PARTITION BY series_id, model, goal
                           ORDER BY if(goal = 'f1', f1, accuracy) DESC, threshold_pct DESC) = 1"""

SCORE_RANKING_QUALITY = f"""
WITH scored AS (
    SELECT model, coalesce(peak_score, 0) AS score, hit IS NOT NULL AS positive
    FROM {LABELLED} WHERE r > 1 AND r <= n - 50),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(positive::INT) OVER (PARTITION BY model ORDER BY score DESC) AS share_positive
    FROM scored WINDOW rising AS (PARTITION BY model ORDER BY score))
SELECT model, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       avg(share_positive) FILTER (positive) AS average_precision
FROM ranked GROUP BY model"""

_ALIGNED = f"""(
    SELECT t.series_id, t.model, t.r, step::INT AS step, t.epoch, i.epoch AS issued_epoch,
           i.forecast[step] AS predicted, if(isfinite(t.cpu), t.cpu, NULL) AS actual,
           abs(predicted - actual) AS abs_error, if(isfinite(i.cpu), abs(i.cpu - actual), NULL) AS naive
    FROM (SELECT *, unnest(range(1, 8)) AS step FROM {RECORDS}) i
    JOIN {RECORDS} t ON t.series_id = i.series_id AND t.model = i.model AND t.r = i.r + step
    WHERE isfinite(i.forecast[step]))"""

ALIGN_FORECASTS = f"SELECT * EXCLUDE (naive) FROM {_ALIGNED}"

HORIZON_ERROR = f"""
SELECT series_id, model, step, count(*) AS forecasts, avg(abs_error) AS mean_abs_error,
       max(abs_error) AS max_abs_error, avg(naive) AS naive_error
FROM {_ALIGNED} WHERE actual IS NOT NULL GROUP BY ALL"""

RUNNING_HORIZON_ERROR = f"""
WITH tracked AS (
    SELECT series_id, model, r, s.epoch, step, count(abs_error) OVER so_far AS due, avg(abs_error) OVER so_far AS error
    FROM (SELECT *, unnest(range(1, 8)) AS step FROM {RECORDS}) s LEFT JOIN {_ALIGNED} USING (series_id, model, r, step)
    WINDOW so_far AS (PARTITION BY series_id, model, step ORDER BY r))
SELECT series_id, model, r, epoch, list(due ORDER BY step) AS matured, list(error ORDER BY step) AS avg_error
FROM tracked GROUP BY ALL"""
