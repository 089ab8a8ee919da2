-- Assessments begun before an earlier one of the same customer had ended.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
), summary AS (
    SELECT customer, assessment_id, count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts,
           CASE WHEN count(*) >= 30 THEN 'completed' ELSE 'abandoned' END AS status
    FROM clicks GROUP BY customer, assessment_id
),
scanned AS (
    SELECT customer, assessment_id, first_ts,
           max(last_ts) OVER (PARTITION BY customer ORDER BY first_ts, assessment_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_until
    FROM summary
)
SELECT * FROM scanned WHERE first_ts < running_until
