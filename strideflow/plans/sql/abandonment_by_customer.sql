-- Assessments, abandoned ones and the abandonment rate per customer.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
), summary AS (
    SELECT customer, assessment_id, count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts,
           CASE WHEN count(*) >= 30 THEN 'completed' ELSE 'abandoned' END AS status
    FROM clicks GROUP BY customer, assessment_id
)
SELECT customer, count(*) AS assessments,
       count(*) FILTER (WHERE status = 'abandoned') AS abandoned,
       CAST(count(*) FILTER (WHERE status = 'abandoned') AS DOUBLE) / count(*) AS abandonment_rate
FROM summary GROUP BY customer
