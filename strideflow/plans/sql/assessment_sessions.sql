-- Click sessions per customer, split by idle gaps of ten minutes or more.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
      AND (epoch_us(received_at) - epoch_us(ts)) / 1e6 <= 30 * 86400
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY customer ORDER BY ts, event_id) IS NULL
                     OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer ORDER BY ts, event_id)) >= 600000000
                   THEN 1 ELSE 0 END AS starts
    FROM clicks
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT customer, min(ts) AS session_start, max(ts) AS last_click, count(*) AS clicks,
       count(DISTINCT assessment_id) AS assessments
FROM numbered GROUP BY customer, session
