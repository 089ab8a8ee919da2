-- Clicks, active assessments and customers per UTC minute of click time.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
      AND (epoch_us(received_at) - epoch_us(ts)) / 1e6 <= 30 * 86400
)
SELECT time_bucket(INTERVAL 1 minute, timezone('UTC', ts)) AS window_start,
       time_bucket(INTERVAL 1 minute, timezone('UTC', ts)) + INTERVAL 1 minute AS window_end,
       count(*) AS clicks, count(DISTINCT (customer, assessment_id)) AS assessments,
       count(DISTINCT customer) AS customers
FROM clicks GROUP BY 1, 2
