-- Cadence statistics over the 29 gaps of the first 30 clicks.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY customer, assessment_id ORDER BY ts, event_id) AS step,
           lag(ts) OVER (PARTITION BY customer, assessment_id ORDER BY ts, event_id) AS prev_ts
    FROM clicks
)
SELECT customer, assessment_id,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       avg((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS mean_gap,
       stddev_samp((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS stddev_gap,
       max((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS max_gap
FROM ordered WHERE step <= 30
GROUP BY customer, assessment_id HAVING count(*) = 30
