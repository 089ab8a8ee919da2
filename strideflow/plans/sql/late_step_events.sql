-- Clicks received more than ten minutes after they happened.
SELECT DISTINCT event_id, customer, assessment_id, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM step_events
WHERE ts IS NOT NULL AND (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600
