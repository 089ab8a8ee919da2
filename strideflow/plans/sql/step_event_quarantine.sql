-- Clicks that cannot be attributed or timed, with the first failing check.
SELECT DISTINCT event_id,
       CASE WHEN customer IS NULL THEN 'no_customer'
            WHEN assessment_id IS NULL THEN 'no_assessment'
            WHEN ts IS NULL THEN 'no_ts'
            WHEN ts > received_at THEN 'future_ts'
            WHEN (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 30 * 86400 THEN 'stale_ts' END AS reason
FROM step_events
WHERE customer IS NULL OR assessment_id IS NULL OR ts IS NULL OR ts > received_at
   OR (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 30 * 86400
