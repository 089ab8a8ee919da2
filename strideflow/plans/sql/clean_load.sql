-- uses: birth_year_feed, change_log_quarantine, risk_events_valid, risk_event_quarantine, step_event_quarantine
-- Outcomes of all rows of the three raw tables.
SELECT 'change_log' AS source, 'loaded' AS outcome, count(*) AS records FROM birth_year_feed HAVING count(*) > 0
UNION ALL SELECT 'change_log', reason, count(*) FROM change_log_quarantine GROUP BY reason
UNION ALL SELECT 'risk_feed', 'loaded', count(*) FROM risk_events_valid HAVING count(*) > 0
UNION ALL SELECT 'risk_feed', reason, count(*) FROM risk_event_quarantine GROUP BY reason
UNION ALL SELECT 'step_events', reason, count(*) FROM step_event_quarantine GROUP BY reason
UNION ALL SELECT 'step_events', 'loaded', count(DISTINCT event_id) FROM step_events
          WHERE event_id NOT IN (SELECT event_id FROM step_event_quarantine) HAVING count(*) > 0
UNION ALL SELECT 'step_events', 'repeat', count(*) - count(DISTINCT event_id) FROM step_events
          HAVING count(*) > count(DISTINCT event_id)
