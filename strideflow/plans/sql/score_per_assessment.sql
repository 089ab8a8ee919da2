-- uses: eligible_assessments, assessment_score_records
-- Eligible assessments with the last score that names them; the greatest of equally late ones.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY assessment_id ORDER BY risk_ts DESC, score DESC) AS rn
    FROM assessment_score_records
    WHERE assessment_id IS NOT NULL AND customer IS NOT NULL AND score IS NOT NULL AND risk_ts IS NOT NULL
)
SELECT e.customer, e.assessment_id, e.assessment_no, e.completed_at, r.score, r.risk_ts
FROM eligible_assessments e LEFT JOIN ranked r ON r.assessment_id = e.assessment_id AND r.rn = 1
