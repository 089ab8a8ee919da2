-- uses: assessment_score_records, customer_profiles_current
-- Scores that differ from the last one of their assessment, for customers with a profile.
WITH valid AS (
    SELECT DISTINCT * FROM assessment_score_records
    WHERE assessment_id IS NOT NULL AND customer IS NOT NULL AND score IS NOT NULL AND risk_ts IS NOT NULL
), numbered AS (
    SELECT *, first_value(score) OVER (PARTITION BY assessment_id ORDER BY risk_ts DESC, score DESC) AS new_score FROM valid
)
SELECT n.assessment_id, n.customer, n.risk_ts, n.score, n.new_score, p.birthYear
FROM numbered n JOIN customer_profiles_current p ON p.email = n.customer
WHERE n.score <> n.new_score
