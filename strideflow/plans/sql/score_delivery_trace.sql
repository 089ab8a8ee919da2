-- uses: eligible_assessments, assessment_score_records, birth_year_feed
-- The furthest stage that any score record of an eligible assessment reached.
SELECT e.customer, e.assessment_id, e.completed_at, count(r.assessment_id) AS records,
       CASE WHEN count(r.assessment_id) = 0 THEN 'missing'
            WHEN count(*) FILTER (r.customer IS NOT NULL AND r.score IS NOT NULL) = 0 THEN 'unscored'
            WHEN count(*) FILTER (r.score IS NOT NULL AND r.customer IN (SELECT email FROM birth_year_feed)) = 0 THEN 'unmatched'
            ELSE 'delivered' END AS stage
FROM eligible_assessments e LEFT JOIN assessment_score_records r ON r.assessment_id = e.assessment_id
GROUP BY e.customer, e.assessment_id, e.completed_at
