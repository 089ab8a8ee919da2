-- uses: score_per_assessment, step_interval_stats, customer_profiles_current
-- Scored assessments with cadence; customers as digests, birth years of at least five of them.
WITH scored AS (
    SELECT s.customer, s.assessment_no, s.score, i.mean_gap, i.stddev_gap, i.max_gap,
           CASE WHEN regexp_full_match(p.birthYear, '[0-9]{4}') THEN p.birthYear END AS y
    FROM score_per_assessment s JOIN step_interval_stats i USING (customer, assessment_id)
    LEFT JOIN customer_profiles_current p ON p.email = s.customer
    WHERE s.score IS NOT NULL
)
SELECT sha256('trial' || customer) AS person, assessment_no,
       CASE WHEN (SELECT count(DISTINCT o.customer) FROM scored o WHERE o.y = s.y) >= 5 THEN y END AS birthYear,
       mean_gap, stddev_gap, max_gap, score
FROM scored s
