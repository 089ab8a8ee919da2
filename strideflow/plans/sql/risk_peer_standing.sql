-- uses: customer_profiles_current, latest_risk_per_customer
-- Share of the customers born in the same year whose latest score is lower.
WITH people AS (
    SELECT p.email, p.birthYear, r.score
    FROM customer_profiles_current p JOIN latest_risk_per_customer r ON r.customer = p.email
    WHERE regexp_full_match(p.birthYear, '[0-9]{4}')
), counted AS (
    SELECT a.email, a.birthYear, a.score, count(*) AS peers, count(*) FILTER (b.score < a.score) AS lower
    FROM people a JOIN people b ON a.birthYear = b.birthYear
    GROUP BY a.email, a.birthYear, a.score
)
SELECT *, CASE WHEN peers > 1 THEN lower / (peers - 1) END AS standing FROM counted
