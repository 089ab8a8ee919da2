-- uses: risk_score_feed, birth_year_feed, risk_graph_rows
-- The rows of all three feeds.
SELECT 'risk_score_feed' AS feed, customer, score, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS birthYear FROM risk_score_feed
UNION ALL SELECT 'birth_year_feed', NULL, NULL, email, birthYear FROM birth_year_feed
UNION ALL SELECT 'risk_graph_feed', customer, score, email, birthYear FROM risk_graph_rows
