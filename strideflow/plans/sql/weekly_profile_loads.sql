-- uses: profile_records
-- What loading each week's profile records changes in the profile table.
WITH dated AS (
    SELECT *, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM profile_records
), lasts AS (
    SELECT *, row_number() OVER (PARTITION BY email, week ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM dated
), steps AS (
    SELECT week, {'n': customerName, 'p': phone, 'b': birthDay} AS now_is,
           lag({'n': customerName, 'p': phone, 'b': birthDay}) OVER (PARTITION BY email ORDER BY week) AS was,
           row_number() OVER (PARTITION BY email ORDER BY week) = 1 AS is_new
    FROM lasts WHERE rn = 1
), loads AS (
    SELECT week, count(*) FILTER (is_new) AS added,
           count(*) FILTER (NOT is_new AND now_is IS DISTINCT FROM was) AS changed
    FROM steps GROUP BY week
), sizes AS (
    SELECT week, count(*) AS records FROM dated GROUP BY week
)
SELECT week, records, added, changed, CAST(sum(added) OVER (ORDER BY week) AS BIGINT) AS customers
FROM loads JOIN sizes USING (week)
