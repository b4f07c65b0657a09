-- Years touched by claims loaded after 2024-12-31 00:00:00.
SELECT CAST(year(fill_date) AS INTEGER) AS measurement_year, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT claim_id) AS BIGINT) AS late_claims,
       CAST(count(DISTINCT member_id) AS BIGINT) AS late_members
FROM raw_pharmacy_claims
WHERE _load_timestamp > TIMESTAMP '2024-12-31 00:00:00' AND fill_date IS NOT NULL
GROUP BY 1
