-- Days enrolled in each of 2022-2024 (both ends included) and the full-year flag.
WITH {{curated}},
years AS (SELECT unnest([2022, 2023, 2024]) AS y)
SELECT member_id, CAST(y AS INTEGER) AS measurement_year,
       CAST(CASE WHEN enrollment_start_date IS NULL THEN 0
                 ELSE greatest(0, datediff('day',
                        greatest(enrollment_start_date, make_date(y, 1, 1)),
                        least(coalesce(enrollment_end_date, make_date(y, 12, 31)), make_date(y, 12, 31))) + 1)
            END AS INTEGER) AS enrolled_days_in_year,
       coalesce(enrollment_start_date <= make_date(y, 1, 1)
                AND (enrollment_end_date IS NULL OR enrollment_end_date >= make_date(y, 12, 31)),
                false) AS enrolled_full_year
FROM members_ok, years
