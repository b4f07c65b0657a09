-- One current, cleaned, accepted record per member as of 2024-12-31.
WITH {{curated}}
SELECT member_id, contract_id, plan_id, state_code, birth_year,
       CASE WHEN 2024 - birth_year < 65 THEN '<65' WHEN 2024 - birth_year <= 69 THEN '65-69'
            WHEN 2024 - birth_year <= 74 THEN '70-74' WHEN 2024 - birth_year <= 79 THEN '75-79'
            ELSE '80+' END AS age_band,
       gender_code, low_income_subsidy_code, enrollment_start_date, enrollment_end_date, is_active,
       CAST(datediff('day', enrollment_start_date,
                     least(coalesce(enrollment_end_date, DATE '2024-12-31'), DATE '2024-12-31'))
            AS INTEGER) AS continuous_enrollment_days,
       coalesce(enrollment_start_date <= DATE '2024-01-01'
                AND (enrollment_end_date IS NULL OR enrollment_end_date >= DATE '2024-12-31'),
                false) AS enrolled_full_year
FROM members_ok
