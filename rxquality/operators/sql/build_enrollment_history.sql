-- Versions of each member's enrollment record; a load is dropped if it repeats the one before.
WITH loads AS (
    SELECT DISTINCT member_id, _load_timestamp AS t, upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id, plan_id, upper(regexp_replace(state_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS state_code,
           CASE WHEN birth_year BETWEEN 10000000 AND 99999999 THEN birth_year // 10000 ELSE birth_year END AS birth_year,
           upper(regexp_replace(gender_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS gender_code,
           upper(regexp_replace(low_income_subsidy_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS low_income_subsidy_code,
           enrollment_start_date, enrollment_end_date, is_active
    FROM raw_members
),
one AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY t NULLS FIRST) AS place FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, t ORDER BY contract_id DESC NULLS LAST, plan_id DESC NULLS LAST,
            state_code DESC NULLS LAST, birth_year DESC NULLS LAST, gender_code DESC NULLS LAST, low_income_subsidy_code DESC NULLS LAST,
            enrollment_start_date DESC NULLS LAST, enrollment_end_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM loads) WHERE rn = 1
),
changes AS (
    SELECT a.* FROM one a LEFT JOIN one b ON b.member_id = a.member_id AND b.place = a.place - 1
    WHERE b.member_id IS NULL OR a.contract_id IS DISTINCT FROM b.contract_id OR a.plan_id IS DISTINCT FROM b.plan_id
       OR a.state_code IS DISTINCT FROM b.state_code OR a.birth_year IS DISTINCT FROM b.birth_year
       OR a.gender_code IS DISTINCT FROM b.gender_code OR a.low_income_subsidy_code IS DISTINCT FROM b.low_income_subsidy_code
       OR a.enrollment_start_date IS DISTINCT FROM b.enrollment_start_date
       OR a.enrollment_end_date IS DISTINCT FROM b.enrollment_end_date OR a.is_active IS DISTINCT FROM b.is_active
)
SELECT member_id, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to, contract_id, plan_id, state_code, birth_year,
       gender_code, low_income_subsidy_code, enrollment_start_date, enrollment_end_date, is_active
FROM changes WINDOW w AS (PARTITION BY member_id ORDER BY place)
