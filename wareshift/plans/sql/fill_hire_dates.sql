-- Hire date per I/U change: parsed when given, the change date when omitted.
SELECT DISTINCT employee_id, changed_at,
       CASE WHEN hire_date IS NULL THEN CAST(changed_at AS DATE)
            WHEN regexp_matches(hire_date, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(hire_date, '%Y.%m.%d') AS DATE) END AS hire_date,
       hire_date IS NULL AS defaulted
FROM employee WHERE op IN ('I', 'U') AND employee_id IS NOT NULL
