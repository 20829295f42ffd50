-- Salaries outside 10,000 to 200,000.
SELECT DISTINCT 'job_position' AS table_name, 'salary' AS column_name, coalesce(CAST(position_id AS VARCHAR), '') AS row_key, salary
FROM job_position WHERE salary NOT BETWEEN 10000 AND 200000
