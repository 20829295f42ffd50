-- Changes written for someone younger than 18 on the day of the change.
WITH e AS (
  SELECT *, CAST(strptime(birth_date, '%Y.%m.%d') AS DATE) AS born, CAST(changed_at AS DATE) AS as_of
  FROM employee
  WHERE op IN ('I','U') AND regexp_matches(birth_date, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$')
    AND try_strptime(birth_date, '%Y.%m.%d') IS NOT NULL),
a AS (SELECT *, year(as_of) - year(born) AS d FROM e),
b AS (SELECT *, CAST(CASE WHEN as_of - to_years(CAST(d AS INTEGER)) < born THEN d - 1 ELSE d END AS INTEGER) AS age FROM a)
SELECT DISTINCT 'employee' AS table_name, 'birth_date' AS column_name, coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, age
FROM b WHERE age < 18
