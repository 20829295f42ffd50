-- Current employees from the valid change rows; missing hire dates become the change date.
WITH pos AS (
  SELECT position_id, position_name, CAST(salary AS DECIMAL(9,2)) AS salary FROM (
    SELECT *, count(*) OVER (PARTITION BY position_id) AS id_rows FROM job_position)
  WHERE position_id IS NOT NULL AND id_rows = 1
    AND (position_name IS NULL OR (rtrim(position_name, ' ') <> '' AND length(position_name) <= 50))
    AND (salary IS NULL OR salary BETWEEN 10000 AND 200000)),
e AS (SELECT *, CASE WHEN regexp_matches(birth_date, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(birth_date, '%Y.%m.%d') AS DATE) END AS born,
             CASE WHEN regexp_matches(hire_date, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(hire_date, '%Y.%m.%d') AS DATE) END AS hired,
             CAST(changed_at AS DATE) AS as_of
      FROM employee),
a AS (SELECT *, year(as_of) - year(born) AS d FROM e),
g AS (SELECT *, CASE WHEN as_of - to_years(CAST(d AS INTEGER)) < born THEN d - 1 ELSE d END AS age FROM a),
valid AS (
  SELECT * FROM g WHERE employee_id IS NOT NULL AND (
    (op IN ('I', 'U') AND last_name IS NOT NULL AND first_name IS NOT NULL
     AND rtrim(last_name, ' ') <> '' AND rtrim(first_name, ' ') <> ''
     AND length(last_name) <= 50 AND length(first_name) <= 50
     AND born IS NOT NULL AND age >= 18 AND (hire_date IS NULL OR hired IS NOT NULL)
     AND position_id IN (SELECT position_id FROM pos))
    OR (op = 'D' AND employee_id NOT IN (SELECT employee_id FROM shift_assignment WHERE employee_id IS NOT NULL)))),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn FROM valid) WHERE rn = 1)
SELECT employee_id, last_name, first_name, born AS birth_date, coalesce(hired, as_of) AS hire_date, position_id, changed_at
FROM latest WHERE op <> 'D'
