-- Versions of each employee's record with the time span in which they held.
WITH history AS (
  SELECT employee_id, changed_at AS valid_from, op, last_name, first_name, birth_date, hire_date, position_id,
         lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, batch_id) AS valid_to
  FROM (SELECT DISTINCT * FROM employee WHERE employee_id IS NOT NULL)
)
SELECT employee_id, valid_from, valid_to, last_name, first_name, birth_date, hire_date, position_id
FROM history WHERE op IN ('I', 'U')
