-- Present employees after applying the change feed, values as given.
WITH emp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn
    FROM employee WHERE employee_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
)
SELECT employee_id, last_name, first_name, birth_date, hire_date, position_id, changed_at FROM emp
