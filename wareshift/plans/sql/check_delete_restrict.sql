-- Employee deletions refused because assignments still name the employee.
SELECT DISTINCT 'employee' AS table_name, CAST(NULL AS VARCHAR) AS column_name, coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, h.assignments
FROM employee e JOIN (SELECT employee_id, count(DISTINCT shift_id) AS assignments FROM shift_assignment
                      WHERE employee_id IS NOT NULL GROUP BY employee_id) h USING (employee_id)
WHERE e.op = 'D'
