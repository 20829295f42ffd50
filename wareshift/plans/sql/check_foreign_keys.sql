-- References to parent rows that do not exist; NULL references pass.
WITH emp AS (SELECT employee_id FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn
    FROM employee WHERE employee_id IS NOT NULL) WHERE rn = 1 AND op <> 'D')
SELECT DISTINCT * FROM (
  SELECT 'stock' AS table_name, 'warehouse_id' AS column_name, coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, warehouse_id AS missing_id
  FROM stock WHERE op IN ('I','U') AND warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse WHERE warehouse_id IS NOT NULL)
  UNION ALL SELECT 'stock', 'product_id', coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), ''), product_id
  FROM stock WHERE op IN ('I','U') AND product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'employee', 'position_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), ''), position_id
  FROM employee WHERE op IN ('I','U') AND position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_position WHERE position_id IS NOT NULL)
  UNION ALL SELECT 'work_shift', 'warehouse_id', coalesce(CAST(shift_id AS VARCHAR), ''), warehouse_id
  FROM work_shift WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse WHERE warehouse_id IS NOT NULL)
  UNION ALL SELECT 'shift_assignment', 'shift_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(CAST(shift_id AS VARCHAR), '') || '|' || coalesce(CAST(batch_id AS VARCHAR), ''), shift_id
  FROM shift_assignment WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM work_shift WHERE shift_id IS NOT NULL)
  UNION ALL SELECT 'shift_assignment', 'employee_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(CAST(shift_id AS VARCHAR), '') || '|' || coalesce(CAST(batch_id AS VARCHAR), ''), employee_id
  FROM shift_assignment WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM emp)
)
