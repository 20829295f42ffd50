-- Every required value that is NULL, one row per table, column and raw row key.
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, c AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key
  FROM product, (VALUES ('product_id'), ('product_name'), ('weight'), ('length'), ('height'), ('width')) v(c)
  WHERE (c = 'product_id' AND product_id IS NULL) OR (c = 'product_name' AND product_name IS NULL)
     OR (c = 'weight' AND weight IS NULL) OR (c = 'length' AND length IS NULL)
     OR (c = 'height' AND height IS NULL) OR (c = 'width' AND width IS NULL)
  UNION ALL SELECT 'warehouse', 'warehouse_id', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM warehouse WHERE warehouse_id IS NULL
  UNION ALL SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM warehouse WHERE address IS NULL
  UNION ALL SELECT 'stock', 'warehouse_id', coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') FROM stock WHERE op IN ('I','U','D') AND warehouse_id IS NULL
  UNION ALL SELECT 'stock', 'product_id', coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') FROM stock WHERE op IN ('I','U','D') AND product_id IS NULL
  UNION ALL SELECT 'stock', 'quantity', coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') FROM stock WHERE op IN ('I','U') AND quantity IS NULL
  UNION ALL SELECT 'job_position', 'position_id', coalesce(CAST(position_id AS VARCHAR), '') FROM job_position WHERE position_id IS NULL
  UNION ALL SELECT 'employee', 'employee_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U','D') AND employee_id IS NULL
  UNION ALL SELECT 'employee', 'last_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND last_name IS NULL
  UNION ALL SELECT 'employee', 'first_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND first_name IS NULL
  UNION ALL SELECT 'employee', 'birth_date', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND birth_date IS NULL
  UNION ALL SELECT 'employee', 'position_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND position_id IS NULL
  UNION ALL SELECT 'work_shift', 'shift_id', coalesce(CAST(shift_id AS VARCHAR), '') FROM work_shift WHERE shift_id IS NULL
  UNION ALL SELECT 'work_shift', 'begin_ts', coalesce(CAST(shift_id AS VARCHAR), '') FROM work_shift WHERE begin_ts IS NULL
  UNION ALL SELECT 'work_shift', 'end_ts', coalesce(CAST(shift_id AS VARCHAR), '') FROM work_shift WHERE end_ts IS NULL
  UNION ALL SELECT 'work_shift', 'warehouse_id', coalesce(CAST(shift_id AS VARCHAR), '') FROM work_shift WHERE warehouse_id IS NULL
  UNION ALL SELECT 'shift_assignment', 'employee_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(CAST(shift_id AS VARCHAR), '') || '|' || coalesce(CAST(batch_id AS VARCHAR), '') FROM shift_assignment WHERE employee_id IS NULL
  UNION ALL SELECT 'shift_assignment', 'shift_id', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(CAST(shift_id AS VARCHAR), '') || '|' || coalesce(CAST(batch_id AS VARCHAR), '') FROM shift_assignment WHERE shift_id IS NULL
)
