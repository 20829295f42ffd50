-- Key values held by two or more rows.
SELECT * FROM (
  SELECT 'product' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(product_id AS VARCHAR) AS row_key, count(*) AS rows
  FROM product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'warehouse', NULL, CAST(warehouse_id AS VARCHAR), count(*) FROM warehouse WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
  UNION ALL SELECT 'job_position', NULL, CAST(position_id AS VARCHAR), count(*) FROM job_position WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
  UNION ALL SELECT 'work_shift', NULL, CAST(shift_id AS VARCHAR), count(*) FROM work_shift WHERE shift_id IS NOT NULL GROUP BY shift_id HAVING count(*) > 1
  UNION ALL SELECT 'shift_assignment', NULL, CAST(employee_id AS VARCHAR) || '|' || CAST(shift_id AS VARCHAR), count(*)
  FROM shift_assignment WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL GROUP BY employee_id, shift_id HAVING count(*) > 1
)
