-- Text values that are present but empty once trailing spaces are removed.
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'product_name' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM product WHERE rtrim(product_name, ' ') = ''
  UNION ALL SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM warehouse WHERE rtrim(address, ' ') = ''
  UNION ALL SELECT 'job_position', 'position_name', coalesce(CAST(position_id AS VARCHAR), '') FROM job_position WHERE rtrim(position_name, ' ') = ''
  UNION ALL SELECT 'employee', 'last_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND rtrim(last_name, ' ') = ''
  UNION ALL SELECT 'employee', 'first_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND rtrim(first_name, ' ') = ''
)
