-- Raw values that do not convert to the declared column types.
WITH ymd AS (SELECT '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$' AS pat)
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'weight' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key, CAST(weight AS VARCHAR) AS raw_value FROM product WHERE abs(round(weight, 2)) >= 100000
  UNION ALL SELECT 'product', 'length', coalesce(CAST(product_id AS VARCHAR), ''), CAST(length AS VARCHAR) FROM product WHERE abs(round(length, 2)) >= 1000
  UNION ALL SELECT 'product', 'height', coalesce(CAST(product_id AS VARCHAR), ''), CAST(height AS VARCHAR) FROM product WHERE abs(round(height, 2)) >= 1000
  UNION ALL SELECT 'product', 'width', coalesce(CAST(product_id AS VARCHAR), ''), CAST(width AS VARCHAR) FROM product WHERE abs(round(width, 2)) >= 1000
  UNION ALL SELECT 'product', 'product_name', coalesce(CAST(product_id AS VARCHAR), ''), product_name FROM product WHERE length(product_name) > 50
  UNION ALL SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), ''), address FROM warehouse WHERE length(address) > 255
  UNION ALL SELECT 'job_position', 'position_name', coalesce(CAST(position_id AS VARCHAR), ''), position_name FROM job_position WHERE length(position_name) > 50
  UNION ALL SELECT 'job_position', 'salary', coalesce(CAST(position_id AS VARCHAR), ''), CAST(salary AS VARCHAR) FROM job_position WHERE abs(salary) >= 10000000
  UNION ALL SELECT 'stock', 'quantity', coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), ''), CAST(quantity AS VARCHAR) FROM stock WHERE op IN ('I','U') AND quantity NOT BETWEEN -32768 AND 32767
  UNION ALL SELECT 'employee', 'last_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), ''), last_name FROM employee WHERE op IN ('I','U') AND length(last_name) > 50
  UNION ALL SELECT 'employee', 'first_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), ''), first_name FROM employee WHERE op IN ('I','U') AND length(first_name) > 50
  UNION ALL SELECT 'employee', 'birth_date', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), ''), birth_date FROM employee, ymd WHERE op IN ('I','U') AND birth_date IS NOT NULL
       AND NOT (regexp_matches(birth_date, pat) AND try_strptime(birth_date, '%Y.%m.%d') IS NOT NULL)
  UNION ALL SELECT 'employee', 'hire_date', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), ''), hire_date FROM employee, ymd WHERE op IN ('I','U') AND hire_date IS NOT NULL
       AND NOT (regexp_matches(hire_date, pat) AND try_strptime(hire_date, '%Y.%m.%d') IS NOT NULL)
)
