-- Every violation of every rule: the union of the single-rule reports.
SELECT DISTINCT * FROM (
SELECT table_name, 'check_not_null' AS rule, column_name, row_key FROM (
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
)
UNION ALL
SELECT table_name, 'check_positive' AS rule, column_name, row_key FROM (
SELECT DISTINCT 'product' AS table_name, c AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key
FROM product, (VALUES ('weight'), ('length'), ('height'), ('width')) v(c)
WHERE round(CASE c WHEN 'weight' THEN weight WHEN 'length' THEN length WHEN 'height' THEN height ELSE width END, 2) <= 0
)
UNION ALL
SELECT table_name, 'check_non_blank' AS rule, column_name, row_key FROM (
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'product_name' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM product WHERE rtrim(product_name, ' ') = ''
  UNION ALL SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM warehouse WHERE rtrim(address, ' ') = ''
  UNION ALL SELECT 'job_position', 'position_name', coalesce(CAST(position_id AS VARCHAR), '') FROM job_position WHERE rtrim(position_name, ' ') = ''
  UNION ALL SELECT 'employee', 'last_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND rtrim(last_name, ' ') = ''
  UNION ALL SELECT 'employee', 'first_name', coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') FROM employee WHERE op IN ('I','U') AND rtrim(first_name, ' ') = ''
)
)
UNION ALL
SELECT table_name, 'check_non_negative' AS rule, column_name, row_key FROM (
SELECT DISTINCT 'stock' AS table_name, 'quantity' AS column_name, coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, quantity
FROM stock WHERE op IN ('I','U') AND quantity < 0
)
UNION ALL
SELECT table_name, 'check_salary_range' AS rule, column_name, row_key FROM (
SELECT DISTINCT 'job_position' AS table_name, 'salary' AS column_name, coalesce(CAST(position_id AS VARCHAR), '') AS row_key, salary
FROM job_position WHERE salary NOT BETWEEN 10000 AND 200000
)
UNION ALL
SELECT table_name, 'check_min_age' AS rule, column_name, row_key FROM (
WITH e AS (
  SELECT *, CAST(strptime(birth_date, '%Y.%m.%d') AS DATE) AS born, CAST(changed_at AS DATE) AS as_of
  FROM employee
  WHERE op IN ('I','U') AND regexp_matches(birth_date, '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$')
    AND try_strptime(birth_date, '%Y.%m.%d') IS NOT NULL),
a AS (SELECT *, year(as_of) - year(born) AS d FROM e),
b AS (SELECT *, CAST(CASE WHEN as_of - to_years(CAST(d AS INTEGER)) < born THEN d - 1 ELSE d END AS INTEGER) AS age FROM a)
SELECT DISTINCT 'employee' AS table_name, 'birth_date' AS column_name, coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, age
FROM b WHERE age < 18
)
UNION ALL
SELECT table_name, 'check_shift_duration' AS rule, column_name, row_key FROM (
WITH s AS (SELECT *, (epoch_us(end_ts) + 30000000) // 60000000 - (epoch_us(begin_ts) + 30000000) // 60000000 AS minutes
           FROM work_shift WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL)
SELECT DISTINCT 'work_shift' AS table_name, CAST(NULL AS VARCHAR) AS column_name, coalesce(CAST(shift_id AS VARCHAR), '') AS row_key,
       CAST(minutes AS BIGINT) AS minutes
FROM s WHERE minutes NOT BETWEEN 480 AND 1440
)
UNION ALL
SELECT table_name, 'check_primary_key' AS rule, column_name, row_key FROM (
SELECT * FROM (
  SELECT 'product' AS table_name, CAST(NULL AS VARCHAR) AS column_name, CAST(product_id AS VARCHAR) AS row_key, count(*) AS rows
  FROM product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'warehouse', NULL, CAST(warehouse_id AS VARCHAR), count(*) FROM warehouse WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
  UNION ALL SELECT 'job_position', NULL, CAST(position_id AS VARCHAR), count(*) FROM job_position WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
  UNION ALL SELECT 'work_shift', NULL, CAST(shift_id AS VARCHAR), count(*) FROM work_shift WHERE shift_id IS NOT NULL GROUP BY shift_id HAVING count(*) > 1
  UNION ALL SELECT 'shift_assignment', NULL, CAST(employee_id AS VARCHAR) || '|' || CAST(shift_id AS VARCHAR), count(*)
  FROM shift_assignment WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL GROUP BY employee_id, shift_id HAVING count(*) > 1
)
)
UNION ALL
SELECT table_name, 'check_unique_names' AS rule, column_name, row_key FROM (
WITH p AS (SELECT *, lower(rtrim(product_name, ' ')) AS f FROM product WHERE product_name IS NOT NULL),
w AS (SELECT *, lower(rtrim(address, ' ')) AS f FROM warehouse WHERE address IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'product_name' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key
  FROM p WHERE f IN (SELECT f FROM p GROUP BY f HAVING count(*) > 1)
  UNION ALL
  SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM w WHERE f IN (SELECT f FROM w GROUP BY f HAVING count(*) > 1)
)
)
UNION ALL
SELECT table_name, 'check_foreign_keys' AS rule, column_name, row_key FROM (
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
)
UNION ALL
SELECT table_name, 'check_delete_restrict' AS rule, column_name, row_key FROM (
SELECT DISTINCT 'employee' AS table_name, CAST(NULL AS VARCHAR) AS column_name, coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, h.assignments
FROM employee e JOIN (SELECT employee_id, count(DISTINCT shift_id) AS assignments FROM shift_assignment
                      WHERE employee_id IS NOT NULL GROUP BY employee_id) h USING (employee_id)
WHERE e.op = 'D'
)
)
