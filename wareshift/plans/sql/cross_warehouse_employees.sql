-- Employees whose valid shifts lie at two or more warehouses.
WITH valid AS (
  SELECT DISTINCT shift_id, warehouse_id, lo, hi, hi - lo AS minutes,
         make_timestamp(lo * 60000000) AS begin_ts, make_timestamp(hi * 60000000) AS end_ts
  FROM (SELECT DISTINCT shift_id, warehouse_id,
               (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
               (epoch_us(end_ts) + 30000000) // 60000000 AS hi
        FROM work_shift
        WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), asg AS (
  SELECT DISTINCT employee_id, shift_id FROM shift_assignment
  WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL
)
SELECT a.employee_id, count(DISTINCT v.warehouse_id) AS warehouses, count(*) AS shifts
FROM asg a JOIN valid v USING (shift_id) GROUP BY 1 HAVING count(DISTINCT v.warehouse_id) >= 2
