-- Per warehouse and month: valid shifts, assignments to them, distinct people.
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
),
s AS (SELECT shift_id, warehouse_id, CAST(date_trunc('month', begin_ts) AS DATE) AS month FROM valid),
b AS (SELECT warehouse_id, month, count(*) AS shifts FROM s GROUP BY 1, 2),
x AS (SELECT warehouse_id, month, count(*) AS assignments, count(DISTINCT employee_id) AS employees
      FROM asg JOIN s USING (shift_id) GROUP BY 1, 2)
SELECT b.warehouse_id, b.month, b.shifts, coalesce(x.assignments, 0) AS assignments, coalesce(x.employees, 0) AS employees
FROM b LEFT JOIN x USING (warehouse_id, month)
