-- Valid shifts of each present employee, one row per assignment.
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
), emp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn
    FROM employee WHERE employee_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
)
SELECT a.employee_id, v.shift_id, v.begin_ts, v.end_ts, v.warehouse_id
FROM asg a JOIN valid v USING (shift_id) WHERE a.employee_id IN (SELECT employee_id FROM emp)
