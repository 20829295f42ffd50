-- Each employee's least rest over all pairs of their valid shifts, ties to the smallest ids.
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
m AS (SELECT DISTINCT a.employee_id, v.shift_id, v.lo, v.hi FROM asg a JOIN valid v USING (shift_id)),
p AS (SELECT x.employee_id, x.shift_id, y.shift_id AS other_shift_id, greatest(y.lo - x.hi, x.lo - y.hi) AS r
      FROM m x JOIN m y ON x.employee_id = y.employee_id AND x.shift_id < y.shift_id)
SELECT employee_id, CAST(r AS BIGINT) AS min_rest_minutes, shift_id, other_shift_id FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY r, shift_id, other_shift_id) AS rn FROM p)
WHERE rn = 1
