-- Staff who could take an unassigned shift, with their least rest (every pair compared).
WITH valid AS (
  SELECT * FROM (SELECT DISTINCT shift_id, warehouse_id,
                        (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
                        (epoch_us(end_ts) + 30000000) // 60000000 AS hi
                 FROM work_shift
                 WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), held AS (
  SELECT DISTINCT employee_id, shift_id, warehouse_id, lo, hi
  FROM shift_assignment JOIN valid USING (shift_id) WHERE employee_id IS NOT NULL
), present AS (
  SELECT employee_id FROM (SELECT employee_id, op, row_number() OVER (
      PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn FROM employee)
  WHERE rn = 1 AND op <> 'D'
), staff AS (SELECT DISTINCT employee_id, warehouse_id FROM held JOIN present USING (employee_id)),
unfilled AS (
  SELECT * FROM valid v WHERE NOT EXISTS (
    SELECT 1 FROM shift_assignment a WHERE a.shift_id = v.shift_id AND a.employee_id IS NOT NULL)
)
SELECT u.shift_id, s.employee_id, u.warehouse_id,
       CAST(min(greatest(u.lo - h.hi, h.lo - u.hi)) AS INTEGER) AS rest_minutes
FROM unfilled u JOIN staff s USING (warehouse_id) JOIN held h ON h.employee_id = s.employee_id
GROUP BY ALL HAVING min(greatest(u.lo - h.hi, h.lo - u.hi)) >= 480
