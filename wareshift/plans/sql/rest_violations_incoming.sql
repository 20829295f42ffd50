-- New assignments of the latest batch with each held shift of the employee closer than 480 minutes.
WITH valid AS (
  SELECT DISTINCT shift_id, lo, hi FROM (
    SELECT shift_id, (epoch_us(begin_ts) + 30000000) // 60000000 AS lo, (epoch_us(end_ts) + 30000000) // 60000000 AS hi
    FROM work_shift WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), b AS (SELECT max(batch_id) AS b FROM shift_assignment),
rows AS (SELECT * FROM shift_assignment WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL),
new AS (SELECT DISTINCT r.employee_id, r.shift_id, v.lo, v.hi FROM rows r, b, valid v WHERE r.batch_id = b.b AND v.shift_id = r.shift_id),
held AS (SELECT DISTINCT r.employee_id, r.shift_id, v.lo, v.hi FROM rows r, b, valid v WHERE r.batch_id <= b.b AND v.shift_id = r.shift_id)
SELECT DISTINCT n.employee_id, n.shift_id, h.shift_id AS other_shift_id,
       CAST(greatest(h.lo - n.hi, n.lo - h.hi) AS INTEGER) AS rest_minutes
FROM new n JOIN held h ON n.employee_id = h.employee_id AND n.shift_id <> h.shift_id
WHERE greatest(h.lo - n.hi, n.lo - h.hi) < 480
