-- Most people at work at once per warehouse (a count of people for every begin and end).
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
), moments AS (
  SELECT warehouse_id, lo AS minute FROM held UNION SELECT warehouse_id, hi FROM held
), counts AS (
  SELECT m.warehouse_id, m.minute, count(DISTINCT h.employee_id) AS people
  FROM moments m LEFT JOIN held h ON h.warehouse_id = m.warehouse_id AND h.lo <= m.minute AND m.minute < h.hi
  GROUP BY ALL
), peaks AS (
  SELECT warehouse_id, people, min(minute) AS start FROM counts c
  WHERE people = (SELECT max(people) FROM counts o WHERE o.warehouse_id = c.warehouse_id) GROUP BY ALL
)
SELECT p.warehouse_id, p.people, make_timestamp(p.start * 60000000) AS peak_start,
       make_timestamp(min(c.minute) * 60000000) AS peak_end
FROM peaks p JOIN counts c ON c.warehouse_id = p.warehouse_id AND c.minute > p.start AND c.people < p.people
GROUP BY p.warehouse_id, p.people, p.start
