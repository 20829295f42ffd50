-- Distinct employees per valid shift, 0 when nobody is assigned.
WITH valid AS (
  SELECT DISTINCT shift_id, warehouse_id, lo, hi, hi - lo AS minutes,
         make_timestamp(lo * 60000000) AS begin_ts, make_timestamp(hi * 60000000) AS end_ts
  FROM (SELECT DISTINCT shift_id, warehouse_id,
               (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
               (epoch_us(end_ts) + 30000000) // 60000000 AS hi
        FROM work_shift
        WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
)
SELECT v.shift_id, v.warehouse_id, v.begin_ts,
       (SELECT count(DISTINCT employee_id) FROM shift_assignment s WHERE s.shift_id = v.shift_id) AS crew
FROM (SELECT DISTINCT shift_id, warehouse_id, begin_ts FROM valid) v
