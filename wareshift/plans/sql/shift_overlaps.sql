-- Pairs of valid shifts at one warehouse whose closed intervals meet (plain self join).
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
SELECT DISTINCT a.shift_id, b.shift_id AS other_shift_id, a.warehouse_id
FROM valid a JOIN valid b ON a.warehouse_id = b.warehouse_id AND a.shift_id < b.shift_id
WHERE a.lo <= b.hi AND b.lo <= a.hi
