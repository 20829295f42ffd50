-- Next shift of each shift at its warehouse, where it begins within 30 minutes.
WITH valid AS (
  SELECT * FROM (SELECT DISTINCT shift_id, warehouse_id,
                        (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
                        (epoch_us(end_ts) + 30000000) // 60000000 AS hi
                 FROM work_shift
                 WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), following AS (
  SELECT a.shift_id, b.shift_id AS next_shift_id, a.warehouse_id, b.lo - a.hi AS gap,
         rank() OVER (PARTITION BY a.shift_id, a.warehouse_id, a.lo, a.hi ORDER BY b.lo) AS place
  FROM valid a JOIN valid b ON a.warehouse_id = b.warehouse_id AND b.lo >= a.hi
)
SELECT shift_id, next_shift_id, warehouse_id, CAST(gap AS INTEGER) AS gap_minutes
FROM following WHERE place = 1 AND gap < 30
