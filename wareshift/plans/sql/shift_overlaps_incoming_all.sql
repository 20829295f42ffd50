-- Overlapping shifts under the batch that delivered the later one (plain self join).
WITH valid AS (
  SELECT * FROM (SELECT DISTINCT shift_id, warehouse_id, batch_id,
                        (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
                        (epoch_us(end_ts) + 30000000) // 60000000 AS hi
                 FROM work_shift
                 WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
)
SELECT n.batch_id, n.shift_id, o.shift_id AS other_shift_id, n.warehouse_id
FROM valid n JOIN valid o ON n.warehouse_id = o.warehouse_id AND n.shift_id <> o.shift_id
  AND o.batch_id <= n.batch_id AND n.lo <= o.hi AND o.lo <= n.hi
