-- New valid shifts of the latest batch paired with every valid shift up to it that they meet.
WITH valid AS (
  SELECT DISTINCT shift_id, warehouse_id, batch_id, lo, hi FROM (
    SELECT shift_id, warehouse_id, batch_id,
           (epoch_us(begin_ts) + 30000000) // 60000000 AS lo, (epoch_us(end_ts) + 30000000) // 60000000 AS hi
    FROM work_shift WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), b AS (SELECT max(batch_id) AS b FROM work_shift)
SELECT DISTINCT n.shift_id, o.shift_id AS other_shift_id, n.warehouse_id
FROM valid n, valid o, b
WHERE n.batch_id = b.b AND o.batch_id <= b.b AND n.shift_id <> o.shift_id AND n.warehouse_id = o.warehouse_id
  AND n.lo <= o.hi AND o.lo <= n.hi
