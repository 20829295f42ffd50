-- Gaps of at least 720 minutes between merged blocks of a warehouse's shifts.
WITH valid AS (
  SELECT DISTINCT shift_id, warehouse_id, lo, hi, hi - lo AS minutes,
         make_timestamp(lo * 60000000) AS begin_ts, make_timestamp(hi * 60000000) AS end_ts
  FROM (SELECT DISTINCT shift_id, warehouse_id,
               (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
               (epoch_us(end_ts) + 30000000) // 60000000 AS hi
        FROM work_shift
        WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
),
o AS (SELECT warehouse_id, lo, hi,
             max(hi) OVER (PARTITION BY warehouse_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM valid)
SELECT warehouse_id, make_timestamp(reach * 60000000) AS gap_start, make_timestamp(lo * 60000000) AS gap_end,
       CAST(lo - reach AS BIGINT) AS gap_minutes
FROM o WHERE reach IS NOT NULL AND lo - reach >= 720
