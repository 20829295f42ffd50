-- Minutes of each day inside the union of a warehouse's shifts, and shifts begun that day.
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
minutes AS (SELECT DISTINCT warehouse_id, m FROM valid, range(lo, hi) t(m)),
cov AS (SELECT warehouse_id, m // 1440 AS d, count(*) AS covered FROM minutes GROUP BY 1, 2),
beg AS (SELECT warehouse_id, lo // 1440 AS d, count(*) AS begun FROM valid GROUP BY 1, 2)
SELECT coalesce(cov.warehouse_id, beg.warehouse_id) AS warehouse_id,
       CAST(DATE '1970-01-01' + CAST(coalesce(cov.d, beg.d) AS INTEGER) AS DATE) AS day,
       CAST(coalesce(covered, 0) AS INTEGER) AS covered_minutes, CAST(coalesce(begun, 0) AS INTEGER) AS shifts_begun
FROM cov FULL JOIN beg ON cov.warehouse_id = beg.warehouse_id AND cov.d = beg.d
