-- Longest run of consecutive days with a shift begin, ties to the earliest start.
WITH valid AS (
  SELECT DISTINCT shift_id, warehouse_id, lo, hi, hi - lo AS minutes,
         make_timestamp(lo * 60000000) AS begin_ts, make_timestamp(hi * 60000000) AS end_ts
  FROM (SELECT DISTINCT shift_id, warehouse_id,
               (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
               (epoch_us(end_ts) + 30000000) // 60000000 AS hi
        FROM work_shift
        WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440
), asg AS (
  SELECT DISTINCT employee_id, shift_id FROM shift_assignment
  WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL
),
d AS (SELECT DISTINCT a.employee_id, CAST(v.begin_ts AS DATE) AS day FROM asg a JOIN valid v USING (shift_id)),
g AS (SELECT employee_id, day, day - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT employee_id, count(*) AS days, min(day) AS streak_start FROM g GROUP BY employee_id, grp)
SELECT employee_id, CAST(days AS INTEGER) AS days, streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY days DESC, streak_start) AS rn FROM s)
WHERE rn = 1
