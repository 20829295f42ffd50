-- Minutes per warehouse, month and position held at the shift's begin (span join).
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
), history AS (
  SELECT employee_id, changed_at AS valid_from, op, last_name, first_name, birth_date, hire_date, position_id,
         lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, batch_id) AS valid_to
  FROM (SELECT DISTINCT * FROM employee WHERE employee_id IS NOT NULL)
), placed AS (
  SELECT h.*, e.position_id, make_timestamp(lo * 60000000) AS begins
  FROM held h LEFT JOIN history e
    ON h.employee_id = e.employee_id AND e.op IN ('I', 'U') AND make_timestamp(lo * 60000000) >= e.valid_from
       AND (e.valid_to IS NULL OR make_timestamp(lo * 60000000) < e.valid_to)
)
SELECT warehouse_id, CAST(date_trunc('month', begins) AS DATE) AS month, position_id,
       count(DISTINCT employee_id) AS employees, CAST(sum(hi - lo) AS BIGINT) AS minutes
FROM placed GROUP BY ALL
