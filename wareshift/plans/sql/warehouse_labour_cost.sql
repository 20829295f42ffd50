-- Salaries per warehouse and month, split by minutes worked.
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
  SELECT h.employee_id, h.warehouse_id, hi - lo AS minutes, e.position_id,
         CAST(date_trunc('month', make_timestamp(lo * 60000000)) AS DATE) AS month
  FROM held h LEFT JOIN history e
    ON h.employee_id = e.employee_id AND e.op IN ('I', 'U') AND make_timestamp(lo * 60000000) >= e.valid_from
       AND (e.valid_to IS NULL OR make_timestamp(lo * 60000000) < e.valid_to)
), salaries AS (SELECT position_id, max(CAST(salary AS DOUBLE)) AS salary FROM job_position GROUP BY ALL)
SELECT warehouse_id, month, CAST(sum(minutes) AS BIGINT) AS minutes,
       CAST(coalesce(sum(minutes) FILTER (salary IS NULL), 0) AS BIGINT) AS unpriced_minutes,
       coalesce(sum(salary * minutes / month_minutes), 0) AS cost
FROM (SELECT *, sum(minutes) OVER (PARTITION BY employee_id, month) AS month_minutes FROM placed)
LEFT JOIN salaries USING (position_id) GROUP BY ALL
