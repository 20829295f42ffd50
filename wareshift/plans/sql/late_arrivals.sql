-- Per table and batch: distinct rows, rows delivered after their event's date, most days late.
WITH s AS (SELECT DISTINCT * FROM stock), e AS (SELECT DISTINCT * FROM employee), w AS (SELECT DISTINCT * FROM work_shift),
x AS (
  SELECT 'stock' AS table_name, batch_id, date_diff('day', CAST(counted_at AS DATE), strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE) AS days FROM s
  UNION ALL SELECT 'employee', batch_id, date_diff('day', CAST(changed_at AS DATE), strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE) FROM e
  UNION ALL SELECT 'work_shift', batch_id, date_diff('day', CAST(end_ts AS DATE), strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE) FROM w)
SELECT table_name, batch_id, count(*) AS rows, count(*) FILTER (WHERE days > 0) AS late,
       CAST(coalesce(max(days) FILTER (WHERE days > 0), 0) AS INTEGER) AS max_days_late
FROM x GROUP BY table_name, batch_id
