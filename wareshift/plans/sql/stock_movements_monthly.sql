-- Stock counts and net change per pair and month (running quantity after every row).
WITH moves AS (
  SELECT *, CASE WHEN op = 'D' THEN 0 ELSE coalesce(quantity, 0) END AS after
  FROM (SELECT DISTINCT * FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
), changes AS (
  SELECT *, after - coalesce(lag(after) OVER (
      PARTITION BY warehouse_id, product_id ORDER BY counted_at, batch_id, op, quantity NULLS FIRST), 0) AS change
  FROM moves
)
SELECT warehouse_id, product_id, CAST(date_trunc('month', counted_at) AS DATE) AS month,
       count(*) FILTER (WHERE op IN ('I', 'U')) AS counts, CAST(sum(change) AS BIGINT) AS net_change
FROM changes GROUP BY ALL
