-- Current stock per pair, product, warehouse and overall.
WITH latest AS (
  SELECT warehouse_id, product_id, arg_max(op, o) AS op, arg_max(coalesce(quantity, -1000000), o) AS quantity
  FROM (SELECT *, row(counted_at, batch_id, op, coalesce(quantity, -1000000)) AS o FROM stock
        WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL) GROUP BY ALL
), held AS (SELECT warehouse_id, product_id, nullif(quantity, -1000000) AS quantity FROM latest WHERE op <> 'D')
SELECT 'pair' AS level, warehouse_id, product_id, count(*) AS pairs, CAST(sum(quantity) AS BIGINT) AS quantity
FROM held GROUP BY ALL
UNION ALL SELECT 'warehouse', warehouse_id, NULL, count(*), sum(quantity) FROM held GROUP BY warehouse_id
UNION ALL SELECT 'product', NULL, product_id, count(*), sum(quantity) FROM held GROUP BY product_id
UNION ALL SELECT 'all', NULL, NULL, count(*), sum(quantity) FROM held
