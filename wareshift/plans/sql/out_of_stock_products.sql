-- Products whose total is NULL (no stock) or at most 0.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
),
t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total FROM cur GROUP BY product_id)
SELECT p.product_id, p.product_name, t.total,
       CASE WHEN t.total IS NULL THEN 'no_stock' ELSE 'zero_total' END AS reason
FROM product p LEFT JOIN t USING (product_id)
WHERE t.total IS NULL OR t.total <= 0
