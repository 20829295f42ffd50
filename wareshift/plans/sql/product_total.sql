-- Sum of current quantities per product row; NULL without stock.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
)
SELECT p.product_id, (SELECT CAST(sum(quantity) AS BIGINT) FROM cur WHERE cur.product_id = p.product_id) AS total
FROM product p
