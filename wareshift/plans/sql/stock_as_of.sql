-- Current stock computed only from counts made at or before 2024-01-01 00:00:00.
WITH stock_then AS (SELECT * FROM stock WHERE counted_at <= TIMESTAMP '2024-01-01 00:00:00'),
cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock_then WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D')
SELECT * FROM cur
