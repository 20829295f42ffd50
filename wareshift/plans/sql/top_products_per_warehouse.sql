-- The ten largest current quantities per warehouse, ties to the lower product id.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
)
SELECT warehouse_id, CAST(rank AS INTEGER) AS rank, product_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY quantity DESC, product_id) AS rank
  FROM cur WHERE quantity IS NOT NULL)
WHERE rank <= 10
