-- Every warehouse row with every product row and its current quantity, 0 when absent.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
)
SELECT w.warehouse_id, p.product_id, p.product_name, w.address,
       CAST(coalesce(c.quantity, 0) AS INTEGER) AS quantity
FROM warehouse w CROSS JOIN product p
LEFT JOIN cur c ON c.warehouse_id = w.warehouse_id AND c.product_id = p.product_id
