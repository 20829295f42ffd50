-- Per warehouse row: pairs held with quantity above 0, their total quantity, weight and volume.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
),
held AS (SELECT c.warehouse_id, c.quantity, p.weight, p.length, p.height, p.width
         FROM cur c LEFT JOIN product p USING (product_id) WHERE c.quantity > 0),
agg AS (SELECT warehouse_id, count(*) AS products, sum(quantity) AS total_quantity,
               sum(quantity * CAST(weight AS DOUBLE)) AS total_weight,
               sum(quantity * CAST(length AS DOUBLE) * CAST(height AS DOUBLE) * CAST(width AS DOUBLE)) AS total_volume
        FROM held GROUP BY warehouse_id)
SELECT w.warehouse_id, CAST(coalesce(products, 0) AS BIGINT) AS products,
       CAST(coalesce(total_quantity, 0) AS BIGINT) AS total_quantity,
       coalesce(total_weight, 0.0) AS total_weight, coalesce(total_volume, 0.0) AS total_volume
FROM warehouse w LEFT JOIN agg USING (warehouse_id)
