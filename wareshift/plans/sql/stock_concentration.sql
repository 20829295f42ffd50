-- Per stocked product: the warehouse holding most of it (ties to the lower id) and its share.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
),
held AS (SELECT * FROM cur WHERE quantity > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY quantity DESC, warehouse_id) AS rn,
                  count(*) OVER (PARTITION BY product_id) AS warehouses,
                  sum(quantity) OVER (PARTITION BY product_id) AS total
           FROM held)
SELECT product_id, warehouses, CAST(total AS BIGINT) AS total, warehouse_id AS top_warehouse_id,
       quantity AS top_quantity, quantity / CAST(total AS DOUBLE) AS top_share
FROM ranked WHERE rn = 1
