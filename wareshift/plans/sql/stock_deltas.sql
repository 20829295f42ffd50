-- Each I/U count with the previous count of its pair (NULL after a delete) and the change.
WITH rows AS (SELECT DISTINCT warehouse_id, product_id, counted_at, batch_id, op, quantity FROM stock
              WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL),
lagged AS (SELECT *, lag(op) OVER w AS prev_op, lag(quantity) OVER w AS prev_q FROM rows
           WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY counted_at, batch_id))
SELECT warehouse_id, product_id, counted_at, quantity,
       CASE WHEN prev_op <> 'D' THEN prev_q END AS prev_quantity,
       CAST(coalesce(quantity, 0) AS BIGINT) - CAST(coalesce(CASE WHEN prev_op <> 'D' THEN prev_q END, 0) AS BIGINT) AS delta
FROM lagged WHERE op IN ('I', 'U')
