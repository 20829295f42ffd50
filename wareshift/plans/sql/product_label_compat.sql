-- The label cut to five characters, totals longer than five digits written '*'.
WITH cur AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                 ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
    FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
),
t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total FROM cur GROUP BY product_id)
SELECT p.product_id,
       substring(p.product_name || ': ' ||
                 CASE WHEN length(CAST(t.total AS VARCHAR)) > 5 THEN '*' ELSE CAST(t.total AS VARCHAR) END, 1, 5) AS label
FROM product p LEFT JOIN t USING (product_id)
