-- Current stock under the lowest id of equally named products and warehouses.
WITH p AS (SELECT DISTINCT product_id AS id, lower(rtrim(product_name, ' ')) AS name FROM product WHERE product_id IS NOT NULL),
w AS (SELECT DISTINCT warehouse_id AS id, lower(rtrim(address, ' ')) AS name FROM warehouse WHERE warehouse_id IS NOT NULL),
one_p AS (SELECT id, min(name) AS name FROM p GROUP BY id HAVING count(*) = 1 AND regexp_matches(min(name), '[^\s\pZ]')),
one_w AS (SELECT id, min(name) AS name FROM w GROUP BY id HAVING count(*) = 1 AND regexp_matches(min(name), '[^\s\pZ]')),
kept_p AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept FROM one_p),
kept_w AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept FROM one_w),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                            ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn
                          FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1 AND op <> 'D')
SELECT coalesce(w.kept, s.warehouse_id) AS warehouse_id, coalesce(p.kept, s.product_id) AS product_id,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS merged_pairs
FROM latest s LEFT JOIN kept_w w ON w.id = s.warehouse_id LEFT JOIN kept_p p ON p.id = s.product_id
GROUP BY ALL
