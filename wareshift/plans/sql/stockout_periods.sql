-- Periods without stock at any warehouse: the running stock of every product, from valid counts.
WITH wh AS (SELECT warehouse_id FROM (SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS id_rows,
                   count(*) OVER (PARTITION BY lower(rtrim(address, ' '))) AS name_rows FROM warehouse)
            WHERE warehouse_id IS NOT NULL AND id_rows = 1 AND address IS NOT NULL AND name_rows = 1
              AND rtrim(address, ' ') <> '' AND length(address) <= 255),
pr AS (SELECT product_id FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS id_rows,
                   count(*) OVER (PARTITION BY lower(rtrim(product_name, ' '))) AS name_rows FROM product)
       WHERE product_id IS NOT NULL AND id_rows = 1 AND product_name IS NOT NULL AND name_rows = 1
         AND rtrim(product_name, ' ') <> '' AND length(product_name) <= 50
         AND weight IS NOT NULL AND length IS NOT NULL AND height IS NOT NULL AND width IS NOT NULL
         AND abs(round(weight, 2)) < 100000 AND abs(round(length, 2)) < 1000 AND abs(round(height, 2)) < 1000
         AND abs(round(width, 2)) < 1000
         AND round(weight, 2) > 0 AND round(length, 2) > 0 AND round(height, 2) > 0 AND round(width, 2) > 0),
valid AS (SELECT DISTINCT * FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND (
    op = 'D' OR (op IN ('I', 'U') AND warehouse_id IN (SELECT * FROM wh) AND product_id IN (SELECT * FROM pr)
                 AND quantity BETWEEN 0 AND 32767))),
held AS (SELECT *, CASE WHEN op = 'D' THEN 0 ELSE quantity END AS q FROM valid),
changes AS (SELECT *, q - lag(q, 1, 0) OVER (PARTITION BY warehouse_id, product_id
                                             ORDER BY counted_at, batch_id, op, quantity NULLS FIRST) AS change FROM held),
stocks AS (SELECT product_id, counted_at, sum(sum(change)) OVER (PARTITION BY product_id ORDER BY counted_at) AS q
           FROM changes GROUP BY product_id, counted_at),
since AS (SELECT s.* FROM stocks s JOIN (SELECT product_id, min(counted_at) AS first FROM valid WHERE op <> 'D' GROUP BY ALL) f
          ON s.product_id = f.product_id AND s.counted_at >= f.first)
SELECT product_id, min(counted_at) AS out_from, out_to FROM (
  SELECT product_id, counted_at, (SELECT min(b.counted_at) FROM since b WHERE b.product_id = a.product_id
                                  AND b.counted_at > a.counted_at AND b.q > 0) AS out_to
  FROM since a WHERE q = 0)
GROUP BY product_id, out_to
