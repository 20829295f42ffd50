-- Current stock from valid counts and deletes, quantity as smallint.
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
valid AS (SELECT * FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND (
    op = 'D' OR (op IN ('I', 'U') AND warehouse_id IN (SELECT * FROM wh) AND product_id IN (SELECT * FROM pr)
                 AND quantity BETWEEN 0 AND 32767))),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                                      ORDER BY counted_at DESC, batch_id DESC, op DESC, quantity DESC NULLS LAST) AS rn FROM valid) WHERE rn = 1)
SELECT warehouse_id, product_id, CAST(quantity AS SMALLINT) AS quantity, counted_at FROM latest WHERE op <> 'D'
