-- Products passing every rule, measures rounded half up to two decimals.
WITH p AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS id_rows,
         count(*) OVER (PARTITION BY lower(rtrim(product_name, ' '))) AS name_rows
  FROM product)
SELECT product_id, product_name, CAST(round(weight, 2) AS DECIMAL(7,2)) AS weight,
       CAST(round(length, 2) AS DECIMAL(5,2)) AS length, CAST(round(height, 2) AS DECIMAL(5,2)) AS height,
       CAST(round(width, 2) AS DECIMAL(5,2)) AS width
FROM p
WHERE product_id IS NOT NULL AND id_rows = 1 AND product_name IS NOT NULL AND name_rows = 1
  AND rtrim(product_name, ' ') <> '' AND length(product_name) <= 50
  AND weight IS NOT NULL AND length IS NOT NULL AND height IS NOT NULL AND width IS NOT NULL
  AND abs(round(weight, 2)) < 100000 AND abs(round(length, 2)) < 1000 AND abs(round(height, 2)) < 1000
  AND abs(round(width, 2)) < 1000
  AND round(weight, 2) > 0 AND round(length, 2) > 0 AND round(height, 2) > 0 AND round(width, 2) > 0
