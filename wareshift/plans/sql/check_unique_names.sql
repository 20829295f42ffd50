-- Rows whose name or address repeats another row's, ignoring case and trailing spaces.
WITH p AS (SELECT *, lower(rtrim(product_name, ' ')) AS f FROM product WHERE product_name IS NOT NULL),
w AS (SELECT *, lower(rtrim(address, ' ')) AS f FROM warehouse WHERE address IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'product' AS table_name, 'product_name' AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key
  FROM p WHERE f IN (SELECT f FROM p GROUP BY f HAVING count(*) > 1)
  UNION ALL
  SELECT 'warehouse', 'address', coalesce(CAST(warehouse_id AS VARCHAR), '') FROM w WHERE f IN (SELECT f FROM w GROUP BY f HAVING count(*) > 1)
)
