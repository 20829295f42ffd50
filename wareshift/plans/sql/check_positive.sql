-- Product measures that are 0 or less once rounded half up to two decimals.
SELECT DISTINCT 'product' AS table_name, c AS column_name, coalesce(CAST(product_id AS VARCHAR), '') AS row_key
FROM product, (VALUES ('weight'), ('length'), ('height'), ('width')) v(c)
WHERE round(CASE c WHEN 'weight' THEN weight WHEN 'length' THEN length WHEN 'height' THEN height ELSE width END, 2) <= 0
