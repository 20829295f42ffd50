-- Warehouses with a unique id and a unique, non-blank address of at most 255 characters.
WITH w AS (
  SELECT *, count(*) OVER (PARTITION BY warehouse_id) AS id_rows,
         count(*) OVER (PARTITION BY lower(rtrim(address, ' '))) AS name_rows
  FROM warehouse)
SELECT warehouse_id, address FROM w
WHERE warehouse_id IS NOT NULL AND id_rows = 1 AND address IS NOT NULL AND name_rows = 1
  AND rtrim(address, ' ') <> '' AND length(address) <= 255
