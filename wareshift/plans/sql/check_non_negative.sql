-- Stock counts below zero.
SELECT DISTINCT 'stock' AS table_name, 'quantity' AS column_name, coalesce(CAST(warehouse_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') || '|' || coalesce(strftime(counted_at, '%Y-%m-%d %H:%M:%S'), '') AS row_key, quantity
FROM stock WHERE op IN ('I','U') AND quantity < 0
