-- Rows that refer to each product, warehouse, position and shift (one subquery per row).
WITH pairs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id
                                              ORDER BY counted_at DESC, batch_id DESC, op DESC) AS rn
                 FROM stock WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
), staff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                              ORDER BY changed_at DESC, batch_id DESC, op DESC) AS rn
                 FROM employee WHERE employee_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
), site_shifts AS (SELECT DISTINCT warehouse_id, shift_id FROM work_shift),
crews AS (SELECT DISTINCT employee_id, shift_id FROM shift_assignment),
counts AS (
  SELECT DISTINCT 'product' AS table_name, product_id AS row_id,
         (SELECT count(*) FROM pairs s WHERE s.product_id = p.product_id) AS reference_count FROM product p
  UNION ALL
  SELECT DISTINCT 'warehouse', warehouse_id,
         (SELECT count(*) FROM pairs s WHERE s.warehouse_id = w.warehouse_id)
         + (SELECT count(*) FROM site_shifts s WHERE s.warehouse_id = w.warehouse_id) FROM warehouse w
  UNION ALL
  SELECT DISTINCT 'job_position', position_id,
         (SELECT count(*) FROM staff s WHERE s.position_id = j.position_id) FROM job_position j
  UNION ALL
  SELECT DISTINCT 'work_shift', shift_id,
         (SELECT count(*) FROM crews c WHERE c.shift_id = k.shift_id) FROM work_shift k
)
SELECT table_name, row_id, reference_count, reference_count = 0 AS deleted FROM counts
