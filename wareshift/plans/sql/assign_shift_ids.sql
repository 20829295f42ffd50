-- New shift ids: one running number over load batches and old ids.
WITH shifts AS (SELECT shift_id, min(batch_id) AS batch_id FROM work_shift WHERE shift_id IS NOT NULL GROUP BY 1)
SELECT shift_id, batch_id, row_number() OVER (ORDER BY batch_id, shift_id) AS new_shift_id FROM shifts
