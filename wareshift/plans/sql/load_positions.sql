-- Positions with a unique id, a valid or missing name and a salary in range or missing.
WITH pos AS (
  SELECT position_id, position_name, CAST(salary AS DECIMAL(9,2)) AS salary FROM (
    SELECT *, count(*) OVER (PARTITION BY position_id) AS id_rows FROM job_position)
  WHERE position_id IS NOT NULL AND id_rows = 1
    AND (position_name IS NULL OR (rtrim(position_name, ' ') <> '' AND length(position_name) <= 50))
    AND (salary IS NULL OR salary BETWEEN 10000 AND 200000))
SELECT * FROM pos
