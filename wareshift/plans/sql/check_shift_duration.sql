-- Shifts whose rounded length is not 480 to 1,440 minutes.
WITH s AS (SELECT *, (epoch_us(end_ts) + 30000000) // 60000000 - (epoch_us(begin_ts) + 30000000) // 60000000 AS minutes
           FROM work_shift WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL)
SELECT DISTINCT 'work_shift' AS table_name, CAST(NULL AS VARCHAR) AS column_name, coalesce(CAST(shift_id AS VARCHAR), '') AS row_key,
       CAST(minutes AS BIGINT) AS minutes
FROM s WHERE minutes NOT BETWEEN 480 AND 1440
