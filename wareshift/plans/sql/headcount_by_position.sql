-- Headcount and salary bill per listed or held position.
WITH emp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, batch_id DESC) AS rn
    FROM employee WHERE employee_id IS NOT NULL)
  WHERE rn = 1 AND op <> 'D'
),
c AS (SELECT position_id, count(*) AS headcount FROM emp WHERE position_id IS NOT NULL GROUP BY position_id)
SELECT coalesce(p.position_id, c.position_id) AS position_id, p.position_name, p.salary,
       CAST(coalesce(c.headcount, 0) AS BIGINT) AS headcount,
       CAST(p.salary * coalesce(c.headcount, 0) AS DECIMAL(21,2)) AS payroll
FROM (SELECT * FROM job_position WHERE position_id IS NOT NULL) p FULL JOIN c ON p.position_id = c.position_id
