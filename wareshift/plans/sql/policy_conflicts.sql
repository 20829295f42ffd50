-- Cells a role is both granted and denied.
WITH cells AS (
  SELECT DISTINCT lower(trim(schema_name)) AS schema_name, lower(trim(object_name)) AS object_name,
         CASE WHEN lower(trim(kind)) = 'table' THEN lower(trim(column_name)) END AS column_name,
         a.action, lower(trim(kind)) AS kind
  FROM db_object, (VALUES ('SELECT'), ('INSERT'), ('UPDATE'), ('DELETE'), ('EXECUTE')) a(action)
  WHERE (lower(trim(kind)) = 'table' AND a.action IN ('SELECT','INSERT','UPDATE','DELETE') AND column_name IS NOT NULL)
     OR (lower(trim(kind)) = 'table_function' AND a.action = 'SELECT')
     OR (lower(trim(kind)) = 'scalar_function' AND a.action = 'EXECUTE')
),
rules AS (
  SELECT DISTINCT lower(trim(role_name)) AS role_name, lower(trim(effect)) AS effect, upper(trim(action)) AS action,
         lower(trim(schema_name)) AS r_schema, lower(trim(object_name)) AS r_object, lower(trim(column_name)) AS r_column
  FROM access_rule
),
cov AS (
  SELECT r.role_name, r.effect, c.* FROM rules r JOIN cells c
    ON r.action = c.action AND r.r_schema = c.schema_name
   AND (r.r_object IS NULL OR r.r_object = c.object_name) AND (r.r_column IS NULL OR r.r_column = c.column_name)
)
SELECT role_name, schema_name, object_name, column_name, action,
       count(*) FILTER (WHERE effect = 'grant') AS grants, count(*) FILTER (WHERE effect = 'deny') AS denies
FROM cov GROUP BY role_name, schema_name, object_name, column_name, action
HAVING count(*) FILTER (WHERE effect = 'grant') > 0 AND count(*) FILTER (WHERE effect = 'deny') > 0
