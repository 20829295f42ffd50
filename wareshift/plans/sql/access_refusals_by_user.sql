-- Refused requests per user with the first and last refusal.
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
), mem AS (SELECT DISTINCT lower(rtrim(user_name, ' ')) AS user_name, lower(trim(role_name)) AS role_name FROM role_member), uperm AS (
  SELECT m.user_name, c.schema_name, c.object_name, c.column_name, c.action,
         bool_or(c.effect = 'grant') AND NOT bool_or(c.effect = 'deny') AS allowed
  FROM cov c JOIN mem m USING (role_name) GROUP BY ALL
), req AS (
  SELECT request_id, logged_at, lower(rtrim(user_name, ' ')) AS user_name,
         upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
         lower(trim(schema_name)) AS schema_name, lower(trim(object_name)) AS object_name,
         lower(trim(column_name)) AS column_name
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at, user_name, action, schema_name, object_name, column_name) AS rn
        FROM access_log WHERE request_id IS NOT NULL) WHERE rn = 1
),
needed AS (
  SELECT r.request_id, r.column_name AS need_col FROM req r WHERE r.column_name IS NOT NULL
  UNION ALL
  SELECT r.request_id, c.column_name FROM req r JOIN (SELECT DISTINCT schema_name, object_name, column_name FROM cells WHERE kind = 'table') c
    ON r.column_name IS NULL AND c.schema_name = r.schema_name AND c.object_name = r.object_name
  UNION ALL
  SELECT r.request_id, NULL FROM req r JOIN (SELECT DISTINCT schema_name, object_name FROM cells WHERE kind <> 'table') c
    ON r.column_name IS NULL AND c.schema_name = r.schema_name AND c.object_name = r.object_name
),
checked AS (
  SELECT n.request_id, p.allowed FROM needed n JOIN req r USING (request_id)
  LEFT JOIN uperm p ON p.user_name = r.user_name AND p.schema_name = r.schema_name AND p.object_name = r.object_name
       AND p.column_name IS NOT DISTINCT FROM n.need_col AND p.action = r.action
),
verdicts AS (
  SELECT request_id, CASE WHEN bool_or(allowed = false) THEN 'denied'
                          WHEN count(*) = count(allowed) AND bool_and(allowed) THEN 'allowed'
                          ELSE 'no_grant' END AS verdict
  FROM checked GROUP BY request_id
),
judged AS (
  SELECT r.*, coalesce(v.verdict, 'no_grant') AS verdict FROM req r LEFT JOIN verdicts v USING (request_id)
)
SELECT user_name, count(DISTINCT request_id) FILTER (WHERE verdict = 'denied') AS denied,
       count(DISTINCT request_id) FILTER (WHERE verdict = 'no_grant') AS no_grant,
       min(logged_at) AS first_refused, max(logged_at) AS last_refused
FROM judged WHERE verdict <> 'allowed' GROUP BY user_name
