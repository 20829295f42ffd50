-- One row per request: first copy, action trimmed and upper-cased, user without trailing spaces.
SELECT request_id, logged_at, CAST(logged_at AS DATE) AS log_date, rtrim(user_name, ' ') AS user_name,
       upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, schema_name, object_name, column_name
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at, user_name, action, schema_name, object_name, column_name) AS rn
      FROM access_log WHERE request_id IS NOT NULL) WHERE rn = 1
