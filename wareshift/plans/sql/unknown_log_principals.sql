-- Log users not in the membership list and log objects not in the catalogue.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM access_log WHERE request_id IS NOT NULL ORDER BY request_id, logged_at)
SELECT 'user' AS kind, lower(rtrim(user_name, ' ')) AS name, count(DISTINCT request_id) AS requests, min(logged_at) AS first_seen
FROM req WHERE lower(rtrim(user_name, ' ')) NOT IN (SELECT lower(rtrim(user_name, ' ')) FROM role_member)
GROUP BY 2
UNION ALL
SELECT 'object', lower(schema_name) || '.' || lower(object_name), count(DISTINCT request_id), min(logged_at)
FROM req WHERE lower(schema_name) || '.' || lower(object_name) NOT IN (SELECT lower(schema_name) || '.' || lower(object_name) FROM db_object)
GROUP BY 2
