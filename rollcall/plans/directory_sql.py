"""Reference SQL (DuckDB dialect) for the jobs in ``directory``."""

ACTIVE_DIRECTORY = """
SELECT id, email, login, upn, terminated_at FROM identities
WHERE cloud_status = 1 AND status_code = 1 AND cloud_object_id IS NOT NULL
"""

DIRECTORY_CENSUS = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE terminated_at IS NULL) AS BIGINT) AS active,
       CAST(count(terminated_at) AS BIGINT) AS terminated
FROM identities
"""

SAMPLE_DIRECTORY = """
SELECT id, email, login, job_title, terminated_at FROM identities ORDER BY id LIMIT 5
"""

DIRECTORY_KEY_COLLISIONS = """
SELECT key_type, key_value, CAST(count(*) AS BIGINT) AS holders, list_sort(list(id)) AS ids FROM (
  SELECT 'email' AS key_type, email AS key_value, id FROM identities
  UNION ALL SELECT 'login', login, id FROM identities)
WHERE key_value IS NOT NULL GROUP BY key_type, key_value HAVING count(*) >= 2
"""

# The older export mapped to the directory's columns.
LEGACY_CONFORMED = """
SELECT id, email, login, upn, full_name, first_name, last_name, national_id, job_title,
       CAST(hired_on AS TIMESTAMP) AS hired_at, CAST(terminated_on AS TIMESTAMP) AS terminated_at,
       position_code, unit_code, manager_code, CAST(legacy_user_code AS BIGINT) AS legacy_user_code,
       CAST(legacy_manager_code AS BIGINT) AS legacy_manager_code, CAST(status_code AS BIGINT) AS status_code,
       cloud_status, CASE WHEN is_admin IS NULL THEN NULL ELSE is_admin <> 0 END AS is_admin,
       CASE WHEN is_unit IS NULL THEN NULL ELSE is_unit <> 0 END AS is_unit,
       CASE WHEN must_log_time IS NULL THEN NULL ELSE must_log_time <> 0 END AS must_log_time, cloud_object_id
FROM legacy_identities
"""

LOAD_SNAPSHOT = LEGACY_CONFORMED

CONFORM_SCHEMA = f"""
SELECT 'current' AS source, id, email, login, upn, full_name, first_name, last_name, national_id, job_title,
       hired_at, terminated_at, position_code, unit_code, manager_code, legacy_user_code, legacy_manager_code,
       status_code, cloud_status, is_admin, is_unit, must_log_time, cloud_object_id FROM identities
UNION ALL
SELECT 'legacy' AS source, * FROM ({LEGACY_CONFORMED})
"""

DIRECTORY_SNAPSHOT_DIFF = """
WITH j AS (
  SELECT coalesce(o.id, n.id) AS id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
         [x FOR x IN [CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
                      CASE WHEN o.login IS DISTINCT FROM n.login THEN 'login' END,
                      CASE WHEN o.terminated_on IS DISTINCT FROM CAST(n.terminated_at AS DATE) THEN 'terminated' END]
          IF x IS NOT NULL] AS diffs
  FROM legacy_identities o FULL OUTER JOIN identities n ON o.id = n.id)
SELECT id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j WHERE NOT (in_old AND in_new) OR len(diffs) > 0
"""

MANAGER_CHAIN = """
WITH RECURSIVE holders AS (
  SELECT position_code, min(id) AS holder FROM identities WHERE position_code IS NOT NULL GROUP BY position_code),
link AS (
  SELECT i.id, i.position_code,
         CASE WHEN i.manager_code IS NULL OR i.manager_code = 0 OR h.holder IS NULL
                   OR i.manager_code = i.position_code THEN NULL ELSE h.holder END AS parent
  FROM identities i LEFT JOIN holders h ON h.position_code = i.manager_code),
walk AS (
  SELECT id AS start, id AS node, 0 AS steps FROM link
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1 FROM walk w JOIN link l ON l.id = w.node
  WHERE l.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM link)),
ends AS (SELECT w.start, w.steps, l.position_code FROM walk w JOIN link l ON l.id = w.node WHERE l.parent IS NULL)
SELECT l.id, CAST(e.steps AS INTEGER) AS depth, CAST(e.position_code AS INTEGER) AS top_position
FROM link l LEFT JOIN ends e ON e.start = l.id
"""
