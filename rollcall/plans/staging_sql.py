"""Reference SQL (DuckDB dialect) for the jobs in ``staging``."""

from rollcall.plans.reconcile_sql import AS_OF, trim_ws, with_report

UUID_RE = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

EXTRACTION_COUNTERS = f"""
WITH t AS (SELECT run_id, source_file, coalesce({trim_ws('username')}, '') AS u,
                  coalesce({trim_ws('email')}, '') AS e FROM roster_entries),
h AS (SELECT *, (lower(u) IN ('usuario', 'user', 'usuarios')
                 OR lower(e) IN ('correo', 'correo electronico', 'correo electrónico', 'email', 'mail')) AS hdr FROM t)
SELECT run_id, source_file, CAST(count(*) AS BIGINT) AS processed,
       CAST(count(*) FILTER (WHERE NOT hdr AND (u <> '' OR e <> '')) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT hdr AND u = '' AND e = '') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE hdr) AS BIGINT) AS header,
       CAST(count(DISTINCT u) FILTER (WHERE NOT hdr AND (u <> '' OR e <> '')) AS BIGINT) AS unique_users
FROM h GROUP BY run_id, source_file
"""

ROSTER_COMPLETENESS = """
SELECT run_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE username IS NOT NULL AND username <> '') AS BIGINT) AS with_username,
       CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> '') AS BIGINT) AS with_email
FROM roster_entries GROUP BY run_id
"""

CHECK_CONSTRAINTS = f"""
SELECT run_id, table_no, row_no, rule, CAST(value_length AS INTEGER) AS value_length FROM (
  SELECT run_id, table_no, row_no, 'username_length' AS rule, length(username) AS value_length
  FROM roster_entries WHERE length(username) > 256
  UNION ALL
  SELECT run_id, table_no, row_no, 'email_length', length(email) FROM roster_entries WHERE length(email) > 512
  UNION ALL
  SELECT run_id, table_no, row_no, 'source_length', length(source_file) FROM roster_entries
  WHERE length(source_file) > 260
  UNION ALL
  SELECT run_id, table_no, row_no, 'run_id_format', length(run_id) FROM roster_entries
  WHERE run_id IS NULL OR NOT regexp_matches(run_id, '{UUID_RE}'))
"""

EARLIEST_STAGED = """
SELECT run_id, table_no, row_no, username, email, loaded_at FROM roster_entries
ORDER BY loaded_at ASC NULLS FIRST, run_id ASC NULLS FIRST, table_no ASC NULLS FIRST, row_no ASC NULLS FIRST,
         username ASC NULLS FIRST, email ASC NULLS FIRST
LIMIT 10
"""

STAGED_DUPLICATES = """
SELECT run_id, table_no, row_no, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT {'u': username, 'e': email}) AS BIGINT) AS variants,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads
FROM roster_entries GROUP BY run_id, table_no, row_no HAVING count(*) >= 2
"""

STAGED_ROWS_BY_DAY = """
SELECT CAST(loaded_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS staged_rows,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM roster_entries GROUP BY 1
"""

APPROX_TOP_DOMAINS = f"""
WITH t AS (SELECT run_id, {trim_ws('email')} AS te FROM roster_entries),
d AS (SELECT run_id, lower(regexp_extract(te, '@([^@]*)$', 1)) AS domain FROM t WHERE contains(te, '@')),
c AS (SELECT run_id, domain, count(*) AS n FROM d GROUP BY run_id, domain)
SELECT run_id, domain, CAST(n AS BIGINT) AS approx_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, domain) AS r FROM c) WHERE r <= 10
"""

ROSTER_CHANGES = with_report("""
, m AS (SELECT source_file, run_id, username FROM clean),
r AS (SELECT source_file, run_id, min(loaded_at) AS fl FROM clean GROUP BY source_file, run_id),
s AS (SELECT source_file, run_id, lag(run_id) OVER (PARTITION BY source_file ORDER BY fl, run_id) AS prev FROM r)
SELECT s.source_file, s.run_id, s.prev AS previous_run_id, m.username, 'added' AS change
FROM s JOIN m ON m.source_file = s.source_file AND m.run_id = s.run_id
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m m2 WHERE m2.source_file = s.source_file AND m2.run_id = s.prev AND m2.username = m.username)
UNION ALL
SELECT s.source_file, s.run_id, s.prev, m.username, 'removed'
FROM s JOIN m ON m.source_file = s.source_file AND m.run_id = s.prev
WHERE NOT EXISTS (
  SELECT 1 FROM m m2 WHERE m2.source_file = s.source_file AND m2.run_id = s.run_id AND m2.username = m.username)
""")

APPLY_RETENTION = f"""
SELECT 'roster_entries' AS table_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(loaded_at < {AS_OF} - INTERVAL 30 DAY, false)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE loaded_at < {AS_OF} - INTERVAL 30 DAY) AS BIGINT) AS removed
FROM roster_entries
UNION ALL
SELECT 'run_log',
       CAST(count(*) FILTER (WHERE NOT coalesce(logged_at < {AS_OF} - INTERVAL 30 DAY, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE logged_at < {AS_OF} - INTERVAL 30 DAY) AS BIGINT)
FROM run_log
"""
