"""Reference SQL (DuckDB dialect) for the jobs in ``reconcile``, stated without the join rewrite.

Tables are views named as the stored tables. The match is the literal OR-join, so these queries
check the rewrite in ``rollcall.operators.match`` independently.
"""

# Unicode white space as an RE2 character class, and the fixed clock of the jobs.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
AS_OF = "TIMESTAMP '2025-04-06 00:00:00'"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


# Clean staged rows, the literal OR-join, and the labelled report, as common table expressions.
REPORT_CTES = f"""
t AS (SELECT run_id, source_file, table_no, row_no, loaded_at,
        coalesce({trim_ws('username')}, '') AS u, coalesce({trim_ws('email')}, '') AS e0
      FROM roster_entries),
f AS (SELECT *, lower(CASE WHEN e0 = '' THEN u ELSE e0 END) AS e FROM t
      WHERE NOT (lower(u) IN ('usuario', 'user', 'usuarios')
                 OR lower(e0) IN ('correo', 'correo electronico', 'correo electrónico', 'email', 'mail'))),
clean AS (SELECT run_id, u AS username, e AS email, source_file, table_no, row_no, loaded_at FROM (
            SELECT *, row_number() OVER (PARTITION BY run_id, u ORDER BY table_no, row_no, loaded_at, e) AS rn
            FROM f WHERE e <> '') WHERE rn = 1),
pairs AS (SELECT c.*, i.id AS directory_id, i.email AS matched_email, i.upn AS matched_upn,
                 i.terminated_at AS matched_terminated_at
          FROM clean c LEFT JOIN identities i ON c.email = i.email OR c.username = i.login),
report AS (SELECT run_id, username, email, directory_id, matched_email, matched_upn,
                  CAST(matched_terminated_at AS VARCHAR) AS terminated_text,
                  CASE WHEN matched_email IS NOT NULL THEN 'Habilitado' ELSE 'Inactivo' END AS status,
                  {AS_OF} AS generated_at
           FROM pairs),
runs AS (SELECT DISTINCT run_id FROM roster_entries)
"""


def with_report(body: str) -> str:
    """Prefix ``body`` (a SELECT, or further CTEs starting with a comma) with the report CTEs."""
    return f"WITH {REPORT_CTES}{body}"


RECONCILE_STAGED = with_report("SELECT * FROM report")

# The report against the directory people active by both status codes and holding an object id.
RECONCILE_ACTIVE_DIRECTORY = "WITH " + REPORT_CTES.replace(
    "LEFT JOIN identities i",
    "LEFT JOIN (SELECT * FROM identities WHERE cloud_status = 1 AND status_code = 1"
    " AND cloud_object_id IS NOT NULL) i") + "SELECT * FROM report"

RUN_SUMMARY = with_report("""
, s AS (SELECT run_id, count(*) AS total,
               count(*) FILTER (WHERE matched_email IS NOT NULL AND matched_email <> '') AS enabled
        FROM report GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(enabled, 0) AS BIGINT) AS enabled,
       CAST(coalesce(total, 0) - coalesce(enabled, 0) AS BIGINT) AS inactive, coalesce(total, 0) > 0 AS succeeded
FROM runs r LEFT JOIN s USING (run_id)
""")

RUN_STATISTICS = with_report("""
SELECT run_id, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'Habilitado') AS BIGINT) AS enabled,
       CAST(count(*) FILTER (WHERE status = 'Inactivo') AS BIGINT) AS inactive,
       min(generated_at) AS first_at, max(generated_at) AS last_at
FROM report GROUP BY run_id
""")

STATUS_PERCENTAGES = with_report("""
, s AS (SELECT run_id, count(*) AS total,
               count(*) FILTER (WHERE matched_email IS NOT NULL AND matched_email <> '') AS enabled
        FROM report GROUP BY run_id),
m AS (SELECT r.run_id, CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(enabled, 0) AS BIGINT) AS enabled
      FROM runs r LEFT JOIN s USING (run_id))
SELECT run_id, total, enabled, total - enabled AS inactive,
       CASE WHEN total > 0 THEN floor((enabled * 2000 + total) / (2 * total)) / 10.0 ELSE 0.0 END AS enabled_pct,
       CASE WHEN total > 0 THEN floor(((total - enabled) * 2000 + total) / (2 * total)) / 10.0 ELSE 0.0 END
         AS inactive_pct
FROM m
""")

RESULTS_PAGE = with_report("""
, busiest AS (SELECT run_id FROM roster_entries GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
ordered AS (SELECT r.*, row_number() OVER (ORDER BY username ASC NULLS FIRST, directory_id ASC NULLS FIRST) AS position
            FROM report r WHERE run_id IN (SELECT run_id FROM busiest))
SELECT run_id, CAST(position AS BIGINT) AS position, coalesce(username, '') AS username,
       coalesce(username, '') AS display_name, coalesce(email, '') AS email, status,
       matched_email IS NOT NULL AND matched_email <> '' AS is_enabled, generated_at AS checked_at
FROM ordered WHERE position BETWEEN 1 AND 20
""")

PAGE_METADATA = with_report("""
, s AS (SELECT run_id, count(*) AS n FROM report GROUP BY run_id),
m AS (SELECT r.run_id, CAST(coalesce(n, 0) AS BIGINT) AS total FROM runs r LEFT JOIN s USING (run_id)),
p AS (SELECT run_id, total, CAST(ceil(total / 20.0) AS BIGINT) AS pages FROM m)
SELECT run_id, total, pages,
       CAST(CASE WHEN total = 0 THEN 0 ELSE 1 END AS BIGINT) AS first_row,
       CAST(CASE WHEN total = 0 THEN 0 ELSE least(20, total) END AS BIGINT) AS last_row,
       CASE WHEN pages > 0 THEN CAST(range(1, least(pages, 3) + 1) AS BIGINT[]) ELSE CAST([] AS BIGINT[]) END AS nearby
FROM p
""")

EXPORT_REPORT = with_report("""
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY username ASC NULLS FIRST, directory_id ASC NULLS FIRST) + 1
            AS BIGINT) AS sheet_row,
       coalesce(username, '') AS username, coalesce(username, '') AS full_name, coalesce(email, '') AS email,
       status, strftime(generated_at, '%d/%m/%Y') AS process_date
FROM report
""")

EXPORT_INACTIVE = with_report("""
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY username ASC NULLS FIRST, directory_id ASC NULLS FIRST) + 1
            AS BIGINT) AS sheet_row,
       coalesce(username, '') AS username, coalesce(username, '') AS full_name, coalesce(email, '') AS email,
       'Inactivo' AS status, strftime(generated_at, '%d/%m/%Y') AS process_date
FROM report WHERE matched_email IS NULL OR matched_email = ''
""")

FANOUT_ACCOUNTS = with_report("""
SELECT run_id, username, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE status = 'Habilitado') AS BIGINT) AS enabled_pairs,
       list_sort(list(directory_id) FILTER (WHERE directory_id IS NOT NULL)) AS directory_ids
FROM report GROUP BY run_id, username HAVING count(*) >= 2
""")

MIXED_STATUS_ACCOUNTS = with_report("""
SELECT run_id, username, CAST(count(*) FILTER (WHERE status = 'Habilitado') AS BIGINT) AS enabled_rows,
       CAST(count(*) FILTER (WHERE status = 'Inactivo') AS BIGINT) AS inactive_rows
FROM report GROUP BY run_id, username
HAVING count(*) FILTER (WHERE status = 'Habilitado') > 0 AND count(*) FILTER (WHERE status = 'Inactivo') > 0
""")

INACTIVE_BY_DOMAIN = with_report("""
SELECT run_id, CASE WHEN contains(email, '@') THEN regexp_extract(email, '@([^@]*)$', 1) ELSE '' END AS domain,
       CAST(count(*) AS BIGINT) AS report_rows, CAST(count(*) FILTER (WHERE status = 'Inactivo') AS BIGINT) AS inactive
FROM report GROUP BY ALL
""")

TERMINATED_ENABLED_AUDIT = with_report(f"""
SELECT run_id, username, email, directory_id, matched_terminated_at AS terminated_at
FROM pairs WHERE matched_email IS NOT NULL AND matched_terminated_at IS NOT NULL
  AND matched_terminated_at <= {AS_OF}
""")

UNLISTED_DIRECTORY_PEOPLE = with_report("""
SELECT id, email, login, terminated_at FROM identities
WHERE id NOT IN (SELECT directory_id FROM report WHERE directory_id IS NOT NULL)
""")

ACCOUNT_HISTORY = with_report("""
, h AS (SELECT username, count(DISTINCT run_id) AS runs, min(loaded_at) AS first_loaded_at,
               max(loaded_at) AS last_loaded_at, arg_max(run_id, (loaded_at, run_id)) AS latest_run
        FROM clean WHERE username <> '' GROUP BY username),
en AS (SELECT run_id, username, bool_or(status = 'Habilitado') AS any_enabled FROM report GROUP BY ALL)
SELECT h.username, CAST(runs AS BIGINT) AS runs, first_loaded_at, last_loaded_at,
       coalesce(any_enabled, false) AS last_enabled
FROM h LEFT JOIN en ON en.run_id = h.latest_run AND en.username = h.username
""")

CASE_ONLY_MISSES = with_report("""
SELECT r.run_id, r.username, i.id AS candidate_id,
       CASE WHEN lower(r.email) = lower(i.email) AND lower(r.username) = lower(i.login) THEN 'both'
            WHEN lower(r.email) = lower(i.email) THEN 'email' ELSE 'login' END AS via
FROM report r JOIN identities i ON lower(r.email) = lower(i.email) OR lower(r.username) = lower(i.login)
WHERE r.directory_id IS NULL
""")

PURGE_RUNS = with_report("""
, wanted AS (SELECT DISTINCT run_id FROM roster_entries
             WHERE NOT regexp_matches(run_id, '^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$')
             UNION SELECT '00000000-0000-0000-0000-000000000000')
SELECT w.run_id,
       CAST((SELECT count(*) FROM roster_entries e WHERE e.run_id = w.run_id) AS BIGINT) AS staged_removed,
       CAST((SELECT count(*) FROM report r WHERE r.run_id = w.run_id) AS BIGINT) AS report_removed
FROM wanted w
""")
