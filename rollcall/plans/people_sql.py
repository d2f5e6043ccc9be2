"""Reference SQL (DuckDB dialect) for the jobs in ``people`` and ``stored``: plain joins and walks, without their shortcuts."""

from rollcall.plans.directory_sql import LEGACY_CONFORMED
from rollcall.plans.reconcile_sql import AS_OF, REPORT_CTES, trim_ws, with_report

# All ids that an id reaches over shared ids, logins, or emails with full names.
UNIFY_PEOPLE = f"""
WITH RECURSIVE records AS (
  SELECT 'current' AS source, id, login, email, full_name FROM identities
  UNION ALL SELECT 'legacy', id, login, email, full_name FROM legacy_identities),
held AS (
  SELECT id, 'login' AS kind, lower({trim_ws('login')}) AS v, '' AS n FROM records
  UNION SELECT id, 'person', lower({trim_ws('email')}), lower({trim_ws('full_name')}) FROM records WHERE {trim_ws('full_name')} <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (kind, v, n) WHERE a.v <> '' AND a.id <> b.id),
reached AS (SELECT id AS a, id AS b FROM records UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
people AS (SELECT a AS id, min(b) AS person_id FROM reached GROUP BY a)
SELECT source, id, person_id, count(*) OVER (PARTITION BY person_id) AS records FROM records JOIN people USING (id)
"""

SUGGEST_PEOPLE = with_report("""
, missed AS (SELECT run_id, username, lower(username) AS u, lower(email) AS e FROM report WHERE directory_id IS NULL),
names AS (SELECT id, lower(full_name) AS f, lower(upn) AS p,
                 CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', 1)) END AS m FROM identities),
fits AS (SELECT run_id, username, id AS candidate_id, coalesce(u <> '' AND u = f, false) AS by_name,
                coalesce(p <> '' AND (u = p OR e = p), false) AS by_upn, coalesce(m <> '' AND (u = m OR e = m), false) AS by_mailbox
         FROM missed JOIN names ON u = f OR u = p OR e = p OR u = m OR e = m)
SELECT run_id, username, candidate_id, list_filter([CASE WHEN by_name THEN 'full_name' END, CASE WHEN by_upn THEN 'upn' END,
                                                    CASE WHEN by_mailbox THEN 'mailbox' END], lambda x: x IS NOT NULL) AS via
FROM fits WHERE by_name OR by_upn OR by_mailbox
""")

# Walks up from every holder, one step at a time, until an employed manager, a top row or a row seen before.
ASSIGN_ACCOUNT_REVIEWERS = f"""
WITH RECURSIVE {REPORT_CTES}
, holders AS (SELECT position_code AS code, min(id) AS holder FROM identities WHERE position_code IS NOT NULL GROUP BY 1),
steps AS (SELECT i.id, CASE WHEN manager_code <> 0 AND manager_code IS DISTINCT FROM position_code THEN holder END AS up,
                 terminated_at IS NULL OR terminated_at > {AS_OF} AS employed
          FROM identities i LEFT JOIN holders h ON h.code = i.manager_code),
walk AS (SELECT id AS start, up AS place, [id] AS seen FROM steps
         UNION ALL
         SELECT w.start, s.up, list_append(w.seen, w.place) FROM walk w JOIN steps s ON s.id = w.place
         WHERE NOT s.employed AND NOT list_contains(w.seen, w.place)),
found AS (SELECT start, place AS reviewer_id FROM walk w JOIN steps s ON s.id = w.place WHERE s.employed AND NOT list_contains(w.seen, w.place)),
accounts AS (SELECT username, directory_id, count(DISTINCT run_id) AS runs FROM report WHERE status = 'Habilitado' GROUP BY ALL)
SELECT username, directory_id, runs, reviewer_id, i.email AS reviewer_email
FROM accounts LEFT JOIN found ON start = directory_id LEFT JOIN identities i ON i.id = reviewer_id
"""

STAGE_ACCEPTED_RUNS = f"""
WITH refused AS (
  SELECT DISTINCT run_id FROM roster_entries WHERE length(username) > 256 OR length(email) > 512 OR length(source_file) > 260
     OR NOT regexp_full_match(run_id, '[0-9A-Fa-f]{{8}}(-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}'))
SELECT run_id, CASE WHEN {trim_ws('source_file')} = '' THEN 'Excel' ELSE source_file END AS source_file, table_no, row_no, username, email,
       {AS_OF} AS loaded_at
FROM roster_entries WHERE run_id NOT IN (SELECT run_id FROM refused)
"""

PURGE_COMPLETED_RUNS = with_report("""
SELECT * FROM report WHERE run_id NOT IN (
  SELECT run_id FROM (SELECT run_id, arg_max(stage, seq) AS last FROM progress_events GROUP BY run_id) WHERE last = 'Completado')
""")

# Both reports in full: accounts are enabled by an email or by the login of a person with an email.
RECHECK_AFTER_RELOAD = with_report("""
, was AS (SELECT DISTINCT run_id, username FROM clean c JOIN legacy_identities i ON c.email = i.email OR (c.username = i.login AND i.email IS NOT NULL)),
now AS (SELECT DISTINCT run_id, username FROM report WHERE status = 'Habilitado')
SELECT run_id, username, email, CASE WHEN n.run_id IS NULL THEN 'lost' ELSE 'gained' END AS change
FROM clean LEFT JOIN was w USING (run_id, username) LEFT JOIN now n USING (run_id, username) WHERE (w.run_id IS NULL) <> (n.run_id IS NULL)
""")

# Everybody above each person, one step at a time; UNION drops places seen before, which ends loops.
ACCESS_BY_MANAGER = f"""
WITH RECURSIVE {REPORT_CTES}
, holders AS (SELECT position_code AS code, min(id) AS holder FROM identities WHERE position_code IS NOT NULL GROUP BY 1),
steps AS (SELECT i.id, CASE WHEN manager_code <> 0 AND manager_code IS DISTINCT FROM position_code THEN holder END AS up,
                 coalesce(terminated_at <= {AS_OF}, false) AS gone
          FROM identities i LEFT JOIN holders h ON h.code = i.manager_code),
above AS (SELECT id AS member, up AS id FROM steps WHERE up IS NOT NULL
          UNION SELECT a.member, s.up FROM above a JOIN steps s ON s.id = a.id WHERE s.up IS NOT NULL),
held AS (SELECT directory_id, count(DISTINCT username) AS n FROM report WHERE status = 'Habilitado' GROUP BY 1)
SELECT a.id, count(*) AS people, count(*) FILTER (gone) AS leavers, CAST(coalesce(sum(n), 0) AS BIGINT) AS accounts,
       CAST(coalesce(sum(n) FILTER (gone), 0) AS BIGINT) AS leaver_accounts
FROM above a JOIN steps s ON s.id = a.member LEFT JOIN held ON directory_id = a.member WHERE a.id <> a.member GROUP BY a.id
"""

TRACK_LEAVER_ACCOUNTS = with_report("""
, times AS (SELECT source_file, run_id, min(loaded_at) AS began FROM roster_entries GROUP BY ALL),
file_runs AS (SELECT *, lead(began) OVER (PARTITION BY source_file ORDER BY began, run_id) AS next_at FROM times),
holders AS (SELECT source_file, username, max(matched_terminated_at) AS left_at FROM pairs WHERE directory_id IS NOT NULL
            GROUP BY ALL HAVING count(*) = count(matched_terminated_at)),
late AS (SELECT c.source_file, c.username, left_at, began, next_at, count(*) OVER w AS runs_after,
                row_number() OVER (w ORDER BY began DESC, c.run_id DESC) AS back
         FROM clean c JOIN holders h USING (source_file, username) JOIN file_runs r ON r.source_file = c.source_file AND r.run_id = c.run_id
         WHERE began >= left_at WINDOW w AS (PARTITION BY c.source_file, c.username))
SELECT source_file, username, left_at, runs_after, began AS last_listed_at, next_at AS closed_at FROM late WHERE back = 1
""")

# Versions stated from both snapshots at once: equal people have one, all others one per snapshot that holds them.
KEEP_DIRECTORY_HISTORY = f"""
WITH first AS ({LEGACY_CONFORMED}),
second AS (SELECT id, email, login, upn, full_name, first_name, last_name, national_id, job_title, hired_at, terminated_at, position_code, unit_code,
                  manager_code, legacy_user_code, legacy_manager_code, status_code, cloud_status, is_admin, is_unit, must_log_time, cloud_object_id
           FROM identities),
same AS (SELECT * FROM first INTERSECT SELECT * FROM second),
loads AS (SELECT TIMESTAMP '2025-01-06 00:00:00' AS t1, {AS_OF} AS t2)
SELECT same.*, t1 AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM same, loads
UNION ALL SELECT f.*, t1, t2 FROM first f, loads WHERE id NOT IN (SELECT id FROM same)
UNION ALL SELECT s.*, t2, NULL FROM second s, loads WHERE id NOT IN (SELECT id FROM same)
"""

ERASE_PEOPLE = f"""
WITH unified AS ({UNIFY_PEOPLE}),
erased AS (SELECT DISTINCT id FROM unified WHERE person_id IN (
  SELECT person_id FROM unified WHERE id IN (SELECT id FROM identities WHERE terminated_at <= TIMESTAMP '2024-04-06 00:00:00'))),
records AS (SELECT id, email, login, upn, full_name FROM identities UNION ALL SELECT id, email, login, upn, full_name FROM legacy_identities),
held AS (SELECT id, lower({trim_ws('v')}) AS v FROM (SELECT id, unnest([email, login, upn, full_name]) AS v FROM records)),
own AS (SELECT v FROM held WHERE v <> '' GROUP BY v HAVING bool_and(id IN (SELECT id FROM erased)))
SELECT * FROM roster_entries
WHERE coalesce(lower({trim_ws('username')}), '') NOT IN (SELECT v FROM own) AND coalesce(lower({trim_ws('email')}), '') NOT IN (SELECT v FROM own)
"""
