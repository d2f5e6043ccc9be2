"""Reference SQL (DuckDB dialect) for the upload admission job."""

from rollcall.plans.reconcile_sql import trim_ws

ADMIT_FILES = f"""
WITH r AS (
  SELECT file_id, run_id,
         CASE WHEN source_file IS NULL OR {trim_ws('source_file')} = '' THEN 'name'
              WHEN length NOT BETWEEN 1 AND 52428800 THEN 'size'
              WHEN NOT contains(source_file, '.')
                   OR lower(regexp_extract(source_file, '\\.([^.]*)$', 1)) NOT IN ('xls', 'xlsx') THEN 'extension'
         END AS reason
  FROM uploads)
SELECT file_id, run_id, reason IS NULL AS admitted, reason FROM r
"""
