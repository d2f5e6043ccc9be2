"""Reference SQL (DuckDB dialect) for the progress and run-log jobs."""

from rollcall.plans.reconcile_sql import AS_OF

LATEST_PROGRESS = """
SELECT run_id, seq, CAST(least(greatest(percent, 0), 100) AS INTEGER) AS percent, stage, message, emitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC, received_at DESC, emitted_at DESC,
                               percent DESC, stage DESC, message DESC NULLS LAST) AS r
  FROM progress_events) WHERE r = 1
"""

STALLED_RUNS = f"""
SELECT run_id, seq, percent, stage, emitted_at FROM ({LATEST_PROGRESS})
WHERE percent < 100 AND stage <> 'Error' AND emitted_at < {AS_OF} - INTERVAL 10 MINUTE
"""

RUN_DURATIONS = """
SELECT run_id, CAST(count(DISTINCT seq) AS BIGINT) AS events, min(emitted_at) AS started_at, max(emitted_at) AS ended_at,
       (epoch_us(max(emitted_at)) - epoch_us(min(emitted_at))) / 1000000.0 AS seconds
FROM progress_events GROUP BY run_id
"""

OUT_OF_ORDER_PROGRESS = """
WITH a AS (SELECT run_id, seq, min(received_at) AS fa FROM progress_events GROUP BY run_id, seq),
f AS (SELECT *, min(fa) OVER (PARTITION BY run_id ORDER BY seq DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm FROM a)
SELECT run_id, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE hm < fa) AS BIGINT) AS late_events
FROM f GROUP BY run_id HAVING count(*) FILTER (WHERE hm < fa) > 0
"""

RUN_ERROR_DIGEST = """
SELECT run_id, stage, CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE level = 'INFO') AS BIGINT) AS infos,
       min(logged_at) FILTER (WHERE level = 'ERROR') AS first_error_at,
       max(logged_at) FILTER (WHERE level = 'ERROR') AS last_error_at,
       (max({'t': logged_at, 'i': log_id, 'm': message}) FILTER (WHERE level = 'ERROR')).m AS last_error
FROM run_log GROUP BY run_id, stage
"""
