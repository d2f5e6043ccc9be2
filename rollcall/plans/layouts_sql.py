"""Reference SQL (DuckDB dialect) for the layout and reader jobs over ``roster_cells``."""

from rollcall.plans.reconcile_sql import WS, trim_ws

GRID = "run_id, source_file, table_no"
HEADER_USERS = "('usuario', 'user', 'usuarios')"
HEADER_EMAILS = "('correo', 'correo electronico', 'correo electrónico', 'email', 'mail')"


def exploded(where: str, cells: str = "cells") -> str:
    """Cells of the selected rows, one row per cell with its 1-based column."""
    return (f"SELECT {GRID}, row_no, unnest({cells}) AS v, generate_subscripts({cells}, 1) AS col "
            f"FROM roster_cells WHERE {where}")


def any_of(expr: str, tokens: list[str]) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in tokens) + ")"


FIND_WORKBOOK_HEADER = f"""
WITH x AS ({exploded("format = 'workbook' AND row_no BETWEEN 1 AND 10")}),
n AS (SELECT *, lower({trim_ws("coalesce(v, '')")}) AS t FROM x),
u AS (SELECT {GRID}, row_no, min(col) AS uc FROM n WHERE contains(t, 'usuario') GROUP BY ALL),
e AS (SELECT n.run_id, n.source_file, n.table_no, n.row_no, min(n.col) AS ec
      FROM n JOIN u USING (run_id, source_file, table_no, row_no)
      WHERE n.col <> u.uc AND {any_of("n.t", ["correo", "email"])} GROUP BY ALL),
h AS (SELECT * FROM u JOIN e USING (run_id, source_file, table_no, row_no))
SELECT {GRID}, CAST(arg_min(uc, row_no) AS INTEGER) AS user_col, CAST(arg_min(ec, row_no) AS INTEGER) AS email_col,
       CAST(min(row_no) + 1 AS BIGINT) AS first_data_row
FROM h GROUP BY ALL
"""

INFER_COLUMNS = f"""
WITH x AS ({exploded("format = 'workbook' AND row_no BETWEEN 1 AND 10", "cells[1:10]")}),
n AS (SELECT *, coalesce({trim_ws('v')}, '') AS t FROM x),
s AS (SELECT {GRID}, col, count(*) FILTER (WHERE t <> '') AS nb,
             count(*) FILTER (WHERE t <> '' AND regexp_matches(t, '^[^@]+@[^@]+$')
                              AND NOT regexp_matches(t, '{WS}') AND t = lower(t)) AS addr,
             max(length(t)) AS ml
      FROM n GROUP BY ALL),
em AS (SELECT {GRID}, min(col) AS ec FROM s WHERE addr * 2 > nb GROUP BY ALL),
us AS (SELECT em.run_id, em.source_file, em.table_no, min(s.col) AS uc
       FROM em JOIN s USING (run_id, source_file, table_no) WHERE s.col < em.ec AND s.ml > 3 GROUP BY ALL)
SELECT {GRID}, CAST(coalesce(uc, ec) AS INTEGER) AS user_col, CAST(ec AS INTEGER) AS email_col,
       CAST(1 AS BIGINT) AS first_data_row
FROM em LEFT JOIN us USING (run_id, source_file, table_no)
"""

POSITIONAL_LAYOUT = f"""
WITH x AS ({exploded("format = 'workbook' AND row_no BETWEEN 1 AND 5", "cells[1:5]")}),
u AS (SELECT {GRID}, min(col) AS uc FROM x WHERE coalesce({trim_ws('v')}, '') <> '' GROUP BY ALL),
w AS (SELECT {GRID}, max(len(cells)) AS width FROM roster_cells WHERE format = 'workbook' GROUP BY ALL)
SELECT {GRID}, CAST(uc AS INTEGER) AS user_col,
       CAST(CASE WHEN uc + 1 <= width THEN uc + 1 ELSE uc END AS INTEGER) AS email_col,
       CAST(1 AS BIGINT) AS first_data_row
FROM u JOIN w USING (run_id, source_file, table_no)
"""


def text_header(fmt: str, users: list[str], emails: list[str], markup: bool) -> str:
    """CTEs g (every grid of the format, with the width of row 1) and lh (stop row, last hits)."""
    cell = "regexp_replace(coalesce(v, ''), '<[^>]*>', '', 'g')" if markup else "coalesce(v, '')"
    return f"""
g AS (SELECT {GRID}, max(len(cells)) FILTER (WHERE row_no = 1) AS w1 FROM roster_cells
      WHERE format = '{fmt}' GROUP BY ALL),
x AS ({exploded(f"format = '{fmt}' AND row_no BETWEEN 1 AND 5")}),
n AS (SELECT *, lower({trim_ws(cell)}) AS t FROM x),
h AS (SELECT *, {any_of('t', users)} AS isu, NOT {any_of('t', users)} AND {any_of('t', emails)} AS ise FROM n),
fs AS (SELECT g.run_id, g.source_file, g.table_no, g.w1, min(h.row_no) FILTER (WHERE h.isu) AS fu,
              min(h.row_no) FILTER (WHERE h.ise) AS fe
       FROM g LEFT JOIN h USING (run_id, source_file, table_no) GROUP BY ALL),
st AS (SELECT *, CASE WHEN fu IS NOT NULL AND fe IS NOT NULL THEN greatest(fu, fe) END AS stop FROM fs),
lh AS (SELECT st.run_id, st.source_file, st.table_no, st.w1, st.stop,
              max({{'r': h.row_no, 'c': h.col}}) FILTER (WHERE h.isu AND h.row_no <= coalesce(st.stop, 5)) AS lu,
              max({{'r': h.row_no, 'c': h.col}}) FILTER (WHERE h.ise AND h.row_no <= coalesce(st.stop, 5)) AS le
       FROM st LEFT JOIN h USING (run_id, source_file, table_no) GROUP BY st.run_id, st.source_file, st.table_no,
            st.w1, st.stop)
"""


FIND_HTML_HEADER = f"""
WITH {text_header('html', ['usuario', 'user', 'login'], ['correo', 'email', 'mail'], markup=True)}
SELECT {GRID}, CAST(lu.c AS INTEGER) AS user_col, CAST(le.c AS INTEGER) AS email_col,
       CAST(stop + 1 AS BIGINT) AS first_data_row
FROM lh WHERE stop IS NOT NULL
"""

FIND_DELIMITED_HEADER = f"""
WITH {text_header('delimited', ['usuario', 'user'], ['correo', 'email'], markup=False)},
d AS (SELECT *, stop IS NOT NULL AS found, lu IS NULL AND le IS NULL AS neither FROM lh)
SELECT {GRID},
       CAST(CASE WHEN neither AND coalesce(w1, 0) >= 2 THEN 1 ELSE lu.c END AS INTEGER) AS user_col,
       CAST(CASE WHEN neither AND coalesce(w1, 0) >= 2 THEN 2 ELSE le.c END AS INTEGER) AS email_col,
       CAST(CASE WHEN found THEN stop + 1 WHEN neither THEN 1
                 ELSE greatest(coalesce(lu.r, le.r), coalesce(le.r, lu.r)) + 1 END AS BIGINT) AS first_data_row,
       CASE WHEN found OR (neither AND coalesce(w1, 0) >= 2) THEN NULL ELSE 'unresolved column' END AS error
FROM d
"""

MAP_COLUMNS_BY_NAME = f"""
WITH hdr AS (SELECT {GRID}, min(row_no) AS hr FROM roster_cells GROUP BY ALL),
x AS (SELECT c.run_id, c.source_file, c.table_no, unnest(c.cells) AS v, generate_subscripts(c.cells, 1) AS col
      FROM roster_cells c JOIN hdr ON c.run_id = hdr.run_id AND c.source_file = hdr.source_file
                                   AND c.table_no = hdr.table_no AND c.row_no = hdr.hr),
n AS (SELECT *, lower({trim_ws("coalesce(v, '')")}) AS t FROM x),
h AS (SELECT *, {any_of('t', ['usuario', 'user', 'login'])} AS isu,
             NOT {any_of('t', ['usuario', 'user', 'login'])} AND {any_of('t', ['correo', 'email', 'mail'])} AS ise FROM n)
SELECT hdr.run_id, hdr.source_file, hdr.table_no,
       CAST(coalesce(max(h.col) FILTER (WHERE h.isu), 1) AS INTEGER) AS user_col,
       CAST(coalesce(max(h.col) FILTER (WHERE h.ise), 2) AS INTEGER) AS email_col,
       CAST(hdr.hr + 1 AS BIGINT) AS first_data_row
FROM hdr LEFT JOIN h USING (run_id, source_file, table_no) GROUP BY hdr.run_id, hdr.source_file, hdr.table_no, hdr.hr
"""

PROFILE_COLUMNS = f"""
WITH g AS (SELECT {GRID}, min(row_no) AS hr, max(len(cells)) AS width FROM roster_cells GROUP BY ALL),
hc AS (SELECT c.run_id, c.source_file, c.table_no, any_value(c.cells) AS header
       FROM roster_cells c JOIN g ON c.run_id = g.run_id AND c.source_file = g.source_file
                                  AND c.table_no = g.table_no AND c.row_no = g.hr GROUP BY ALL),
d AS (SELECT c.* FROM roster_cells c JOIN g USING (run_id, source_file, table_no) WHERE c.row_no > g.hr),
dr AS (SELECT {GRID}, count(*) AS n FROM d GROUP BY ALL),
x AS (SELECT {GRID}, unnest(cells) AS v, generate_subscripts(cells, 1) AS col FROM d),
s AS (SELECT {GRID}, col, count(*) AS nb, bool_and(regexp_matches(t, '^[+-]?[0-9]+$')) AS ai,
             bool_and(regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')) AS ad
      FROM (SELECT *, coalesce({trim_ws('v')}, '') AS t FROM x) WHERE t <> '' GROUP BY ALL),
cols AS (SELECT {GRID}, unnest(range(1, width + 1)) AS col FROM g)
SELECT cols.run_id, cols.source_file, cols.table_no, CAST(cols.col AS INTEGER) AS col,
       coalesce({trim_ws('hc.header[cols.col]')}, '') AS name, CAST(coalesce(dr.n, 0) AS BIGINT) AS data_rows,
       CAST(coalesce(s.nb, 0) AS BIGINT) AS non_blank,
       CASE WHEN coalesce(s.nb, 0) = 0 THEN 'empty' WHEN s.ai THEN 'integer' WHEN s.ad THEN 'decimal'
            ELSE 'string' END AS value_type
FROM cols JOIN hc USING (run_id, source_file, table_no)
LEFT JOIN s USING (run_id, source_file, table_no, col) LEFT JOIN dr USING (run_id, source_file, table_no)
"""


def first_per_username(rows: str) -> str:
    """Keep the first row per (run_id, source_file, username) in file order."""
    return f"""
SELECT run_id, source_file, username, email, table_no, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, source_file, username ORDER BY table_no, row_no, email) AS rn
  FROM ({rows})) WHERE rn = 1
"""


READ_FIXED_LAYOUT = f"""
WITH r AS (SELECT {GRID}, row_no, coalesce({trim_ws("coalesce(cells[1], '')")}, '') AS u,
                  coalesce({trim_ws("coalesce(cells[6], '')")}, '') AS e
           FROM roster_cells WHERE format = 'fixed' AND row_no >= 4)
{first_per_username(f"SELECT run_id, source_file, u AS username, lower(e) AS email, table_no, row_no FROM r "
                    f"WHERE NOT (lower(u) IN {HEADER_USERS} OR lower(e) IN {HEADER_EMAILS}) AND (u <> '' OR e <> '')")}
"""


def read_with_layout(fmt: str, layout_sql: str, markup: bool) -> str:
    def cell(k: str) -> str:
        raw = f"coalesce(c.cells[{k}], '')"
        if markup:
            raw = f"regexp_replace({raw}, '<[^>]*>', '', 'g')"
        return f"coalesce({trim_ws(raw)}, '')"
    return f"""
WITH lay AS ({layout_sql}),
r AS (SELECT c.run_id, c.source_file, c.table_no, c.row_no, {cell('lay.user_col')} AS u, {cell('lay.email_col')} AS e
      FROM roster_cells c JOIN lay ON c.run_id = lay.run_id AND c.source_file = lay.source_file
                                   AND c.table_no = lay.table_no
      WHERE c.format = '{fmt}' AND lay.user_col IS NOT NULL AND lay.email_col IS NOT NULL
        AND c.row_no >= lay.first_data_row)
{first_per_username("SELECT run_id, source_file, u AS username, lower(e) AS email, table_no, row_no FROM r "
                    "WHERE u <> '' AND e <> ''")}
"""


READ_HTML_TABLES = read_with_layout("html", FIND_HTML_HEADER, markup=True)
READ_DELIMITED = read_with_layout("delimited", FIND_DELIMITED_HEADER, markup=False)
