"""Find the username and email columns of every decoded grid.

A grid is one (run_id, source_file, table_no) of the cell table; cell k is element k of
``cells`` (1-based) and a missing or null cell reads as ''. Header searches only look at the
first rows of each grid, so they filter on ``row_no`` before anything is exploded, and they
aggregate per grid with bounded state (a handful of rows or columns), so a huge grid costs no
more than a small one. Each rule has its own function; ``resolve_layouts`` applies the rules
of each format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import is_address, strip_tags, utrim
from rollcall.session import materialize

GRID = ["run_id", "source_file", "table_no"]

# Header tokens of each reader: substring tests on trimmed, lower-cased cell text.
WORKBOOK_USER_TOKENS = ["usuario"]
WORKBOOK_EMAIL_TOKENS = ["correo", "email"]
HTML_USER_TOKENS = ["usuario", "user", "login"]
HTML_EMAIL_TOKENS = ["correo", "email", "mail"]
DELIMITED_USER_TOKENS = ["usuario", "user"]
DELIMITED_EMAIL_TOKENS = ["correo", "email"]

# Search windows, in rows (and columns for the content-based rules).
WORKBOOK_HEADER_ROWS = 10
INFER_WINDOW = 10
POSITIONAL_WINDOW = 5
TEXT_HEADER_ROWS = 5

# Fixed layout: username in column A, email in column F, data from row 4.
FIXED_LAYOUT = (1, 6, 4)


def normalized_cells(markup: bool = False) -> Column:
    """Cells as trimmed, lower-cased text, null read as ''; with ``markup`` tags are removed first."""
    def one(x: Column) -> Column:
        x = F.coalesce(x, F.lit(""))
        if markup:
            x = strip_tags(x)
        return F.lower(utrim(x))
    return F.transform(F.col("cells"), one)


def _contains_any(x: Column, tokens: list[str]) -> Column:
    out = x.contains(tokens[0])
    for t in tokens[1:]:
        out = out | x.contains(t)
    return out


def _grids(cells: DataFrame, fmt: str | None) -> DataFrame:
    return cells if fmt is None else cells.where(F.col("format") == fmt)


def find_workbook_header(cells: DataFrame, fmt: str | None = "workbook") -> DataFrame:
    """The first of rows 1-10 naming both roles in one row; data starts on the next row.

    Username: leftmost cell containing 'usuario'. Email: leftmost other cell containing
    'correo' or 'email'. Grids without such a row give no row.
    """
    rows = _grids(cells, fmt).where(F.col("row_no").between(1, WORKBOOK_HEADER_ROWS)).withColumn("n", normalized_cells())
    user = F.array_position(F.transform("n", lambda x: _contains_any(x, WORKBOOK_USER_TOKENS)), True)
    rows = rows.withColumn("u", user)
    email = F.array_position(F.transform("n", lambda x, i: (i + 1 != F.col("u")) & _contains_any(x, WORKBOOK_EMAIL_TOKENS)), True)
    hits = rows.withColumn("e", email).where((F.col("u") > 0) & (F.col("e") > 0))
    first = hits.groupBy(*GRID).agg(F.min(F.struct("row_no", "u", "e")).alias("h"))
    return first.select(*GRID, F.col("h.u").cast("int").alias("user_col"), F.col("h.e").cast("int").alias("email_col"),
                        (F.col("h.row_no") + 1).alias("first_data_row"))


def infer_columns(cells: DataFrame, fmt: str | None = "workbook") -> DataFrame:
    """Content-based layout over the top-left 10x10 cells.

    Email: the lowest column where addresses are strictly more than half of the non-blank
    cells. Username: the lowest column left of it holding a value longer than 3 characters,
    else the email column. Data starts at row 1; grids without an email column give no row.
    """
    window = (_grids(cells, fmt).where(F.col("row_no").between(1, INFER_WINDOW))
              .select(*GRID, F.posexplode(F.slice("cells", 1, INFER_WINDOW)).alias("pos", "v"))
              .select(*GRID, (F.col("pos") + 1).alias("col"), F.coalesce(utrim("v"), F.lit("")).alias("v")))
    stats = window.groupBy(*GRID, "col").agg(
        F.count_if(F.col("v") != "").alias("nb"),
        F.count_if((F.col("v") != "") & is_address("v")).alias("addr"),
        F.max(F.length("v")).alias("maxlen"),
    )
    per_grid = stats.groupBy(*GRID).agg(F.collect_list(F.struct("col", "nb", "addr", "maxlen")).alias("s"))
    email = F.array_min(F.transform(F.filter("s", lambda s: s["addr"] * 2 > s["nb"]), lambda s: s["col"]))
    with_email = per_grid.withColumn("email_col", email).where(F.col("email_col").isNotNull())
    user = F.array_min(F.transform(
        F.filter("s", lambda s: (s["col"] < F.col("email_col")) & (s["maxlen"] > 3)), lambda s: s["col"]))
    return with_email.select(*GRID, F.coalesce(user, F.col("email_col")).cast("int").alias("user_col"),
                             F.col("email_col").cast("int").alias("email_col"), F.lit(1).cast("bigint").alias("first_data_row"))


def positional_layout(cells: DataFrame, fmt: str | None = "workbook", widths: DataFrame | None = None) -> DataFrame:
    """Fallback: the first column with data in the top-left 5x5 is username, the next is email.

    The email column is the next one when the grid is that wide (its longest row), else the
    same column. Grids with no data in that corner give no row. ``widths`` (from
    ``grid_widths``) supplies the longest row when ``cells`` holds only the first rows of each grid.
    """
    first_filled = F.array_position(
        F.transform(F.slice("cells", 1, POSITIONAL_WINDOW), lambda x: F.coalesce(utrim(x), F.lit("")) != ""), True)
    in_window = F.col("row_no").between(1, POSITIONAL_WINDOW) & (first_filled > 0)
    if widths is None:
        per_grid = _grids(cells, fmt).groupBy(*GRID).agg(
            F.min(F.when(in_window, first_filled)).alias("u"),
            F.max(F.size("cells")).alias("width"),
        )
    else:
        corner = (_grids(cells, fmt).where(in_window).groupBy(*GRID)
                  .agg(F.min(first_filled).alias("u")))
        per_grid = corner.join(_grids(widths, fmt).select(*GRID, "width"), GRID)
    return (per_grid.where(F.col("u").isNotNull())
            .select(*GRID, F.col("u").cast("int").alias("user_col"),
                    F.when(F.col("u") + 1 <= F.col("width"), F.col("u") + 1).otherwise(F.col("u")).cast("int").alias("email_col"),
                    F.lit(1).cast("bigint").alias("first_data_row")))


def _last_hit(flags: Column) -> Column:
    """1-based position of the last true flag, or null."""
    from_end = F.array_position(F.reverse(flags), True)
    return F.when(from_end > 0, F.size(flags) - from_end + 1)


def _text_header_rows(cells: DataFrame, fmt: str | None, user_tokens: list[str], email_tokens: list[str],
                      markup: bool) -> DataFrame:
    """Per grid, rows 1-5 with the last username hit and last email hit of each row."""
    rows = _grids(cells, fmt).where(F.col("row_no").between(1, TEXT_HEADER_ROWS)).withColumn("n", normalized_cells(markup))
    uflags = F.transform("n", lambda x: _contains_any(x, user_tokens))
    eflags = F.transform("n", lambda x: ~_contains_any(x, user_tokens) & _contains_any(x, email_tokens))
    per_row = (rows.select(*GRID, "row_no", _last_hit(uflags).alias("lu"), _last_hit(eflags).alias("le"))
               .groupBy(*GRID, "row_no").agg(F.max("lu").alias("lu"), F.max("le").alias("le")))
    return per_row.groupBy(*GRID).agg(F.collect_list(F.struct("row_no", "lu", "le")).alias("rs"))


def _scan_roles(rs: Column) -> dict[str, Column]:
    """Stop row and last hit per role, scanning rows in order as the text readers do."""
    first_u = F.array_min(F.transform(F.filter(rs, lambda r: r["lu"].isNotNull()), lambda r: r["row_no"]))
    first_e = F.array_min(F.transform(F.filter(rs, lambda r: r["le"].isNotNull()), lambda r: r["row_no"]))
    stop = F.greatest(first_u, first_e)
    stop = F.when(first_u.isNotNull() & first_e.isNotNull(), stop)
    limit = F.coalesce(stop, F.lit(TEXT_HEADER_ROWS))

    def last(role: str) -> Column:
        hits = F.filter(rs, lambda r: r[role].isNotNull() & (r["row_no"] <= limit))
        return F.array_max(F.transform(hits, lambda r: F.struct(r["row_no"].alias("row_no"), r[role].alias("c"))))

    return {"stop": stop, "u": last("lu"), "e": last("le")}


def find_html_header(cells: DataFrame, fmt: str | None = "html") -> DataFrame:
    """HTML header in rows 1-5: 'usuario'/'user'/'login' or else 'correo'/'email'/'mail'.

    Markup is removed from cells first. The scan stops after the row by which both roles have a
    hit; each role takes its last hit up to there. Tables without both roles give no row.
    """
    rows = _text_header_rows(cells, fmt, HTML_USER_TOKENS, HTML_EMAIL_TOKENS, markup=True)
    r = _scan_roles(F.col("rs"))
    return (rows.select(*GRID, r["stop"].alias("stop"), r["u"].alias("u"), r["e"].alias("e"))
            .where(F.col("stop").isNotNull())
            .select(*GRID, F.col("u.c").cast("int").alias("user_col"), F.col("e.c").cast("int").alias("email_col"),
                    (F.col("stop") + 1).cast("bigint").alias("first_data_row")))


def find_delimited_header(cells: DataFrame, fmt: str | None = "delimited", widths: DataFrame | None = None) -> DataFrame:
    """Delimited header in lines 1-5 ('usuario'/'user', 'correo'/'email'), else columns 1 and 2.

    Both roles found: their columns, data after the stop row. Neither found and line 1 has two
    or more cells: columns 1 and 2 from line 1. Otherwise the unresolved column is null and the
    grid carries the error 'unresolved column'.
    """
    grids = _grids(cells, fmt)
    rows = _text_header_rows(grids, None, DELIMITED_USER_TOKENS, DELIMITED_EMAIL_TOKENS, markup=False)
    if widths is None:
        width1 = grids.groupBy(*GRID).agg(F.max(F.when(F.col("row_no") == 1, F.size("cells"))).alias("w1"))
    else:
        width1 = _grids(widths, fmt).select(*GRID, "w1")
    r = _scan_roles(F.col("rs"))
    scanned = (width1.join(rows, GRID, "left")
               .select(*GRID, "w1", r["stop"].alias("stop"), r["u"].alias("u"), r["e"].alias("e")))
    both = F.col("stop").isNotNull()
    neither = F.col("u").isNull() & F.col("e").isNull()
    default = neither & (F.coalesce(F.col("w1"), F.lit(0)) >= 2)
    last_row = F.greatest(F.col("u.row_no"), F.col("e.row_no"))
    return scanned.select(
        *GRID,
        F.when(default, F.lit(1)).otherwise(F.col("u.c")).cast("int").alias("user_col"),
        F.when(default, F.lit(2)).otherwise(F.col("e.c")).cast("int").alias("email_col"),
        F.when(both, F.col("stop") + 1).when(neither, F.lit(1)).otherwise(last_row + 1).cast("bigint").alias("first_data_row"),
        F.when(both | default, F.lit(None).cast("string")).otherwise(F.lit("unresolved column")).alias("error"),
    )


def map_columns_by_name(cells: DataFrame, fmt: str | None = None) -> DataFrame:
    """Header row = lowest row_no. Each role takes its rightmost hit, else column 1 or 2."""
    header = _grids(cells, fmt).groupBy(*GRID).agg(F.min_by("cells", "row_no").alias("cells"),
                                                   F.min("row_no").alias("header_row"))
    n = normalized_cells()
    uflags = F.transform(n, lambda x: _contains_any(x, HTML_USER_TOKENS))
    eflags = F.transform(n, lambda x: ~_contains_any(x, HTML_USER_TOKENS) & _contains_any(x, HTML_EMAIL_TOKENS))
    return header.select(*GRID, F.coalesce(_last_hit(uflags), F.lit(1)).cast("int").alias("user_col"),
                         F.coalesce(_last_hit(eflags), F.lit(2)).cast("int").alias("email_col"),
                         (F.col("header_row") + 1).alias("first_data_row"))


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def profile_columns(cells: DataFrame) -> DataFrame:
    """Per grid and column: header name, data rows, filled data cells and a value type.

    The header is the lowest row; every other row (copies included) is a data row. The value
    type is 'empty', 'integer', 'decimal' or 'string' over the filled data cells.
    """
    grids = cells.groupBy(*GRID).agg(F.min("row_no").alias("header_row"), F.max(F.size("cells")).alias("width"),
                                     F.min_by("cells", "row_no").alias("header"))
    data = cells.join(grids.select(*GRID, "header_row"), GRID).where(F.col("row_no") > F.col("header_row"))
    data_rows = data.groupBy(*GRID).agg(F.count(F.lit(1)).alias("data_rows"))
    values = (data.select(*GRID, F.posexplode("cells").alias("pos", "v"))
              .select(*GRID, (F.col("pos") + 1).alias("col"), F.coalesce(utrim("v"), F.lit("")).alias("v"))
              .where(F.col("v") != ""))
    stats = values.groupBy(*GRID, "col").agg(
        F.count(F.lit(1)).alias("non_blank"),
        F.bool_and(F.col("v").rlike(INTEGER_TEXT)).alias("all_int"),
        F.bool_and(F.col("v").rlike(DECIMAL_TEXT)).alias("all_dec"),
    )
    columns = F.when(F.col("width") >= 1, F.sequence(F.lit(1), F.col("width"))).otherwise(F.array().cast("array<int>"))
    cols = grids.select(*GRID, "header", F.explode(columns).alias("col"))
    out = cols.join(stats, [*GRID, "col"], "left").join(data_rows, GRID, "left")
    vtype = (F.when(F.coalesce(F.col("non_blank"), F.lit(0)) == 0, F.lit("empty"))
             .when(F.col("all_int"), F.lit("integer"))
             .when(F.col("all_dec"), F.lit("decimal"))
             .otherwise(F.lit("string")))
    return out.select(*GRID, F.col("col").cast("int").alias("col"),
                      F.coalesce(utrim(F.try_element_at("header", F.col("col"))), F.lit("")).alias("name"),
                      F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
                      F.coalesce(F.col("non_blank"), F.lit(0)).cast("bigint").alias("non_blank"),
                      vtype.alias("value_type"))


LAYOUT_COLUMNS = ["run_id", "source_file", "table_no", "format", "method", "user_col", "email_col",
                  "first_data_row", "error"]


# Rows of each grid that some layout rule looks at.
WINDOW_ROWS = max(WORKBOOK_HEADER_ROWS, INFER_WINDOW, POSITIONAL_WINDOW, TEXT_HEADER_ROWS)


def grid_widths(cells: DataFrame) -> DataFrame:
    """Per grid and format: its longest row (``width``) and the length of row 1 (``w1``)."""
    return cells.groupBy(*GRID, "format").agg(
        F.max(F.size("cells")).alias("width"),
        F.max(F.when(F.col("row_no") == 1, F.size("cells"))).alias("w1"),
    )


def workbook_layouts(cells: DataFrame, fmt: str = "workbook", widths: DataFrame | None = None) -> DataFrame:
    """Workbook grids: header search, else content inference, else position, else an error."""
    grids = (_grids(cells, fmt).select(*GRID).distinct() if widths is None
             else _grids(widths, fmt).select(*GRID))
    cand = (find_workbook_header(cells, fmt).withColumn("rank", F.lit(1)).withColumn("method", F.lit("header"))
            .unionByName(infer_columns(cells, fmt).withColumn("rank", F.lit(2)).withColumn("method", F.lit("content")))
            .unionByName(positional_layout(cells, fmt, widths).withColumn("rank", F.lit(3))
                         .withColumn("method", F.lit("position"))))
    best = cand.groupBy(*GRID).agg(F.min(F.struct("rank", "method", "user_col", "email_col", "first_data_row")).alias("b"))
    return (grids.join(best, GRID, "left")
            .select(*GRID, F.lit(fmt).alias("format"),
                    F.coalesce(F.col("b.method"), F.lit("none")).alias("method"),
                    F.col("b.user_col").alias("user_col"), F.col("b.email_col").alias("email_col"),
                    F.col("b.first_data_row").alias("first_data_row"),
                    F.when(F.col("b").isNull(), F.lit("no columns detected")).alias("error")))


def resolve_layouts(cells: DataFrame) -> DataFrame:
    """Every grid's username column, email column and first data row, or an error, by format.

    The whole cell table is read twice: once for the per-grid widths, and once to store the
    first rows of every grid (at most ``WINDOW_ROWS`` each) in the checkpoint folder. Every
    header and content rule then reads that small stored table instead of the cells.
    """
    widths = grid_widths(cells)
    window = materialize(cells.where(F.col("row_no").between(1, WINDOW_ROWS)), "layout-window")
    fixed = (_grids(widths, "fixed")
             .select(*GRID, F.lit("fixed").alias("format"), F.lit("fixed").alias("method"),
                     F.lit(FIXED_LAYOUT[0]).alias("user_col"), F.lit(FIXED_LAYOUT[1]).alias("email_col"),
                     F.lit(FIXED_LAYOUT[2]).cast("bigint").alias("first_data_row"),
                     F.lit(None).cast("string").alias("error")))
    html = (_grids(widths, "html").select(*GRID).join(find_html_header(window), GRID, "left")
            .select(*GRID, F.lit("html").alias("format"), F.lit("header").alias("method"), "user_col", "email_col",
                    "first_data_row",
                    F.when(F.col("user_col").isNull(), F.lit("no header")).alias("error")))
    delimited = (find_delimited_header(window, widths=widths)
                 .select(*GRID, F.lit("delimited").alias("format"), F.lit("header").alias("method"), "user_col",
                         "email_col", "first_data_row", "error"))
    out = workbook_layouts(window, widths=widths)
    for part in (fixed, html, delimited):
        out = out.unionByName(part.select(*LAYOUT_COLUMNS))
    return out.select(*[F.col(c) for c in LAYOUT_COLUMNS]).withColumn("user_col", F.col("user_col").cast("int")) \
        .withColumn("email_col", F.col("email_col").cast("int"))
