"""Turn decoded grids into cleaned roster rows, with the rules of each reader.

| Rule                      | fixed  | workbook          | html       | delimited  |
| ------------------------- | ------ | ----------------- | ---------- | ---------- |
| layout                    | A, F   | header/content/.. | header     | header/1,2 |
| markup removed from cells | no     | no                | yes        | no         |
| heading rows dropped      | yes    | yes               | no         | no         |
| empty email takes user    | no     | yes               | no         | no         |
| row needs                 | either | either            | both       | both       |

Then the email is lower-cased and the first row per (run_id, source_file, username) in file
order (table_no, row_no, email) is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import is_header_like, strip_tags, utrim
from rollcall.operators import layout as lay
from rollcall.operators.clean import first_per_key

GRID = lay.GRID
ROSTER_COLUMNS = ["run_id", "source_file", "username", "email", "table_no", "row_no"]


def _cell(k: Column, markup: bool = False) -> Column:
    v = F.coalesce(F.try_element_at(F.col("cells"), k), F.lit(""))
    if markup:
        v = strip_tags(v)
    return F.coalesce(utrim(v), F.lit(""))


def _finish(rows: DataFrame, header_filter: bool, fill_email: bool, need_both: bool) -> DataFrame:
    if header_filter:
        rows = rows.where(~is_header_like(F.col("u"), F.col("e")))
    if fill_email:
        rows = rows.withColumn("e", F.when(F.col("e") == "", F.col("u")).otherwise(F.col("e")))
    if need_both:
        rows = rows.where((F.col("u") != "") & (F.col("e") != ""))
    else:
        rows = rows.where((F.col("u") != "") | (F.col("e") != ""))
    rows = rows.select("run_id", "source_file", F.col("u").alias("username"), F.lower("e").alias("email"),
                       "table_no", "row_no")
    kept = first_per_key(rows, ["run_id", "source_file", "username"], ["table_no", "row_no", "email"])
    return kept.select(*ROSTER_COLUMNS)


def read_fixed_layout(cells: DataFrame) -> DataFrame:
    """Fixed-layout grids: username in cell 1, email in cell 6, data from row 4."""
    u, e, first = lay.FIXED_LAYOUT
    rows = (cells.where((F.col("format") == "fixed") & (F.col("row_no") >= first))
            .select(*GRID, "row_no", _cell(F.lit(u)).alias("u"), _cell(F.lit(e)).alias("e")))
    return _finish(rows, header_filter=True, fill_email=False, need_both=False)


def _with_layout(cells: DataFrame, layouts: DataFrame, fmt: str, markup: bool = False) -> DataFrame:
    usable = layouts.where(F.col("user_col").isNotNull() & F.col("email_col").isNotNull()).select(
        *GRID, "user_col", "email_col", "first_data_row")
    return (cells.where(F.col("format") == fmt).join(usable, GRID)
            .where(F.col("row_no") >= F.col("first_data_row"))
            .select(*GRID, "row_no", _cell(F.col("user_col"), markup).alias("u"),
                    _cell(F.col("email_col"), markup).alias("e")))


def read_workbook_roster(cells: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """General workbook grids, with the layout found by header, content or position."""
    layouts = lay.workbook_layouts(cells) if layouts is None else layouts
    rows = _with_layout(cells, layouts, "workbook")
    return _finish(rows, header_filter=True, fill_email=True, need_both=False)


def read_html_tables(cells: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every HTML table with a recognised header, each with its own columns, in document order."""
    layouts = lay.find_html_header(cells) if layouts is None else layouts
    rows = _with_layout(cells, layouts, "html", markup=True)
    return _finish(rows, header_filter=False, fill_email=False, need_both=True)


def read_delimited(cells: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Delimited grids whose header (or the first two columns) resolves both roles."""
    layouts = lay.find_delimited_header(cells) if layouts is None else layouts
    rows = _with_layout(cells, layouts, "delimited")
    return _finish(rows, header_filter=False, fill_email=False, need_both=True)


def delimited_errors(cells: DataFrame) -> DataFrame:
    """One error row per delimited grid with an unresolved column; other grids are unaffected."""
    return lay.find_delimited_header(cells).where(F.col("error").isNotNull()).select(*GRID, "error")


def extract_roster(cells: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Cleaned roster rows of every grid of every format, one row per username per file.

    One pass for all formats: the cells are joined once to the layouts of their grids, the
    rules of the table above become column expressions of ``format``, and one grouped
    first-row aggregate keeps a row per (run_id, source_file, format, username). The result
    equals the union of the four readers applied one format at a time.
    """
    layouts = lay.resolve_layouts(cells) if layouts is None else layouts
    usable = layouts.where(F.col("user_col").isNotNull() & F.col("email_col").isNotNull()).select(
        *GRID, "format", "user_col", "email_col", "first_data_row")
    fmt = F.col("format")
    markup = fmt == "html"

    def cell(k: Column) -> Column:
        v = F.coalesce(F.try_element_at(F.col("cells"), k), F.lit(""))
        return F.coalesce(utrim(F.when(markup, strip_tags(v)).otherwise(v)), F.lit(""))

    rows = (cells.join(usable, [*GRID, "format"])
            .where(F.col("row_no") >= F.col("first_data_row"))
            .select(*GRID, "format", "row_no", cell(F.col("user_col")).alias("u"), cell(F.col("email_col")).alias("e")))
    drops_headings = fmt.isin("fixed", "workbook")
    rows = rows.where(~(drops_headings & is_header_like(F.col("u"), F.col("e"))))
    e = F.when((fmt == "workbook") & (F.col("e") == ""), F.col("u")).otherwise(F.col("e"))
    rows = rows.withColumn("e", e)
    needs_both = fmt.isin("html", "delimited")
    u_set, e_set = F.col("u") != "", F.col("e") != ""
    rows = rows.where(F.when(needs_both, u_set & e_set).otherwise(u_set | e_set))
    rows = rows.select("run_id", "source_file", "format", F.col("u").alias("username"), F.lower("e").alias("email"),
                       "table_no", "row_no")
    kept = first_per_key(rows, ["run_id", "source_file", "format", "username"], ["table_no", "row_no", "email"])
    return kept.select("run_id", "source_file", "format", "username", "email", "table_no", "row_no")
