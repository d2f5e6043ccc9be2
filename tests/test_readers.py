"""Layout rules and readers on small grids built here, one case per rule."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rollcall.operators import layout as lay
from rollcall.operators import readers
from rollcall.operators.roles import held_out_accuracy
from rollcall.sources.tables import read_table

CELLS_SCHEMA = "run_id string, source_file string, format string, table_no int, row_no bigint, cells array<string>"


def grid(spark, fmt, rows, name="g.xlsx", table_no=1, first_row=1):
    data = [("run", name, fmt, table_no, first_row + i, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, CELLS_SCHEMA)


def layout_of(df):
    rows = df.collect()
    assert len(rows) <= 1
    return None if not rows else (rows[0]["user_col"], rows[0]["email_col"], rows[0]["first_data_row"])


def test_workbook_header_in_second_row(spark):
    g = grid(spark, "workbook", [["Informe"], ["Nombre", "Usuario", "Correo"], ["A", "ana", "a@x.test"]])
    assert layout_of(lay.find_workbook_header(g)) == (2, 3, 3)


def test_workbook_header_email_phrase(spark):
    g = grid(spark, "workbook", [["Usuario", "Correo del usuario"], ["ana", "a@x.test"]])
    assert layout_of(lay.find_workbook_header(g)) == (1, 2, 2)


def test_english_header_falls_back_to_content(spark):
    g = grid(spark, "workbook", [["User", "Email"], ["anna", "a@x.test"], ["bob", "b@x.test"]])
    assert layout_of(lay.find_workbook_header(g)) is None
    assert layout_of(lay.infer_columns(g)) == (1, 2, 1)
    rows = {(r["username"], r["email"]) for r in readers.read_workbook_roster(g).collect()}
    assert rows == {("anna", "a@x.test"), ("bob", "b@x.test")}


def test_short_values_leave_username_on_email_column(spark):
    g = grid(spark, "workbook", [["1", "a@x.test"], ["2", "b@x.test"]])
    assert layout_of(lay.infer_columns(g)) == (2, 2, 1)


def test_half_addresses_is_not_enough(spark):
    g = grid(spark, "workbook", [["anna", "-", "a@x.test"], ["bobby", "-", "none"]])
    assert layout_of(lay.infer_columns(g)) is None
    assert layout_of(lay.positional_layout(g)) == (1, 2, 1)


def test_capital_addresses_fail_the_address_test(spark):
    g = grid(spark, "workbook", [["A@X.TEST"], ["B@X.TEST"]])
    assert layout_of(lay.infer_columns(g)) is None
    assert layout_of(lay.positional_layout(g)) == (1, 1, 1)


def test_workbook_email_filled_and_first_username_kept(spark):
    g = grid(spark, "workbook", [["Usuario", "Correo"], ["Bo", None], ["Bo", "b@x.test"], ["bo", "c@x.test"]])
    rows = {(r["username"], r["email"]) for r in readers.read_workbook_roster(g).collect()}
    assert rows == {("Bo", "bo"), ("bo", "c@x.test")}


def test_email_only_rows_share_empty_username(spark):
    g = grid(spark, "workbook", [["Usuario", "Correo"], [None, "a@x.test"], ["", "b@x.test"]])
    rows = {(r["username"], r["email"]) for r in readers.read_workbook_roster(g).collect()}
    assert rows == {("", "a@x.test")}


def test_empty_sheet_has_no_layout(spark):
    g = grid(spark, "workbook", [[]])
    out = lay.workbook_layouts(g).collect()
    assert out[0]["error"] == "no columns detected"


def test_fixed_layout(spark):
    g = grid(spark, "fixed", [["Listado"], [""], ["Usuario", "", "", "", "", "Correo"],
                              ["Ana", "", "", "", "", "ANA@X.TEST"], ["bo"]], name="Listado_Usuarios.xlsx")
    rows = {(r["username"], r["email"]) for r in readers.read_fixed_layout(g).collect()}
    assert rows == {("Ana", "ana@x.test"), ("bo", "")}


def test_html_header_roles_from_last_hit(spark):
    g = grid(spark, "html", [["Login", "User name", "Mail"], ["a", "b", "c@x.test"]], name="t.xls")
    assert layout_of(lay.find_html_header(g)) == (2, 3, 2)


def test_html_tables_first_table_wins_and_tags_go(spark):
    t1 = grid(spark, "html", [["Usuario", "Correo"], ["<b>ana</b>", "A@x.test"]], name="t.xls", table_no=1)
    t2 = grid(spark, "html", [["Correo", "Usuario"], ["z@x.test", "ana"], ["q@x.test", "cy"]], name="t.xls", table_no=2)
    rows = {(r["username"], r["email"], r["table_no"]) for r in readers.read_html_tables(t1.unionByName(t2)).collect()}
    assert rows == {("ana", "a@x.test", 1), ("cy", "q@x.test", 2)}


def test_delimited_one_role_is_an_error(spark):
    g = grid(spark, "delimited", [["usuario;correo;a", "b"], ["x", "y"]], name="d.xls")
    out = lay.find_delimited_header(g).collect()[0]
    assert out["error"] == "unresolved column"
    assert readers.read_delimited(g).count() == 0
    assert readers.delimited_errors(g).count() == 1


def test_delimited_defaults_to_first_two_columns(spark):
    g = grid(spark, "delimited", [["ana", "a@x.test"], ["bo", ""]], name="d.xls")
    assert layout_of(lay.find_delimited_header(g).drop("error")) == (1, 2, 1)
    rows = {(r["username"], r["email"]) for r in readers.read_delimited(g).collect()}
    assert rows == {("ana", "a@x.test")}


def test_delimited_both_cells_read_as_username(spark):
    g = grid(spark, "delimited", [["usuario", "correo del usuario"], ["ana", "a@x.test"]], name="d.xls")
    assert lay.find_delimited_header(g).collect()[0]["error"] == "unresolved column"


def test_map_columns_by_name_defaults(spark):
    g = grid(spark, "delimited", [["Nombre", "Apellido", "Login"], ["a", "b", "c"]], name="d.xls")
    assert layout_of(lay.map_columns_by_name(g)) == (3, 2, 2)


def test_profile_columns(spark):
    g = grid(spark, "workbook", [[" Id ", "Monto", "Nombre", "Nada"], ["1", "1.5", "ana"], ["-2", "3", "bo", " "]])
    got = {r["col"]: (r["name"], r["data_rows"], r["non_blank"], r["value_type"])
           for r in lay.profile_columns(g).collect()}
    assert got == {1: ("Id", 2, 2, "integer"), 2: ("Monto", 2, 2, "decimal"), 3: ("Nombre", 2, 2, "string"),
                   4: ("Nada", 2, 0, "empty")}


def test_column_roles_held_out_accuracy(spark):
    # Invented accounts for the test: grids with username and email in varying positions.
    grids = []
    for g in range(40):
        width = 3 + g % 3
        ucol, ecol = g % width, (g + 1 + g % 2) % width
        if ucol == ecol:
            ecol = (ecol + 1) % width
        header = [f"Extra {k}" for k in range(width)]
        header[ucol], header[ecol] = "Usuario", "Correo"
        rows = [header]
        for i in range(12):
            row = [f"{(i * 7 + k) % 100}" for k in range(width)]
            row[ucol] = f"user{g}x{i}"
            row[ecol] = f"person{g}.{i}@corp{g % 4}.test"
            rows.append(row)
        grids.append(grid(spark, "workbook", rows, name=f"g{g}.xlsx"))
    cells = grids[0]
    for other in grids[1:]:
        cells = cells.unionByName(other)
    score = held_out_accuracy(cells).first()
    assert score["grids"] > 5
    assert score["email_accuracy"] >= 0.9 and score["user_accuracy"] >= 0.9


def _readers_one_format_at_a_time(cells):
    layouts = lay.resolve_layouts(cells)
    parts = [
        readers.read_fixed_layout(cells).withColumn("format", F.lit("fixed")),
        readers.read_workbook_roster(cells, layouts.where(F.col("format") == "workbook")).withColumn("format", F.lit("workbook")),
        readers.read_html_tables(cells, layouts.where(F.col("format") == "html")).withColumn("format", F.lit("html")),
        readers.read_delimited(cells, layouts.where(F.col("format") == "delimited")).withColumn("format", F.lit("delimited")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_id", "source_file", "format", "username", "email", "table_no", "row_no")


def test_extract_roster_equals_the_readers_one_format_at_a_time(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        cells = read_table(spark, folder, "roster_cells")
        got = Counter(tuple(r) for r in readers.extract_roster(cells).collect())
        want = Counter(tuple(r) for r in _readers_one_format_at_a_time(cells).collect())
        assert got == want and sum(got.values()) > 0


def test_resolve_layouts_matches_each_rule(spark, sf001):
    cells = read_table(spark, sf001, "roster_cells")
    got = {tuple(r[c] for c in ("run_id", "source_file", "table_no", "format")): r
           for r in lay.resolve_layouts(cells).collect()}
    header = {tuple(r[c] for c in ("run_id", "source_file", "table_no")): r for r in lay.find_html_header(cells).collect()}
    for key, r in header.items():
        row = got[(*key, "html")]
        assert (row["user_col"], row["email_col"], row["first_data_row"]) == (r["user_col"], r["email_col"], r["first_data_row"])
    delimited = {tuple(r[c] for c in ("run_id", "source_file", "table_no")): r for r in lay.find_delimited_header(cells).collect()}
    for key, r in delimited.items():
        row = got[(*key, "delimited")]
        assert (row["user_col"], row["email_col"], row["error"]) == (r["user_col"], r["email_col"], r["error"])
    widths = lay.grid_widths(cells)
    assert len(got) == widths.count()
