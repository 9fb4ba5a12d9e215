"""Header discovery and typed parsing of decoded workbook grids.

``sheet_rows`` holds every workbook as rows of cell texts (``cells``, from
column A, NULL for a blank cell). Fact sheets have a few title rows, a header
row, then data; their schema is discovered per file:

* attendance: the header is the first row whose first cell, upper-cased but
  not stripped, is 'N'; the site column is the leftmost header cell whose
  lower-cased text contains 'sede', 'operativa', 'evaluación' or 'aplicación';
* inventory: the header is the first row with a cell mentioning
  'sede operativa' in any case, and header names are stripped.

Only the first sheet (smallest ``sheet_no``) of a file is searched. Discovery
produces one small row per file; the data rows are then parsed by a join of
``sheet_rows`` with that per-file table, never by a loop over files. The table
is sent to every executor, so the grids themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.numbers import measure_value
from cuadre.functions.text import strip_ws
from cuadre.operators.routing import APPLICANTS, FORMS, INSTRUMENTS, latest_file_per_slot, route

ATTENDANCE_MARKER = "N"
INVENTORY_PHRASE = "sede operativa"
# Words that mark the site column of an attendance sheet (accented as written).
SITE_KEYWORDS = ("sede", "operativa", "evaluación", "aplicación")
# Attendance measure headers, matched exactly (no stripping, case matters).
ATTENDANCE_HEADERS = (
    ("registered", "Postulantes"),
    ("at_venue", "Asistencia al Local"),
    ("in_room", "Asistencia en Aula"),
    ("inconsistencies", "Casos de inconsistencia"),
)
# Inventory headers, matched exactly after stripping.
INVENTORY_HEADERS = (
    ("site", "Sede Operativa"),
    ("venue", "Local"),
    ("item_type", "Tipo"),
    ("qty", "Inventario en campo"),
)


def first_sheets(sheet_rows: DataFrame) -> DataFrame:
    """(file_id, sheet, sheet_no) of each file's first sheet."""
    # Picking a text sorts its input, so that is left for the few distinct sheets.
    return sheet_rows.select("file_id", "sheet", "sheet_no").distinct().groupBy("file_id").agg(
        F.min("sheet_no").alias("sheet_no"),
        F.min_by("sheet", "sheet_no").alias("sheet"),
    )


def routed_files(uploads: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Uploaded files routed to a slot of one of ``kinds``; a name can give a kind but no track, and so no slot."""
    return route(uploads).where(F.col("kind").isin(*kinds) & F.col("slot").isNotNull())


def header_rows(uploads: DataFrame, sheet_rows: DataFrame, kinds: tuple[str, ...], is_header) -> DataFrame:
    """Per routed file with rows: its first sheet and the first row satisfying ``is_header``."""
    files = routed_files(uploads, kinds).select("file_id", "batch_id")
    sheets = first_sheets(sheet_rows.select("file_id", "sheet", "sheet_no"))
    candidates = (
        sheet_rows.where(is_header)
        .select("file_id", "sheet_no", "row_no", "cells")
        .join(sheets.select("file_id", "sheet_no"), ["file_id", "sheet_no"], "left_semi")
        .groupBy("file_id")
        .agg(F.min("row_no").alias("header_row_no"), F.min_by("cells", "row_no").alias("header"))
    )
    return (
        files.join(sheets, "file_id")
        .join(candidates, "file_id", "left")
        .select("file_id", "batch_id", "sheet", "sheet_no", "header_row_no", "header")
    )


def attendance_header_rows(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Header row of every applicants workbook: first row whose first cell is 'N' (upper-cased)."""
    is_header = F.upper(F.get(F.col("cells"), 0)) == F.lit(ATTENDANCE_MARKER)
    return header_rows(uploads, sheet_rows, (APPLICANTS,), F.coalesce(is_header, F.lit(False)))


def inventory_header_rows(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Header row of every instrument or form workbook: first row mentioning 'sede operativa'."""
    # The phrase has no line break, so it can't reach from one cell into the next.
    is_header = F.array_join("cells", "\n").rlike(f"(?i){INVENTORY_PHRASE}")
    return header_rows(uploads, sheet_rows, (INSTRUMENTS, FORMS), is_header)


def site_key_position(header: str) -> Column:
    """1-based position of the leftmost header cell naming the site; NULL without one."""
    flags = F.transform(
        header,
        lambda c: F.coalesce(
            F.exists(F.array(*[F.lit(k) for k in SITE_KEYWORDS]), lambda k: F.lower(c).contains(k)),
            F.lit(False),
        ),
    )
    pos = F.array_position(flags, True)
    return F.when(pos > 0, pos.cast("int"))


def site_key_column(headers: DataFrame) -> DataFrame:
    """1-based position and text of the leftmost header cell naming the site."""
    pos = site_key_position("header")
    return headers.where(F.col("header").isNotNull()).select(
        "file_id", pos.alias("key_col_no"), F.get(F.col("header"), pos - 1).alias("key_header")
    )


def _position(header: str, name: str, stripped: bool):
    """1-based position of the leftmost header cell equal to ``name`` (0 when absent)."""
    col = F.transform(header, lambda c: strip_ws(c)) if stripped else F.col(header)
    return F.array_position(col, name).cast("int")


def _cell(pos):
    """The cell at a 1-based position, NULL when the position is 0 or past the row's end."""
    return F.when(pos > 0, F.get(F.col("cells"), pos - 1))


def chosen_files(uploads: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """The file that counts per (batch, slot) for slots of the given kinds."""
    latest = latest_file_per_slot(uploads)
    kind_of_slot = (
        F.when(F.col("slot").endswith("_inst"), F.lit(INSTRUMENTS))
        .when(F.col("slot").endswith("_fa"), F.lit(FORMS))
        .otherwise(F.lit(APPLICANTS))
    )
    return latest.withColumn("kind", kind_of_slot).where(F.col("kind").isin(*kinds))


def attendance_sheet_parse(uploads: DataFrame, sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed attendance rows of the chosen applicants file of each (batch, slot).

    ``headers`` is the table of :func:`attendance_header_rows`, for callers that have it.
    """
    headers = attendance_header_rows(uploads, sheet_rows) if headers is None else headers
    keys = site_key_column(headers)
    files = (
        chosen_files(uploads, (APPLICANTS,))
        .select("batch_id", "slot", "file_id")
        .join(headers.drop("batch_id"), "file_id")
        .join(keys, "file_id")
        .where(F.col("header_row_no").isNotNull() & F.col("key_col_no").isNotNull())
        .select(
            "file_id", "batch_id", "slot", "sheet_no", "header_row_no", "key_col_no",
            *[_position("header", h, stripped=False).alias(f"pos_{m}") for m, h in ATTENDANCE_HEADERS],
        )
    )
    rows = sheet_rows.select("file_id", "sheet_no", "row_no", "cells").join(
        F.broadcast(files), ["file_id", "sheet_no"]
    )
    rows = rows.where(F.col("row_no") > F.col("header_row_no"))
    return rows.select(
        "batch_id",
        F.upper("slot").alias("track"),
        "file_id",
        "row_no",
        _cell(F.col("key_col_no")).alias("site"),
        *[F.when(F.col(f"pos_{m}") > 0, measure_value(_cell(F.col(f"pos_{m}")))).otherwise(F.lit(0.0)).alias(m)
          for m, _ in ATTENDANCE_HEADERS],
    )


def inventory_sheet_parse(uploads: DataFrame, sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed inventory rows of the chosen instrument and form file of each (batch, slot).

    A file whose stripped header lacks any of the four columns yields no rows.
    ``headers`` is the table of :func:`inventory_header_rows`, for callers that have it.
    """
    headers = inventory_header_rows(uploads, sheet_rows) if headers is None else headers
    files = (
        chosen_files(uploads, (INSTRUMENTS, FORMS))
        .select("batch_id", "slot", "kind", "file_id")
        .join(headers.drop("batch_id"), "file_id")
        .where(F.col("header_row_no").isNotNull())
        .select(
            "file_id", "batch_id", "slot", "kind", "sheet_no", "header_row_no",
            *[_position("header", h, stripped=True).alias(f"pos_{m}") for m, h in INVENTORY_HEADERS],
        )
    )
    for m, _ in INVENTORY_HEADERS:
        files = files.where(F.col(f"pos_{m}") > 0)
    rows = sheet_rows.select("file_id", "sheet_no", "row_no", "cells").join(
        F.broadcast(files), ["file_id", "sheet_no"]
    )
    rows = rows.where(F.col("row_no") > F.col("header_row_no"))
    return rows.select(
        "batch_id",
        F.upper(F.split("slot", "_").getItem(0)).alias("track"),
        "kind",
        "file_id",
        "row_no",
        _cell(F.col("pos_site")).alias("site"),
        _cell(F.col("pos_venue")).alias("venue"),
        _cell(F.col("pos_item_type")).alias("item_type"),
        measure_value(_cell(F.col("pos_qty"))).alias("qty"),
    )


# --- template plans ---------------------------------------------------------

SITE_PLAN_CELLS = (("cell_a", 1), ("site", 2), ("cell_c", 3), ("control", 4), ("cell_e", 5))
FORM_EXPECTED = (
    "exp_receipt_record", "exp_room_record", "exp_attendance_list", "exp_booklet_removal_list",
    "exp_objection_reply", "exp_extra_instruments_log", "exp_cae_incidents", "exp_breach_record",
    "exp_health_incidents", "exp_venue_incidents", "exp_prosecutor_record", "exp_envelopes",
)
# Column positions (1-based) of the venue plan sheets: A-D keys and carried
# cells, then expected instruments and the twelve expected forms.
VENUE_PLAN_CELLS = {
    "OP1": (("cell_a", 1), ("site", 2), ("venue", 3), ("cell_d", 4), ("exp_booklets", 7),
            ("exp_answer_sheets", 8), ("exp_booklets_nom", 9), ("exp_answer_sheets_nom", 10))
    + tuple((name, 28 + i) for i, name in enumerate(FORM_EXPECTED)),
    "OP2": (("cell_a", 1), ("site", 2), ("venue", 3), ("cell_d", 4), ("exp_booklets", 5),
            ("exp_answer_sheets", 6), ("exp_booklets_nom", None), ("exp_answer_sheets_nom", None))
    + tuple((name, 18 + i) for i, name in enumerate(FORM_EXPECTED)),
}


def template_files(uploads: DataFrame, sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """Per batch, the file with the largest upload_seq among those holding a sheet named ``sheet``."""
    having = sheet_rows.where(F.col("sheet") == sheet).select("file_id", "sheet_no").distinct()
    files = uploads.select("file_id", "batch_id", "upload_seq").join(having, "file_id")
    return files.groupBy("batch_id").agg(
        F.max_by(F.struct("file_id", "sheet_no"), F.struct("upload_seq", "file_id")).alias("t")
    ).select("batch_id", F.col("t.file_id").alias("file_id"), F.col("t.sheet_no").alias("sheet_no"))


def _template_rows(uploads: DataFrame, sheet_rows: DataFrame, sheet: str) -> DataFrame:
    files = template_files(uploads, sheet_rows, sheet)
    return (
        sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") >= 2))
        .select("file_id", "sheet_no", "row_no", "cells")
        .join(F.broadcast(files), ["file_id", "sheet_no"])
    )


def template_site_plan_scan(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The ASISTENCIA plan of each workbook batch, columns by letter, from row 2."""
    rows = _template_rows(uploads, sheet_rows, "ASISTENCIA")
    cells = {name: F.get(F.col("cells"), pos - 1).alias(name) for name, pos in SITE_PLAN_CELLS}
    return rows.select(
        "batch_id", "file_id", "row_no", cells["cell_a"], cells["site"], cells["cell_c"], cells["control"], cells["cell_e"]
    )


def template_venue_plan_scan(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The OP1 and OP2 venue plans of each workbook batch, expected values by letter."""
    out = None
    for sheet, layout in VENUE_PLAN_CELLS.items():
        rows = _template_rows(uploads, sheet_rows, sheet)
        cols = [
            (F.get(F.col("cells"), pos - 1) if pos else F.lit(None).cast("string")).alias(name)
            for name, pos in layout
        ]
        part = rows.select("batch_id", "file_id", F.lit(sheet).alias("sheet"), "row_no", *cols)
        out = part if out is None else out.unionByName(part)
    return out
