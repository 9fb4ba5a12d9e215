"""DuckDB SQL fragments that state the shared rules independently of Spark.

The reference statements beside each job are built from these, and the tests
run them in DuckDB over the same Parquet tables to check the Spark jobs.
"""

from __future__ import annotations

# Python's str.strip() whitespace: Unicode separators (Zs, Zl, Zp) plus the
# ASCII controls tab..carriage return, the separators U+001C..U+001F and U+0085.
WS_CLASS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x{85}]"

PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def measure(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '{PLAIN_DECIMAL_RE}') THEN CAST({s} AS DOUBLE) ELSE 0.0 END)"


def plain_number(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN regexp_matches({s}, '{PLAIN_DECIMAL_RE}') THEN CAST({s} AS DOUBLE) END)"


def expected(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN 0.0 ELSE {plain_number(expr)} END)"


def slot(name: str) -> str:
    n = f"replace(upper({name}), ' ', '')"
    kind = (
        f"(CASE WHEN contains({n}, 'POSTULANTE') THEN 'applicants' "
        f"WHEN contains({n}, 'INSTRUMENTO') THEN 'instruments' "
        f"WHEN contains({n}, 'FA') THEN 'forms' END)"
    )
    track = (
        f"(CASE WHEN contains({n}, 'ASC') THEN 'ASC' "
        f"WHEN contains({n}, 'NOM') AND coalesce({kind}, '') <> 'forms' THEN 'NOM' "
        f"WHEN contains({n}, 'ACC') THEN 'ACC' END)"
    )
    suffix = f"(CASE {kind} WHEN 'applicants' THEN '' WHEN 'instruments' THEN '_inst' WHEN 'forms' THEN '_fa' END)"
    return f"(lower({track}) || {suffix})"


def current(table: str, slots: tuple[str, ...] | None = None, order: str | None = None) -> str:
    """Subquery of current rows of ``table``: routed slot, latest upload, one copy per row."""
    slot_filter = ""
    if slots:
        slot_filter = " AND slot IN (" + ", ".join(f"'{s}'" for s in slots) + ")"
    order_by = f"ORDER BY {order}" if order else ""
    return f"""(
      SELECT * EXCLUDE (_rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY upload_id, row_no {order_by}) AS _rn
        FROM (SELECT t.*, {slot('t.file_name')} AS slot FROM {table} t) r
        WHERE slot IS NOT NULL{slot_filter}
          AND upload_id = (SELECT max(upload_id) FROM (SELECT u.upload_id, {slot('u.file_name')} AS s2, u.batch_id AS b2 FROM {table} u) x
                           WHERE x.s2 = r.slot AND x.b2 = r.batch_id)
      ) WHERE _rn = 1
    )"""
