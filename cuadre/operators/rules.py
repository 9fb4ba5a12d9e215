"""Category rules: which item-type texts count toward which report column.

A rule is a list of literal patterns; an item type matches when it contains
any of them. Rules are independent, so one row can count in several
categories. Matching is case-insensitive but accent-sensitive on raw text
(OP1), or plain containment on folded text (OP2).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.text import contains_any, fold_text, ident, sql_string, strip_ws

# Instrument patterns, matched ignoring case on the raw item type.
PEDAGOGICAL_BOOKLET = "CUADERNILLO DE CONOCIMIENTOS PEDAGÓGICOS"
GENERAL_BOOKLET = "CUADERNILLO DE HABILIDADES GENERALES"
ANSWER_SHEET = "FICHA DE RESPUESTA"

# Auxiliary forms in report column order, with the pattern each form's
# column counts, matched ignoring case on the raw item type.
FORM_PATTERNS = (
    ("receipt_record", "ACTA DE RECEPCIÓN/DEVOLUCIÓN"),
    ("room_record", "ACTA DE APLICACIÓN DEL AULA"),
    ("attendance_list", "LISTA DE ASISTENCIA"),
    ("booklet_removal_list", "LISTA DE RETIRO DE CUADERNILLOS"),
    ("objection_reply", "ACTA DE RESPUESTA A OBSERVACIONES DEL DOCENTE"),
    ("extra_instruments_log", "REGISTRO DE ENTREGA INSTRUMENTOS ADICIONALES"),
    ("cae_incidents", "ACTA DE INCIDENCIAS DEL CAE"),
    ("breach_record", "ACTA DE INCUMPLIMIENTO DE PROCEDIMIENTOS"),
    ("health_incidents", "ACTA DE INCIDENCIAS DE SALUD"),
    ("venue_incidents", "ACTA DE INCIDENCIAS DEL LOCAL DE EVALUACIÓN"),
    ("prosecutor_record", "ACTA FISCAL"),
    ("envelopes", "SOBRES"),
)

# The same forms for the ACC report, matched on folded (lower-case ASCII)
# text; envelopes also accept the singular 'sobre'.
FOLDED_FORM_PATTERNS = (
    ("receipt_record", "acta de recepcion/devolucion"),
    ("room_record", "acta de aplicacion del aula"),
    ("attendance_list", "lista de asistencia"),
    ("booklet_removal_list", "lista de retiro de cuadernillos"),
    ("objection_reply", "acta de respuesta a observaciones del docente"),
    ("extra_instruments_log", "registro de entrega instrumentos adicionales"),
    ("cae_incidents", "acta de incidencias del cae"),
    ("breach_record", "acta de incumplimiento de procedimientos"),
    ("health_incidents", "acta de incidencias de salud"),
    ("venue_incidents", "acta de incidencias del local de evaluacion"),
    ("prosecutor_record", "acta fiscal"),
    ("envelopes", "sobre"),
)

# ACC instrument patterns on folded text.
FOLDED_PEDAGOGICAL_BOOKLET = "cuadernillo de conocimientos pedagog"
FOLDED_ANSWER_SHEET = "ficha de respuesta"

FORM_NAMES = tuple(n for n, _ in FORM_PATTERNS)
# Forms whose result is an exact-match check instead of a ratio.
CHECKED_FORMS = ("breach_record", "prosecutor_record")

# Categories of every instrument and form row, as summed per venue.
INSTRUMENT_CATEGORIES = (
    ("booklets", (PEDAGOGICAL_BOOKLET,)),
    ("booklets_general", (GENERAL_BOOKLET,)),
    ("answer_sheets", (ANSWER_SHEET,)),
)
FORM_CATEGORIES = tuple((n, (p,)) for n, p in FORM_PATTERNS)


@dataclass(frozen=True)
class Measure:
    """One counted report column: rows of ``slot`` whose type matches ``patterns``."""

    name: str
    slot: str
    patterns: tuple[str, ...]
    kind: str  # 'instrument' or 'form'


@dataclass(frozen=True)
class VenueReportSpec:
    """Configuration of a venue reconciliation report (one plan sheet)."""

    sheet: str
    key_policy: str  # 'strip': stripped, case and accents matter; 'fold': folded
    measures: tuple[Measure, ...]

    @property
    def instruments(self) -> tuple[Measure, ...]:
        return tuple(m for m in self.measures if m.kind == "instrument")

    @property
    def forms(self) -> tuple[Measure, ...]:
        return tuple(m for m in self.measures if m.kind == "form")

    @property
    def slots(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(m.slot for m in self.measures))


OP1 = VenueReportSpec(
    sheet="OP1",
    key_policy="strip",
    measures=(
        Measure("booklets", "asc_inst", (PEDAGOGICAL_BOOKLET,), "instrument"),
        Measure("answer_sheets", "asc_inst", (ANSWER_SHEET,), "instrument"),
        Measure("booklets_nom", "nom_inst", (PEDAGOGICAL_BOOKLET, GENERAL_BOOKLET), "instrument"),
        Measure("answer_sheets_nom", "nom_inst", (ANSWER_SHEET,), "instrument"),
    )
    + tuple(Measure(n, "asc_fa", (p,), "form") for n, p in FORM_PATTERNS),
)

OP2 = VenueReportSpec(
    sheet="OP2",
    key_policy="fold",
    measures=(
        Measure("booklets", "acc_inst", (FOLDED_PEDAGOGICAL_BOOKLET,), "instrument"),
        Measure("answer_sheets", "acc_inst", (FOLDED_ANSWER_SHEET,), "instrument"),
    )
    + tuple(Measure(n, "acc_fa", (p,), "form") for n, p in FOLDED_FORM_PATTERNS),
)


def key_expr(c: Column | str, policy: str) -> Column:
    """Join key of a site or venue cell under a key policy."""
    if policy == "fold":
        return fold_text(c)
    return strip_ws(c)


def type_text(c: Column | str, policy: str) -> Column:
    """Item-type text in the form patterns are compared against."""
    if policy == "fold":
        return fold_text(c)
    return F.lower(F.col(c) if isinstance(c, str) else c)


def pattern_match(text: Column, patterns: tuple[str, ...], policy: str) -> Column:
    """Containment of any pattern in prepared text; NULL text never matches."""
    needles = patterns if policy == "fold" else tuple(p.lower() for p in patterns)
    return contains_any(text, needles)


def match_sql(text_expr: str, patterns: tuple[str, ...], policy: str) -> str:
    """SQL test that prepared text contains any pattern (false for NULL text)."""
    needles = patterns if policy == "fold" else tuple(p.lower() for p in patterns)
    return "(" + " OR ".join(f"coalesce(contains({text_expr}, {sql_string(n)}), false)" for n in needles) + ")"


def pattern_pivot(
    facts: DataFrame,
    keys: list,
    measures: tuple[Measure, ...],
    policy: str,
    text_col: str = "type_text",
) -> DataFrame:
    """One aggregate with a conditional sum per measure (categories may overlap).

    ``facts`` needs ``slot``, ``qty`` and the prepared ``text_col``. Sums are
    NULL for groups without a matching row. Not ``pivot``: that would put each
    row in exactly one category.
    """
    aggs = [
        F.expr(
            f"sum(CASE WHEN slot = {sql_string(m.slot)} AND {match_sql(ident(text_col), m.patterns, policy)} "
            f"THEN qty END)"
        ).alias(m.name)
        for m in measures
    ]
    return facts.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("n_fact_rows"))


def categories_of(text: Column, categories, policy: str = "strip") -> Column:
    """Array of the category names whose patterns the prepared text matches."""
    return F.filter(
        F.array(*[F.when(pattern_match(text, pats, policy), F.lit(name)) for name, pats in categories]),
        lambda x: x.isNotNull(),
    )
