"""Text cleaning for join keys, file routing and pattern matching.

All functions return Spark ``Column`` expressions that run inside the JVM,
so they stay within whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.cache
def whitespace_chars() -> str:
    """Every character that Python's ``str.strip()`` removes (Unicode whitespace)."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def ident(name: str) -> str:
    """A column name quoted as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(expr: str) -> str:
    """SQL text of :func:`strip_ws` applied to the SQL expression ``expr``."""
    return f"btrim({expr}, {sql_string(whitespace_chars())})"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; NULL stays NULL.

    Spark's ``trim`` only removes ASCII spaces, which would leave tabs and
    non-breaking spaces that spreadsheet exports often carry.
    """
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.btrim(c, F.lit(whitespace_chars()))


def compact_upper(c: Column | str) -> Column:
    """Upper-case and delete every ASCII space (the form file names are routed on)."""
    return F.replace(F.upper(_col(c)), F.lit(" "), F.lit(""))


def contains_any(text: Column, needles: tuple[str, ...] | list[str]) -> Column:
    """True when ``text`` contains any needle; NULL text gives false."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.coalesce(text.contains(n), F.lit(False))
    return cond


def contains_any_ignore_case(c: Column | str, patterns: tuple[str, ...] | list[str]) -> Column:
    """Unanchored, case-insensitive (accent-sensitive) literal search of any pattern."""
    return contains_any(F.lower(_col(c)), [p.lower() for p in patterns])


# --- accent, case and width folding -------------------------------------

def _fold_char(ch: str) -> str:
    """Fold one character: lower-case, compatibility-decompose, keep ASCII only."""
    decomposed = unicodedata.normalize("NFKD", ch.lower())
    return "".join(x for x in decomposed if ord(x) < 128)


@functools.cache
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """Per-character fold tables generated from the running Python's Unicode data.

    Returns ``(from_chars, to_chars, expansions)``: characters whose fold is
    one ASCII character (a ``translate`` table), and characters whose fold is
    two or more ASCII characters (such as the ligature fi or a vulgar half).
    Characters whose fold is empty are not listed; they are non-ASCII and are
    deleted by the final ASCII filter.
    """
    src, dst, multi = [], [], {}
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if cp < 128 and not ("A" <= ch <= "Z"):
            continue
        if cp >= 128 and unicodedata.category(ch) == "Cn":
            continue
        out = _fold_char(ch)
        if out == ch:
            continue
        if len(out) == 1:
            src.append(ch)
            dst.append(out)
        elif len(out) > 1:
            multi[ch] = out
    return "".join(src), "".join(dst), multi


def sql_string(value: str) -> str:
    """A Spark SQL string literal spelling every character as UTF-16 escapes."""
    units = value.encode("utf-16-be")
    return "'" + "".join(f"\\u{units[i]:02X}{units[i + 1]:02X}" for i in range(0, len(units), 2)) + "'"


@functools.cache
def _expansion_map_sql() -> str:
    """SQL for the map from multi-character-folding characters to their folds.

    Built as one expression so that it costs one call into the JVM, not one
    per entry.
    """
    _, _, multi = fold_tables()
    keys = ", ".join(sql_string(k) for k in multi)
    values = ", ".join(sql_string(v) for v in multi.values())
    return f"map_from_arrays(array({keys}), array({values}))"


def fold_sql(expr: str) -> str:
    """SQL text of :func:`fold_text` applied to the SQL expression ``expr``."""
    src, dst, multi = fold_tables()
    t = f"translate({strip_sql(expr)}, {sql_string(src)}, {sql_string(dst)})"
    multi_chars = sql_string("".join(multi))
    expanded = (
        f"array_join(transform(regexp_extract_all({t}, '(?s).', 0), "
        f"ch -> coalesce(element_at({_expansion_map_sql()}, ch), ch)), '')"
    )
    picked = f"CASE WHEN length(translate({t}, {multi_chars}, '')) < length({t}) THEN {expanded} ELSE {t} END"
    ascii_only = f"CASE WHEN octet_length({t}) = length({t}) THEN {t} ELSE regexp_replace({picked}, '[^\\\\x00-\\\\x7F]', '') END"
    return f"coalesce(replace({ascii_only}, '  ', ' '), '')"


def fold_text(c: Column | str) -> Column:
    """Accent-, case- and width-insensitive key.

    NULL gives ''. Otherwise: strip surrounding whitespace, lower-case,
    compatibility decomposition (NFKD), delete every non-ASCII character, then
    replace each pair of spaces by one in a single left-to-right pass (three
    spaces become two; there is no final strip).

    Lower-casing, NFKD and the ASCII filter act character by character, so
    they are applied as one generated per-character table: ``translate`` for
    one-character results (a hash lookup per character), then a map lookup
    only on the rare texts holding a character that expands to several. Most
    texts are plain ASCII after the first pass, and skip the others. The
    one-character pass comes first: an expansion such as '№' -> 'No' keeps the
    case NFKD gives it, since lower-casing precedes decomposition. The whole
    rule is one SQL expression, so building it costs one call into the JVM.
    """
    if isinstance(c, str):
        return F.expr(fold_sql(ident(c)))
    return _fold_column(c)


def _fold_column(c: Column) -> Column:
    """Column-expression form of :func:`fold_text` for inputs that are not plain columns."""
    src, dst, multi = fold_tables()
    s = F.translate(F.btrim(c, F.lit(whitespace_chars())), src, dst)
    expand_map = F.expr(_expansion_map_sql())
    has_expanding = F.length(F.translate(s, "".join(multi), "")) < F.length(s)
    expanded = F.array_join(
        F.transform(
            F.regexp_extract_all(s, F.lit("(?s)."), 0),
            lambda ch: F.coalesce(F.element_at(expand_map, ch), ch),
        ),
        "",
    )
    s = F.when(has_expanding, expanded).otherwise(s)
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    s = F.replace(s, F.lit("  "), F.lit(" "))
    return F.coalesce(s, F.lit(""))


def fold_text_py(value: str | None) -> str:
    """Pure-Python fold with the same rule as :func:`fold_text`, for tests and small helpers."""
    if value is None:
        return ""
    out = unicodedata.normalize("NFKD", value.strip().lower())
    out = out.encode("ascii", "ignore").decode("ascii")
    return out.replace("  ", " ")


def norm_text(c: Column | str) -> Column:
    """Fold, then collapse runs of spaces and strip: the form spelling clusters compare."""
    return F.trim(F.regexp_replace(fold_text(c), " +", " "))
