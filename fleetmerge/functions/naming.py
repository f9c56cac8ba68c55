"""Name rules as column expressions: section names of exports, instance keys of templates.

Section names (one expression, evaluated on executors):

1. Drop the last extension, split on ``-``, trim each part of white space, drop empty parts.
2. No part left: the first 31 characters of the base name.
3. Last part of six or more decimal digits (a collection stamp): the part before it, or itself
   when alone.
4. Otherwise the rightmost part holding an ASCII letter, or the last part when none has one.
5. A pick that is all digits is replaced by the rightmost part with an ASCII letter, if any.
6. The pick, trimmed, cut to 31 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest section name kept (the worksheet name limit of the workbook format).
MAX_SECTION_CHARS = 31

# Unicode white space and decimal digits, as the naming rules mean them.
_WS = r"[\t\n\u000B\f\r\u001C-\u001F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_DIGITS = r"\p{Nd}"


def base_name(file_name: Column) -> Column:
    """File name without its last extension; leading dots never start an extension."""
    return F.coalesce(
        F.nullif(F.regexp_extract(file_name, r"^(\.*[^.].*)\.[^.]*$", 1), F.lit("")),
        file_name,
    )


def strip_ws(s: Column) -> Column:
    return F.regexp_replace(s, F.lit(rf"^{_WS}+|{_WS}+$"), F.lit(""))


def _has_letter(p: Column) -> Column:
    return p.rlike("[A-Za-z]")


def section_name(file_name: Column) -> Column:
    """Section of an export, derived from its file name (empty when nothing usable is left)."""
    base = base_name(file_name)
    parts = F.filter(F.transform(F.split(base, "-", -1), strip_ws), lambda p: p != "")
    n = F.size(parts)
    last = F.try_element_at(parts, F.lit(-1))
    lettered = F.filter(parts, _has_letter)
    rightmost_lettered = F.try_element_at(lettered, F.lit(-1))
    stamp_like = last.rlike(rf"^{_DIGITS}{{6,}}$")
    before_last = F.when(n >= 2, F.try_element_at(parts, F.lit(-2))).otherwise(last)
    pick = F.when(stamp_like, before_last).otherwise(F.coalesce(rightmost_lettered, last))
    pick = F.when(pick.rlike(rf"^{_DIGITS}+$"), F.coalesce(rightmost_lettered, pick)).otherwise(pick)
    picked = F.substring(strip_ws(pick), 1, MAX_SECTION_CHARS)
    return F.when(n == 0, F.substring(base, 1, MAX_SECTION_CHARS)).otherwise(picked)


def instance_key(file_name: Column) -> Column:
    """First ``_``-separated part of a template's base name that starts with ``INS``."""
    parts = F.split(base_name(file_name), "_", -1)
    return F.try_element_at(F.filter(parts, lambda p: p.startswith("INS")), F.lit(1))


def is_word_template(file_name: Column) -> Column:
    """A ``.docx`` file in any letter case that is not an editor's ``~$`` lock file."""
    return F.lower(file_name).endswith(".docx") & ~file_name.startswith("~$")
