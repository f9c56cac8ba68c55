"""Column expressions that parse a whole CSV export held in one binary value.

Each export is small (kilobytes to a few megabytes) and is parsed inside one task, entirely with
JVM-side expressions: one regular-expression pass cuts the text into field tokens, array
functions group the tokens into records, and quoting and null tokens are resolved per field.
The dialect is the one the exports are written in: comma separated, ``"`` quoting with doubled
quotes inside, quoted fields may hold commas and line breaks, a backslash is an ordinary
character, LF, CRLF and lone CR end a record, and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values read as null (case-sensitive; NONE is a real value).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# One field plus the character(s) that end it. A field opening with a quote runs to its closing
# quote (doubled quotes stay inside) and may go on unquoted; any other field runs to the next
# comma or line break. The empty field at the very end of the text exists only after a comma.
_QUOTED = r'"(?:[^"]++|"")*+"'
TOKEN_PATTERN = r'(?:(?<=,)|(?!\z))(?:' + _QUOTED + r'[^,\r\n]*+|[^,\r\n]*+)(?:,|\r\n|\n|\r|\z)'
_CLOSED_QUOTE = "^" + _QUOTED


def _strip_terminator(tok: Column) -> Column:
    n = F.length(tok)
    return (
        F.when(tok.endswith("\r\n"), F.substring(tok, F.lit(1), n - 2))
        .when(tok.endswith(",") | tok.endswith("\n") | tok.endswith("\r"), F.substring(tok, F.lit(1), n - 1))
        .otherwise(tok)
    )


def tokens(text: Column) -> Column:
    """All field tokens of a CSV text, each still carrying its terminator."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def with_raw_records(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out`` (array<array<string>>): the records of ``text``, fields still quoted as written.

    Each intermediate array is its own column, so the lambdas below index a computed array
    instead of re-evaluating the expression that builds it.
    """
    df = df.withColumn("_toks", tokens(text))
    df = df.withColumn("_fields", F.transform("_toks", _strip_terminator)).withColumn(
        "_ends",
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.size("_toks"), F.lit(1))),
            lambda i: (i <= F.size("_toks")) & ~F.try_element_at(F.col("_toks"), i).endswith(","),
        ),
    ).drop("_toks")

    def record(end: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(1)).otherwise(F.try_element_at(F.col("_ends"), k) + 1)
        return F.slice(F.col("_fields"), start, end - start + 1)

    return df.withColumn(out, F.transform("_ends", record)).drop("_fields", "_ends")


def unquote(field: Column) -> Column:
    """Remove a field's quoting: outer quotes go and doubled quotes become one."""
    inner = F.regexp_replace(field, F.lit('^"((?:[^"]++|"")*+)"'), F.lit("$1"))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def has_open_quote(records: Column) -> Column:
    """True when some field opens a quote that is never closed before the end of the text."""
    return F.exists(
        records,
        lambda rec: F.exists(rec, lambda f: f.startswith('"') & ~f.rlike(_CLOSED_QUOTE)),
    )


def is_blank_record(rec: Column) -> Column:
    return (F.size(rec) == 1) & (F.element_at(rec, 1) == "")


def to_value(field: Column) -> Column:
    """Field text with quoting resolved; null when it equals a null token."""
    v = unquote(field)
    return F.when(v.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def header_names(header: Column) -> Column:
    """Column names of a header: a blank name becomes ``Unnamed: i`` and a name repeated within
    the header gets ``.1``, ``.2`` ... on its later copies, passing over names the header has."""
    named = F.transform(
        header, lambda h, i: F.when(h == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(h)
    )

    def rename(h: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(named, F.lit(1), F.greatest(i, F.lit(1))), lambda x: x == h))
        seen = F.when(i == 0, F.lit(0)).otherwise(earlier)
        numbered = F.transform(F.sequence(F.lit(1), 2 * F.size(named)), lambda k: F.concat(h, F.lit("."), k.cast("string")))
        return F.when(seen == 0, h).otherwise(F.get(F.array_except(numbered, named), seen - 1))

    return F.transform(named, rename)
