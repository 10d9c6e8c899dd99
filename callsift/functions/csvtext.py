"""CSV records and fields out of decoded text, as regular-expression expressions.

Spark's CSV reader only reads files. Call files here arrive as bytes in a table (or as
``binaryFile`` rows), in several encodings and header layouts, so records are cut out
of the decoded text with ``regexp_extract_all`` and split into fields the same way.
Both run on the JVM inside whole-stage code generation; no Python touches the rows.

Two dialects share the comma separator and double-quote quoting with ``""`` as a quote
inside quotes:

* ``escape=True`` (standard): a backslash makes the next character literal, in or out
  of quotes, so ``\\"`` is a quote and an unquoted ``\\,`` is a comma.
* ``escape=False`` (line_cut): a backslash is an ordinary character.

A quote only opens a quoted section at the start of a field; elsewhere it is literal.
After a closing quote, characters up to the next separator are appended to the field.
A quote left open runs to the end of the text. Patterns are possessive, so matching
never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.text import _col

_ANY = r"[\s\S]"


def field_pattern(escape: bool) -> str:
    """One raw field (possibly empty), up to but not including its separator."""
    if escape:
        escaped = rf"\\(?:{_ANY}|\z)"  # a backslash that ends the text stands for itself
        quoted = rf'"(?:[^"\\]++|""|{escaped})*+(?:"|\z)(?:[^,\r\n](?:[^,\\\r\n]++|{escaped})*+)?'
        plain = rf'(?:[^,"\\\r\n]|{escaped})(?:[^,\\\r\n]++|{escaped})*+'
    else:
        quoted = r'"(?:[^"]++|"")*+(?:"|\z)[^,\r\n]*+'
        plain = r'[^,"\r\n][^,\r\n]*+'
    return f"(?:{quoted}|{plain})?"


def record_pattern(escape: bool) -> str:
    """One record and its line break (CR LF, CR or LF); group 1 is the record text."""
    f = field_pattern(escape)
    return rf"({f}(?:,{f})*+)(?:\r\n|\r|\n|\z)"


def records(text: Column | str, escape: bool) -> Column:
    """Every record of the text in order, blank lines included as ''.

    The match at the very end of the text is an empty record too; callers skip blank
    records after the header.
    """
    return F.regexp_extract_all(_col(text), F.lit(record_pattern(escape)), 1)


def first_record(text: Column | str, escape: bool) -> Column:
    """The first record of the text (the header), '' when the first line is blank."""
    return F.regexp_extract(_col(text), "^" + record_pattern(escape), 1)


def _unquote(f: Column, escape: bool) -> Column:
    if escape:
        inner = rf'^"((?:[^"\\]++|""|\\{_ANY})*+)"?({_ANY}*)$'
        trailing = F.regexp_extract(f, inner, 2)
        quoted = F.concat(
            F.regexp_replace(F.regexp_extract(f, inner, 1), rf'"(")|\\({_ANY})', "$1$2"),
            # The first character after a closing quote is taken as it is, even a
            # backslash; escapes apply from the next one on.
            F.substring(trailing, 1, 1),
            F.regexp_replace(F.substring(trailing, 2, 2147483647), rf"\\({_ANY})", "$1"),
        )
        plain = F.regexp_replace(f, rf"\\({_ANY})", "$1")
    else:
        inner = rf'^"((?:[^"]++|"")*+)"?({_ANY}*)$'
        quoted = F.concat(
            F.replace(F.regexp_extract(f, inner, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(f, inner, 2),
        )
        plain = f
    return F.when(f.startswith('"'), quoted).otherwise(plain)


def fields(record: Column | str, escape: bool) -> Column:
    """The record's field values, unquoted and unescaped, never trimmed; '' when empty."""
    record = _col(record)
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + "(" + field_pattern(escape) + ")"), 1)
    return F.transform(raw, lambda f: _unquote(f, escape))


def fit(values: Column, width: Column) -> Column:
    """Pad with NULL or truncate an array of fields to ``width`` entries."""
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size(values), F.lit(0)))
    return F.concat(F.slice(values, 1, width), pad)


def physical_lines(text: Column | str) -> Column:
    """Lines split at CR LF, CR or LF; a final line break adds no line."""
    text = _col(text)
    parts = F.split(text, r"\r\n|\r|\n", -1)
    ends_with_break = text.rlike(r"[\r\n]$")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def cut_lines_at(lines: Column, k: Column) -> Column:
    """Keep the first ``k`` comma pieces of each line that has more, quotes ignored.

    ``k`` NULL leaves every line unchanged.
    """

    def cut(line: Column) -> Column:
        pieces = F.split(line, ",", -1)
        return F.when(k.isNotNull() & (F.size(pieces) > k), F.array_join(F.slice(pieces, 1, k), ",")).otherwise(line)

    return F.transform(lines, cut)


def comment_position(header_line: Column, name: str = "COMMENTAIRE") -> Column:
    """0-based position of the first comma piece exactly equal to ``name``, else NULL."""
    pos = F.array_position(F.split(header_line, ",", -1), F.lit(name))
    return F.when(pos > 0, pos - 1)
