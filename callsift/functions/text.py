"""Text clean-up expressions: missing-value tokens, Unicode trimming, header names.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the standard (local file) profile: exact, case-sensitive,
# matched before trimming.
STANDARD_NULL_TOKENS = ("", "NA", "NULL")

# Missing-value tokens of the line_cut (remote drop) profile: pandas' default NA
# strings, the empty string among them.
LINE_CUT_NULL_TOKENS = (
    "",
    "NA",
    "NULL",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters Python's str.strip() treats as whitespace: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero width space) is deliberately not among them.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_PY_WHITESPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often a lambda inside refers to it.

    Spark may otherwise copy the value's expression into the lambda and repeat it for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def null_tokens(c: Column | str, tokens=STANDARD_NULL_TOKENS) -> Column:
    """NULL when the whole value equals one of ``tokens`` (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; inner whitespace is kept.

    ``btrim`` with the character set scans code points from both ends, which is much
    cheaper than a regular expression over the whole value.
    """
    return F.btrim(_col(c), F.lit(_PY_WHITESPACE))


def trim_blank_to_null(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends and turn an empty result into NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))


def clean_text(c: Column | str, tokens=STANDARD_NULL_TOKENS) -> Column:
    """Missing-value tokens first, then trimming: ' NA ' ends as 'NA', not NULL."""
    return trim_blank_to_null(null_tokens(c, tokens))


def sanitize_name(c: Column | str) -> Column:
    """Turn a raw header field into a table column name.

    In order: strip Unicode whitespace, lower-case, space and '-' become '_', then
    every character outside 0-9, a-z and '_' is deleted (accents are deleted, not
    folded: 'Durée appel' gives 'dure_appel').
    """
    lowered = F.lower(strip_whitespace(c))
    underscored = F.regexp_replace(lowered, "[ -]", "_")
    return F.regexp_replace(underscored, "[^0-9a-z_]", "")


# Letters that are an ASCII letter with marks (é), and those letters without the marks (e).
_MARKED = "".join(c for c in map(chr, range(0x80, 0x3000)) if unicodedata.normalize("NFD", c)[0] < "\x80")
_UNMARKED = "".join(unicodedata.normalize("NFD", c)[0] for c in _MARKED)


def sanitize_accented_name(c: Column | str) -> Column:
    """As :func:`sanitize_name`, but letters lose their accents first: 'Durée appel' gives 'duree_appel'."""
    return sanitize_name(F.regexp_replace(F.translate(_col(c), _MARKED, _UNMARKED), r"\p{M}+", ""))


def sanitize_name_py(name: str) -> str:
    """Driver-side twin of :func:`sanitize_name`, for renaming a DataFrame's schema."""
    s = name.strip(_PY_WHITESPACE).lower().replace(" ", "_").replace("-", "_")
    return re.sub(r"[^0-9a-z_]", "", s)


def is_comment_name(c: Column | str) -> Column:
    """True for a header field naming the free-text comment column (any case, padded)."""
    return F.upper(strip_whitespace(c)) == F.lit("COMMENTAIRE")
