"""Encoding detection and decoding of file bytes, as built-in expressions.

A file's encoding is decided on its whole content: a byte-order mark first, then
whether every byte sequence is valid UTF-8, else Windows-1252. Latin-1 never fails to
decode, so it cannot serve as a fallback; cp1252 is read as ISO-8859-1 and its 27
printable characters in 0x80-0x9F are then mapped by ``translate``.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.text import _col

UTF8 = "utf-8"
UTF8_SIG = "utf-8-sig"
UTF16 = "utf-16"
CP1252 = "cp1252"
LATIN1 = "iso8859-1"

# The bytes 0x80-0x9F that Windows-1252 maps to printable characters, taken from
# Python's own codec table. The other five (81, 8D, 8F, 90, 9D) are undefined there.
_CP1252_DEFINED = []
_CP1252_UNDEFINED = []
for _b in range(0x80, 0xA0):
    try:
        _CP1252_DEFINED.append((chr(_b), bytes([_b]).decode("cp1252")))
    except UnicodeDecodeError:
        _CP1252_UNDEFINED.append(chr(_b))
CP1252_FROM = "".join(a for a, _ in _CP1252_DEFINED)
CP1252_TO = "".join(b for _, b in _CP1252_DEFINED)
CP1252_UNDEFINED = "".join(_CP1252_UNDEFINED)

_REPLACEMENT = "�"
# A Unicode noncharacter, reserved for internal use, marks genuine U+FFFD while the
# replacement characters of invalid bytes are removed.
_MARK = "﷐"


def encoding_of(content: Column | str) -> Column:
    """'utf-8-sig', 'utf-16', 'utf-8' or 'cp1252' from the bytes; NULL for no bytes."""
    content = _col(content)
    head3 = F.hex(F.substring(content, 1, 3))
    head2 = F.hex(F.substring(content, 1, 2))
    return (
        F.when(F.octet_length(content) == 0, F.lit(None).cast("string"))
        .when(head3 == "EFBBBF", F.lit(UTF8_SIG))
        .when(head2.isin("FFFE", "FEFF"), F.lit(UTF16))
        .when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
        .otherwise(F.lit(CP1252))
    )


def declared_encoding(content: Column | str, name: str) -> Column:
    """The encoding that a caller declares, in place of :func:`encoding_of`; NULL for no bytes.

    Any of Python's names for UTF-8, UTF-16, Windows-1252 and Latin-1 will do. A UTF-8
    byte-order mark is taken off, declared or not.
    """
    known = codecs.lookup(name).name
    if known not in (UTF8, UTF8_SIG, UTF16, CP1252, LATIN1):
        raise ValueError(f"files cannot be read as {name!r}")
    content = _col(content)
    label = F.lit(known)
    if known in (UTF8, UTF8_SIG):
        label = F.when(F.hex(F.substring(content, 1, 3)) == "EFBBBF", F.lit(UTF8_SIG)).otherwise(F.lit(UTF8))
    return F.when(F.octet_length(content) > 0, label)


def utf8_replacing(content: Column) -> Column:
    """Bytes read as UTF-8, one U+FFFD per maximal invalid subpart."""
    return F.make_valid_utf8(content.cast("string"))


def utf8_dropping(content: Column) -> Column:
    """Bytes read as UTF-8 with every invalid byte sequence left out.

    Genuine U+FFFD characters are kept: before the repair they are written as a marker and
    1, and the marker itself as marker and 0; both are restored after it.
    """
    raw = content.cast("string")
    swap = lambda c, old, new: F.replace(c, F.lit(old), F.lit(new))
    marked = swap(swap(raw, _MARK, _MARK + "0"), _REPLACEMENT, _MARK + "1")
    fixed = swap(F.make_valid_utf8(marked), _REPLACEMENT, "")
    restored = swap(swap(fixed, _MARK + "1", _REPLACEMENT), _MARK + "0", _MARK)
    return F.when(F.is_valid_utf8(raw), raw).otherwise(restored)


def cp1252_text(content: Column, drop_undefined: bool = False) -> Column:
    """Bytes read as Windows-1252; undefined bytes become U+0081 etc., or are dropped."""
    latin1 = F.decode(content, "ISO-8859-1")
    mapped = F.translate(latin1, CP1252_FROM, CP1252_TO)
    if drop_undefined:
        mapped = F.translate(mapped, CP1252_UNDEFINED, "")
    return mapped


def decode_text(content: Column | str, encoding: Column | str, lossy: bool = False) -> Column:
    """Decode bytes with a profiled encoding; byte-order marks are removed.

    UTF-8 with invalid sequences gets U+FFFD for each (or drops them when ``lossy``);
    UTF-16 follows its byte-order mark.
    """
    content, encoding = _col(content), _col(encoding)
    body = F.when(encoding == UTF8_SIG, F.substring(content, 4, 2147483647)).otherwise(content)
    utf8 = utf8_dropping(body) if lossy else utf8_replacing(body)
    return (
        F.when(encoding.isin(UTF8, UTF8_SIG), utf8)
        .when(encoding == UTF16, utf16_text(content, lossy))
        .when(encoding == CP1252, cp1252_text(content, drop_undefined=lossy))
        .when(encoding == LATIN1, F.decode(content, "ISO-8859-1"))
    )


# Hexadecimal UTF-16 up to and with the next unpaired surrogate, in either byte order.
_LONE_BIG = r"\G((?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+)D[89A-F].."
_LONE_LITTLE = r"\G((?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+)..D[89A-F]"


def utf16_text(content: Column, lossy: bool = False) -> Column:
    """UTF-16 by its byte-order mark. A trailing odd byte and unpaired surrogates cannot be
    decoded: they are dropped, or shown as U+FFFD unless ``lossy``."""
    n = F.octet_length(content)
    units = F.hex(content.substr(F.lit(1), n - n % 2))
    paired = F.when(
        units.startswith("FFFE"), F.regexp_replace(units, _LONE_LITTLE, "$1" if lossy else "$1FDFF")
    ).otherwise(F.regexp_replace(units, _LONE_BIG, "$1" if lossy else "$1FFFD"))
    even = F.decode(F.unhex(paired), "UTF-16")
    return F.when(n % 2 == 0, even).otherwise(even if lossy else F.concat(even, F.lit(_REPLACEMENT)))


# Characters that are implausible in text: C0 controls other than tab, LF, VT, FF and
# CR, DEL, the C1 controls, and the replacement character.
_SUSPECT = r"[\x{0}-\x{8}\x{E}-\x{1F}\x{7F}-\x{9F}\x{FFFD}]"
# UTF-8 read as a single-byte code page: a lead byte shown as 'Ã' or 'Â' followed by
# a continuation byte shown as a Latin-1 symbol or a Windows-1252 punctuation mark.
_MOJIBAKE = r"[ÃÂ][\x{A0}-\x{BF}" + CP1252_TO + r"]"


def _chaos(text: Column) -> Column:
    n = F.greatest(F.length(text), F.lit(1))
    bad = F.length(text) - F.length(F.regexp_replace(text, _SUSPECT, ""))
    moji = F.length(text) - F.length(F.regexp_replace(text, _MOJIBAKE, ""))
    return (bad + moji).cast("double") / n


def guess_encoding(content: Column | str) -> Column:
    """Statistical guess: the candidate decoding with the least implausible text.

    Candidates are UTF-8 (when the bytes are valid UTF-8), UTF-16 (when a byte-order
    mark is present) and Windows-1252; each decoding is scored by its share of control,
    replacement and mojibake characters. Returns ``struct(encoding, confidence)`` with
    confidence = 1 - that share; NULL for no bytes. Ties prefer UTF-8, then UTF-16.
    """
    content = _col(content)
    raw = content.cast("string")
    has_bom16 = F.hex(F.substring(content, 1, 2)).isin("FFFE", "FEFF")
    scores = [
        (UTF8, F.when(F.is_valid_utf8(raw), _chaos(F.regexp_replace(raw, "^﻿", "")))),
        (UTF16, F.when(has_bom16 & (F.octet_length(content) % 2 == 0), _chaos(utf16_text(content)))),
        (CP1252, _chaos(cp1252_text(content))),
    ]
    best = F.least(*[F.coalesce(s, F.lit(2.0)) for _, s in scores])
    label = F.coalesce(*[F.when(F.coalesce(s, F.lit(2.0)) == best, F.lit(name)) for name, s in scores])
    return F.when(
        F.octet_length(content) > 0,
        F.struct(label.alias("encoding"), (F.lit(1.0) - best).alias("confidence")),
    )
