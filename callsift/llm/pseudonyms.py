"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A keyed Feistel network permutes the values of each format: a card number becomes
another number with a valid check digit, a date another date in the same notation, a
phone number another one with the same layout. The permutation depends on the key and
the value only, so equal values stay linked across documents and different values stay
different, and whoever has the key can reverse it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.callsift.pseudonym.key"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset(string.ascii_letters + string.digits + "_.%+-")
FOUND = re.compile(
    r"(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<ymd>(?<!\d)(?:19|20)\d\d([-/.])\d{1,2}\3\d{1,2}(?!\d))"
    r"|(?P<dmy>(?<!\d)\d{1,2}([-/.])\d{1,2}\5(?:19|20)\d\d(?!\d))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d))"
    r"|(?P<identity>(?<![\w-])\d{3}([- ])\d\d\8\d{4}(?![\w-]))"
    r"|(?P<national>(?<![\w+])(?<!\d[.-])(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    r"|0[1-9](?:[ .-]?\d\d){4}|(?:\(0[1-9]\d{0,3}\)|0[1-9]\d{1,3})[ /-]?\d{3,4}[ -]?\d{3,4})(?!\d|[.-]\d))"
    r"|(?P<number>(?<![\w.])\d(?:[ -]?\d){11,18}(?!\w|\.\d|[ -]\d))",
    re.ASCII,
)
#: Identity numbers that can have been issued, and the digits of national phone numbers after a leading 0 or 1.
_ISSUED = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
_NATIONAL = {"0": re.compile(r"[1-9]\d+"), "1": re.compile(r"[2-9]\d\d[2-9]\d{6}")}
#: Country calling codes of one and two digits; all others have three.
_SHORT_CODES = frozenset("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network over two halves, walked until it stays below."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            of = left if back else right
            f = int.from_bytes(hashlib.blake2b(b"%d:%d:%d" % (size, i, of), key=key, digest_size=16).digest(), "big") & mask
            left, right = (right ^ f, left) if back else (right, left ^ f)
        value = left << half | right
        if value < size:
            return value


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the ones before it."""
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(int(c) if i % 2 == 0 else twice[int(c)] for i, c in enumerate(reversed(digits))) % 10 == 0


def _digits(digits: str, key: bytes, back: bool) -> str:
    """Another number of as many digits whose check digit is right if and only if this one's is."""
    valid, size, value = luhn(digits), 10 ** len(digits), int(digits)
    while True:
        value = permute(value, size, key, back)
        out = str(value).zfill(len(digits))
        if luhn(out) == valid:
            return out


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isascii() and c.isdigit() else c for c in text)


def _letters(text: str, key: bytes, back: bool) -> str:
    """Permute the letters and the digits of a name, each among its own kind; case and punctuation stay."""
    sizes = [10 if "0" <= c <= "9" else 26 if "a" <= c.lower() <= "z" and c.isascii() else 1 for c in text]
    value, size = 0, 1
    for c, n in zip(text, sizes):
        value = value * n + (int(c) if n == 10 else ord(c.lower()) - 97 if n == 26 else 0)
        size *= n
    value, out = permute(value, size, key, back) if size > 1 else 0, []
    for c, n in zip(reversed(text), reversed(sizes)):
        value, x = divmod(value, n)
        out.append(str(x) if n == 10 else (chr(97 + x).upper() if c.isupper() else chr(97 + x)) if n == 26 else c)
    return "".join(reversed(out))


def _own(key: bytes, name: str) -> bytes:
    """The key of a format's own permutation."""
    return hashlib.blake2b(name.encode(), key=key).digest()


def _among(digits: str, valid: re.Pattern, key: bytes, back: bool) -> str | None:
    """Another valid number of as many digits, or None if this one isn't valid."""
    if not valid.fullmatch(digits):
        return None
    out = digits
    while True:
        out = str(permute(int(out), 10 ** len(digits), key, back)).zfill(len(digits))
        if valid.fullmatch(out):
            return out


def _kind_of_day(day: dt.date) -> tuple[bool, bool]:
    """Whether a day can only be read day first or month first, and whether leading zeros show."""
    return day.day > 12, min(day.day, day.month) < 10


def _date(kind: str, text: str, key: bytes, back: bool) -> str | None:
    """Another date in the same notation, the same one for all notations of a date.

    Day-first dates that no calendar has are read month first. The new date is of the same
    kind as the old one, so that it is read in the same way again.
    """
    parts, split = re.split(r"[-/.]", text), text[4] if kind == "ymd" else text[-5]
    for order in ((0, 1, 2),) if kind == "ymd" else ((2, 1, 0), (2, 0, 1)):
        try:
            old = dt.date(*[int(parts[i]) for i in order])
        except ValueError:
            continue
        widths = [len(p) for p in parts]
        zeros = any(p[0] == "0" for p in parts)
        mixed = zeros and 1 in widths  # such as 4.03.1984: a notation of its own
        if mixed:
            key = _own(key, f"{order} {widths}")
        value = old.toordinal() - _FIRST_DAY
        while True:
            value = permute(value, _DAYS, key, back)
            new = dt.date.fromordinal(_FIRST_DAY + value)
            of = dict(zip(order, (new.year, new.month, new.day)))
            out = [f"{of[i]:0{n if mixed else 1 if 1 in widths else 2}}" for i, n in enumerate(widths)]
            if _kind_of_day(new) == _kind_of_day(old) and (not mixed or [len(p) for p in out] == widths):
                return split.join(out)
    return None


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of one value, or None if it isn't a valid one of its kind."""
    if kind == "email":
        name, _, host = text.rpartition("@")
        return f"{_letters(name, key, back)}@{host}"
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind in ("ymd", "dmy"):
        return _date(kind, text, key, back)
    digits = re.sub(r"\D", "", text)
    if kind == "identity":
        new = _among(digits, _ISSUED, _own(key, kind), back)
        return new and _refill(text, new)
    if kind == "national":  # a leading 0 or 1 stays
        lead = digits[0] if digits[0] in "01" else ""
        new = _among(digits[len(lead) :], _NATIONAL[lead or "1"], _own(key, kind), back)
        return new and _refill(text, lead + new)
    if kind == "phone":  # the country code stays
        code = next((n for n in (1, 2) if digits[:n] in _SHORT_CODES), 3)
        return _refill(text, digits[:code] + _digits(digits[code:], key, back))
    return _refill(text, _digits(digits, key, back))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses begin and end: each host is found first, its name read backwards from there."""
    last = 0
    for m in _HOST.finditer(text):
        begin = m.start()
        while begin > last and text[begin - 1] in _NAME:
            begin -= 1
        if begin < m.start() and text[m.start() - 1] != ".":
            yield begin, m.end()
            last = m.end()


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """The text with every value replaced, and the kinds of the replaced values."""
    kinds: list[str] = []

    def swap(m: re.Match) -> str:
        new = pseudonym(m.lastgroup, m[0], key, back)
        if new is None:
            return m[0]
        kinds.append({"ymd": "date", "dmy": "date", "national": "phone"}.get(m.lastgroup, m.lastgroup))
        return new

    out, last = [], 0
    for begin, end in _addresses(text):
        out += [FOUND.sub(swap, text[last:begin]), pseudonym("email", text[begin:end], key, back)]
        kinds.append("email")
        last = end
    return "".join([*out, FOUND.sub(swap, text[last:])]), kinds


def pseudonymise_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with ``text`` pseudonymised and ``replaced``, the kinds of the replaced values in order.

    A null text stays null with nothing replaced; all other columns stay, but for one
    named ``replaced``, which is replaced. Equal rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else pseudonymise(t, key) if any(c in t for c in "0123456789@") else (t, []) for t in batch.column("text").to_pylist()]
            columns = [pa.array([d[0] for d in done], batch.schema.field("text").type) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([d[1] for d in done], pa.list_(pa.string()))], [*batch.schema.names, "replaced"])

    docs = docs.drop("replaced")
    return docs.mapInArrow(run, docs.withColumn("replaced", F.array().cast("array<string>")).schema)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    The key is the session's ``spark.callsift.pseudonym.key``. Without one each run draws its
    own and nobody can reverse it.
    """
    key = spark.conf.get(KEY_SETTING, None)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_texts(docs, hashlib.blake2b(key.encode()).digest() if key else secrets.token_bytes(64))
