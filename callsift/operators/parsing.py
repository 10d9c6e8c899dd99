"""Decoding and CSV parsing of landed files, one pass per file's bytes.

The unit of work is a file: its bytes sit in one row, so decoding, record splitting and
field splitting are projections and ``explode``s inside that row's task, with no
shuffle. Files of every header layout are parsed together: each record carries its
file's header, and columns are later bound by name per row. The largest task is bounded
by the largest file (a binary cell is at most 2 GB), not by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import csvtext as ct
from callsift.functions import encoding as en
from callsift.functions import text as tx
from callsift.operators.files import is_csv_name
from callsift.profiles import STANDARD, Profile, get_profile
from callsift.schema import COMMENT_COLUMN, FACT_COLUMNS, RAW_CALL_COLUMNS


def csv_files(files: DataFrame) -> DataFrame:
    """Non-empty files whose name ends in .csv, any case."""
    return files.where((F.col("length") > 0) & is_csv_name("file_name"))


def with_encoding(files: DataFrame) -> DataFrame:
    return files.withColumn("encoding", en.encoding_of("content"))


def decoded(files: DataFrame, lossy: bool = False, encoding: str | None = None) -> DataFrame:
    """Adds ``encoding`` (the declared one, else what the bytes tell) and ``text`` (byte-order mark removed)."""
    known = with_encoding(files) if encoding is None else files.withColumn("encoding", en.declared_encoding("content", encoding))
    return known.withColumn("text", en.decode_text("content", "encoding", lossy=lossy))


def header_fields(text: Column | str, escape: bool = False) -> Column:
    """The raw header fields, in order and unchanged (blank first line gives [''])."""
    return ct.fields(ct.first_record(text, escape), escape)


def sanitized(header: Column) -> Column:
    return F.transform(header, tx.sanitize_name)


def cut_at_comment(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its physical lines cut at the comment header, joined by LF."""

    def cut(lines: Column) -> Column:
        position = ct.comment_position(F.try_element_at(lines, F.lit(1)))
        return tx.bound(position, lambda k: F.array_join(ct.cut_lines_at(lines, k), "\n"))

    return df.withColumn(text, tx.bound(ct.physical_lines(text), cut))


def parse_files(files: DataFrame, profile: str | Profile = STANDARD) -> DataFrame:
    """Per file: encoding, header fields and its data records' raw text, in order.

    Blank lines are skipped; the first record is the header. Under a profile that
    drops long rows, records with more fields than the header are left out here, so
    record numbers count kept records only. Each step is its own projection so that
    no file's text is split twice. A file row holds its records as plain strings (about
    the size of its text); fields are split one record per row after the explode.
    """
    profile = get_profile(profile)
    df = decoded(files, lossy=profile.lossy_decode, encoding=profile.encoding).drop("content")
    if profile.cut_lines_at_comment:
        df = cut_at_comment(df)
    esc = profile.backslash_escape
    df = df.withColumn("header", header_fields(F.col("text"), esc))
    df = df.withColumn("_all", ct.records("text", esc)).drop("text")
    data = F.filter(F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0))), lambda r: r != "")
    df = df.withColumn("records", data).drop("_all")
    if profile.drop_long_rows:
        fitting = lambda width: F.filter("records", lambda r: F.size(ct.fields(r, esc)) <= width)
        df = df.withColumn("records", tx.bound(F.size("header"), fitting))
    return df.withColumn("escape", F.lit(esc))


def record_fields(record: Column, escape: Column | bool) -> Column:
    """Fields of one record under the dialect named by a per-row ``escape`` flag."""
    if isinstance(escape, bool):
        return ct.fields(record, escape)
    return F.when(escape, ct.fields(record, True)).otherwise(ct.fields(record, False))


def explode_records(parsed: DataFrame, keep=("file_id", "file_name")) -> DataFrame:
    """One row per data record: record_no (from 1), raw text, fields and their count.

    ``posexplode_outer`` plus an explicit filter: a plain ``posexplode`` makes the
    optimizer infer a ``size(records) > 0`` filter and copy the whole parse below it.
    """
    rows = (
        parsed.select(*keep, "header", "escape", F.posexplode_outer("records").alias("_pos", "raw_line"))
        .where(F.col("raw_line").isNotNull())
        .select(*keep, "header", "escape", (F.col("_pos") + 1).cast("bigint").alias("record_no"), "raw_line")
    )
    with_fields = rows.withColumn("raw_fields", record_fields(F.col("raw_line"), F.col("escape")))
    return with_fields.withColumn("n_fields", F.size("raw_fields").cast("int")).drop("escape")


def fitted_fields(records: DataFrame) -> Column:
    """Fields padded with NULL or truncated to the header's width."""
    return ct.fit(F.col("raw_fields"), F.size("header"))


def is_comment_field(h: Column) -> Column:
    return tx.is_comment_name(h)


def header_problem(header: Column, allowed=FACT_COLUMNS, keep_comment: bool = False) -> Column:
    """Why a header cannot load, or NULL: comment columns aside, every sanitised name
    must be non-empty, unique and one of the table's columns. Derived ones, such as the
    week, are allowed too; cleaning works them out anew.

    With ``keep_comment`` a comment column is one of the table's columns: its name is
    sanitised and checked like the others."""
    if keep_comment:
        names = sanitized(F.transform(header, lambda h: F.when(is_comment_field(h), F.lit(COMMENT_COLUMN)).otherwise(h)))
        allowed = tuple(allowed) + (COMMENT_COLUMN,)
    else:
        names = sanitized(F.filter(header, lambda h: ~is_comment_field(h)))
    empty = F.exists(names, lambda n: n == "")
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    allowed_arr = F.array(*[F.lit(c) for c in allowed])
    unknown = F.array_except(names, allowed_arr)
    return (
        F.when(empty, F.lit("header has an empty column name"))
        .when(repeated, F.concat(F.lit("header has repeated column names: "), F.array_join(names, ",")))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown columns: "), F.array_join(unknown, ",")))
    )


def with_positions(parsed: DataFrame, columns=RAW_CALL_COLUMNS) -> DataFrame:
    """Adds ``positions``: where each of ``columns`` stands in the file's sanitised header (0: nowhere).

    Worked out once for each file, before its records become rows.
    """
    places = lambda names: F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in columns])
    return parsed.withColumn("positions", tx.bound(sanitized(F.col("header")), places))


def bind_by_name(parsed: DataFrame, columns=RAW_CALL_COLUMNS, keep=()) -> DataFrame:
    """One row per data record, its raw text columns taken by sanitised header name.

    A column the file lacks, or a short record's missing field, is NULL. Comment
    columns and names outside ``columns`` are ignored. Columns of the file named in ``keep`` stay.
    """
    records = explode_records(with_positions(parsed, columns), keep=(*keep, "positions"))

    def pick(i: int) -> Column:
        position = F.get("positions", F.lit(i))
        return F.when(position > 0, F.try_element_at("raw_fields", position))

    return records.select(*keep, "record_no", *[pick(i).alias(c) for i, c in enumerate(columns)])
