"""Jobs over staged call lines (``call_lines``: one raw CSV record per row, all text).

Every job here is a narrow projection, except the per-file counts and the staging
de-duplication, which aggregate map-side before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import text as tx
from callsift.functions import typing as ty
from callsift.operators import cleaning, contacts
from callsift.operators.dedupe import first_staged_copies
from callsift.operators.partitioning import spread
from callsift.profiles import LINE_CUT, STANDARD
from callsift.schema import INTEGER_COLUMNS, STAGED_TEXT_COLUMNS
from callsift.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines, spread over the cores when the scan is under-partitioned."""
    return spread(tables.call_lines(spark, data_dir))


def _trimmed(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """line_id and source_file with the given raw fields after standard tokens and trimming.

    A projection of its own, so later typing refers to the trimmed text instead of
    repeating the trimming inside every expression that reads it.
    """
    lines = _lines(spark, data_dir)
    return lines.select("line_id", "source_file", *[tx.clean_text(F.col(c), STANDARD.null_tokens).alias(c) for c in columns])


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line cleaned and typed with the standard profile, row for row."""
    return cleaning.clean_calls(_lines(spark, data_dir), STANDARD)


def clean_calls_line_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line cleaned with the line_cut profile's nineteen missing-value tokens."""
    return cleaning.clean_calls(_lines(spark, data_dir), LINE_CUT)


def cleaned_calls_in_weeks(spark: SparkSession, data_dir: str, start_week: int = 2, end_week: int = 3) -> DataFrame:
    """Cleaned staged calls whose ISO week number lies in a range, in any year."""
    cleaned = clean_calls(spark, data_dir)
    return cleaned.where(F.col("semaine").between(start_week, end_week))


def _raw_text_view(df: DataFrame, fn) -> DataFrame:
    return df.select("line_id", *[fn(c).alias(c) for c in STAGED_TEXT_COLUMNS])


def null_tokens_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields with the standard missing-value tokens (empty, NA, NULL) turned into NULL."""
    return _raw_text_view(tables.call_lines(spark, data_dir), lambda c: tx.null_tokens(c, STANDARD.null_tokens))


def null_tokens_line_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields with the line_cut profile's nineteen missing-value tokens turned into NULL."""
    return _raw_text_view(tables.call_lines(spark, data_dir), lambda c: tx.null_tokens(c, LINE_CUT.null_tokens))


def trim_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields stripped of Unicode whitespace at both ends; empty results become NULL."""
    return _raw_text_view(tables.call_lines(spark, data_dir), tx.trim_blank_to_null)


def parse_call_date(spark: SparkSession, data_dir: str, dayfirst: bool = False) -> DataFrame:
    """Raw call date parsed per row (month first when ambiguous); invalid values are NULL."""
    t = _trimmed(spark, data_dir, ["date_appel"])
    return t.select("line_id", ty.parse_call_date("date_appel", dayfirst).alias("date_appel"))


def parse_call_date_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call date parsed with slashed dates read day first."""
    return parse_call_date(spark, data_dir, dayfirst=True)


def date_order_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each staged file writes its slashed dates day first or month first, and how many are misread."""
    lines = first_staged_copies(tables.call_lines(spark, data_dir).select("source_file", "line_no", "landed_at", "line_id", "date_appel"))
    return contacts.date_order_by_file(lines.withColumn("date_appel", tx.clean_text("date_appel")))


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed call date with its ISO week number."""
    d = parse_call_date(spark, data_dir)
    return d.select("line_id", "date_appel", ty.iso_week("date_appel").alias("semaine"))


def iso_week_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed call date with its ISO week number and ISO week-based year."""
    d = parse_call_date(spark, data_dir)
    return d.select(
        "line_id",
        "date_appel",
        ty.iso_week("date_appel").alias("semaine"),
        ty.iso_year("date_appel").alias("iso_year"),
    )


def call_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed call date, trimmed time text and the zone-less call timestamp."""
    t = _trimmed(spark, data_dir, ["date_appel", "heure_appel"])
    d = t.select("line_id", ty.parse_call_date("date_appel").alias("date_appel"), "heure_appel")
    return d.select(
        "line_id", "date_appel", "heure_appel", ty.call_timestamp("date_appel", "heure_appel").alias("datetime_appel")
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric raw fields typed as exact 64-bit integers, junk as NULL."""
    t = _trimmed(spark, data_dir, INTEGER_COLUMNS)
    return t.select("line_id", *[ty.to_int64(c).alias(c) for c in INTEGER_COLUMNS])


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller number (trimmed) and its decimal digits only."""
    t = _trimmed(spark, data_dir, ["numero_telephone"])
    return t.select("line_id", "numero_telephone", ty.phone_digits("numero_telephone").alias("numero_telephone_clean"))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staged lines per source file, re-staged copies included."""
    lines = tables.call_lines(spark, data_dir)
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, and values that carried data but were lost by cleaning.

    A value counts as lost when its trimmed text is not NULL but its typed value is:
    bad dates, bad times, bad integers (cells over the six integer fields) and phone
    numbers without any decimal digit. Flags are summed map-side before the shuffle.
    """
    t = _trimmed(spark, data_dir, ["date_appel", "heure_appel", "numero_telephone", *INTEGER_COLUMNS])

    def lost(c, typed):
        return F.when(F.col(c).isNotNull() & typed.isNull(), 1).otherwise(0)

    bad_ints = sum((lost(c, ty.to_int64(c)) for c in INTEGER_COLUMNS), F.lit(0))
    flags = t.select(
        "source_file",
        lost("date_appel", ty.parse_call_date("date_appel")).alias("bad_date"),
        lost("heure_appel", F.when(ty.valid_time("heure_appel"), F.lit(1))).alias("bad_time"),
        bad_ints.alias("bad_ints"),
        lost("numero_telephone", ty.phone_digits("numero_telephone")).alias("no_digits"),
    )
    return flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bad_date").cast("bigint").alias("bad_dates"),
        F.sum("bad_time").cast("bigint").alias("bad_times"),
        F.sum("bad_ints").cast("bigint").alias("bad_integers"),
        F.sum("no_digits").cast("bigint").alias("no_phone_digits"),
    )


def dedupe_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged copy per (source_file, line_no): the earliest landed, then smallest line_id."""
    return first_staged_copies(tables.call_lines(spark, data_dir))


# SQL stating the result of each job above (DuckDB dialect), over the tables as views by name.

ROWS_PER_FILE_SQL = "SELECT source_file, count(*) AS rows FROM call_lines GROUP BY source_file"

DEDUPE_STAGED_LINES_SQL = """
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at, line_id) AS copy_no
  FROM call_lines)
WHERE copy_no = 1
"""


def _token_sql(tokens) -> str:
    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    cols = ", ".join(f"CASE WHEN {c} IN ({quoted}) THEN NULL ELSE {c} END AS {c}" for c in STAGED_TEXT_COLUMNS)
    return f"SELECT line_id, {cols} FROM call_lines"


NULL_TOKENS_STANDARD_SQL = _token_sql(STANDARD.null_tokens)
NULL_TOKENS_LINE_CUT_SQL = _token_sql(LINE_CUT.null_tokens)

_WS = tx.WHITESPACE_CLASS
TRIM_BLANK_TO_NULL_SQL = "SELECT line_id, " + ", ".join(
    f"nullif(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '') AS {c}" for c in STAGED_TEXT_COLUMNS
) + " FROM call_lines"


def _trimmed_sql(c: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in STANDARD.null_tokens)
    return f"nullif(regexp_replace(CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _date_expr(v: str, dayfirst: bool) -> str:
    last = "%d/%m/%Y" if dayfirst else "%m/%d/%Y"
    layouts = [
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", last),
    ]
    tries = ", ".join(f"CASE WHEN regexp_full_match({v}, '{g}') THEN try_strptime({v}, '{f}') END" for g, f in layouts)
    return f"CAST(coalesce({tries}) AS DATE)"


def _date_sql(dayfirst: bool) -> str:
    return (
        f"SELECT line_id, {_date_expr('v', dayfirst)} AS date_appel "
        f"FROM (SELECT line_id, {_trimmed_sql('date_appel')} AS v FROM call_lines)"
    )


PARSE_CALL_DATE_SQL = _date_sql(dayfirst=False)
PARSE_CALL_DATE_DAYFIRST_SQL = _date_sql(dayfirst=True)
ISO_WEEK_SQL = f"SELECT line_id, date_appel, CAST(week(date_appel) AS INTEGER) AS semaine FROM ({PARSE_CALL_DATE_SQL})"
ISO_WEEK_YEAR_SQL = (
    "SELECT line_id, date_appel, CAST(week(date_appel) AS INTEGER) AS semaine, "
    f"CAST(isoyear(date_appel) AS INTEGER) AS iso_year FROM ({PARSE_CALL_DATE_SQL})"
)
NORMALIZE_PHONE_SQL = (
    "SELECT line_id, p AS numero_telephone, nullif(regexp_replace(p, '\\P{Nd}', '', 'g'), '') AS numero_telephone_clean "
    f"FROM (SELECT line_id, {_trimmed_sql('numero_telephone')} AS p FROM call_lines)"
)


def _int_sql(c: str) -> str:
    number = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    exact = f"try_cast({c} AS DECIMAL(38,18))"
    whole = f"{exact} % 1 = 0 AND try_cast({c} AS DOUBLE) % 1 = 0"
    return f"CASE WHEN regexp_full_match({c}, '{number}') AND {whole} THEN try_cast({exact} AS BIGINT) END AS {c}"


COERCE_INTEGERS_SQL = (
    f"SELECT line_id, {', '.join(_int_sql(c) for c in INTEGER_COLUMNS)} FROM "
    f"(SELECT line_id, {', '.join(_trimmed_sql(c) + ' AS ' + c for c in INTEGER_COLUMNS)} FROM call_lines)"
)


def _timestamp_sql(d: str, t: str) -> str:
    time = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,9})?)?"
    seconds = f"CAST(coalesce(nullif(substr(split_part({t}, ':', 3), 1, 9), ''), '0') AS DECIMAL(8,6))"
    offset = (
        f"to_hours(CAST(split_part({t}, ':', 1) AS BIGINT)) + to_minutes(CAST(split_part({t}, ':', 2) AS BIGINT)) "
        f"+ to_microseconds(CAST({seconds} * 1000000 AS BIGINT))"
    )
    return (
        f"CASE WHEN {d} IS NULL THEN NULL WHEN {t} IS NULL THEN CAST({d} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '{time}') THEN CAST({d} AS TIMESTAMP) + {offset} END"
    )


def _clean_sql(tokens, source: str = "call_lines") -> str:
    quoted = ", ".join("'" + x.replace("'", "''") + "'" for x in tokens)

    def trimmed(c):
        return f"nullif(regexp_replace(CASE WHEN {c} IN ({quoted}) THEN NULL ELSE {c} END, '^{_WS}+|{_WS}+$', '', 'g'), '') AS {c}"

    raw = ", ".join(trimmed(c) for c in ("date_appel", "heure_appel", "numero_telephone", *INTEGER_COLUMNS,
                                         "nom_agent", "type_appel"))
    typed = (
        f"SELECT line_id, source_file, line_no, {_date_expr('date_appel', False)} AS date_appel, heure_appel, numero_telephone, "
        f"{', '.join(_int_sql(c) for c in INTEGER_COLUMNS)}, nom_agent, type_appel "
        f"FROM (SELECT line_id, source_file, line_no, {raw} FROM {source})"
    )
    return (
        "SELECT line_id, source_file, line_no, date_appel, heure_appel, numero_telephone, "
        f"{', '.join(INTEGER_COLUMNS)}, nom_agent, type_appel, CAST(week(date_appel) AS INTEGER) AS semaine, "
        f"{_timestamp_sql('date_appel', 'heure_appel')} AS datetime_appel, "
        "nullif(regexp_replace(numero_telephone, '\\P{Nd}', '', 'g'), '') AS numero_telephone_clean "
        f"FROM ({typed})"
    )


CLEAN_CALLS_SQL = _clean_sql(STANDARD.null_tokens)
CLEAN_CALLS_LINE_CUT_SQL = _clean_sql(LINE_CUT.null_tokens)
CLEANED_CALLS_IN_WEEKS_SQL = f"SELECT * FROM ({CLEAN_CALLS_SQL}) WHERE semaine BETWEEN 2 AND 3"
CALL_TIMESTAMP_SQL = (
    "SELECT line_id, date_appel, heure_appel, "
    f"{_timestamp_sql('date_appel', 'heure_appel')} AS datetime_appel FROM ({CLEAN_CALLS_SQL})"
)


_TIME_SQL = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,9})?)?"

CLEANING_QUALITY_REPORT_SQL = f"""
SELECT source_file, count(*) AS rows,
  CAST(sum(CASE WHEN d IS NOT NULL AND {_date_expr('d', False)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
  CAST(sum(CASE WHEN t IS NOT NULL AND NOT regexp_full_match(t, '{_TIME_SQL}') THEN 1 ELSE 0 END) AS BIGINT) AS bad_times,
  CAST(sum({' + '.join(f"CASE WHEN {c} IS NOT NULL AND i_{c} IS NULL THEN 1 ELSE 0 END" for c in INTEGER_COLUMNS)})
       AS BIGINT) AS bad_integers,
  CAST(sum(CASE WHEN p IS NOT NULL AND regexp_replace(p, '\\P{{Nd}}', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT)
       AS no_phone_digits
FROM (
  SELECT *, {', '.join(_int_sql(c).replace(f' AS {c}', f' AS i_{c}') for c in INTEGER_COLUMNS)}
  FROM (SELECT source_file, {_trimmed_sql('date_appel')} AS d, {_trimmed_sql('heure_appel')} AS t,
               {_trimmed_sql('numero_telephone')} AS p, {', '.join(_trimmed_sql(c) + ' AS ' + c for c in INTEGER_COLUMNS)}
        FROM call_lines))
GROUP BY source_file
"""



def clean_calls_sql(source: str = "call_lines") -> str:
    """The standard cleaning statement over any relation of staged lines."""
    return _clean_sql(STANDARD.null_tokens, source)
