"""Jobs over landed files (``drop_files``): listing, profiling, decoding and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import csvtext as ct
from callsift.functions import encoding as en
from callsift.functions import text as tx
from callsift.operators import files as fo
from callsift.operators import parsing as po
from callsift.operators.partitioning import spread
from callsift.profiles import LINE_CUT, STANDARD
from callsift.schema import RAW_CALL_COLUMNS
from callsift.session import new_run_dir
from callsift.sources import tables


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.drop_files(spark, data_dir)


def _parsed(spark: SparkSession, data_dir: str, profile=STANDARD) -> DataFrame:
    """CSV files parsed, spread over the cores when the scan is under-partitioned."""
    return po.parse_files(spread(po.csv_files(_files(spark, data_dir))), profile)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with path, size and arrival time, contents unread."""
    return fo.landing_listing(_files(spark, data_dir))


def raw_bytes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file's bytes keyed by path."""
    return fo.raw_bytes_scan(_files(spark, data_dir))


def path_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files lying directly in each site landing folder."""
    return fo.path_scan(_files(spark, data_dir))


def empty_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with no bytes, flagged as load errors."""
    return fo.empty_file_check(_files(spark, data_dir))


def duplicate_base_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names landed more than once, and whether the copies differ."""
    return fo.duplicate_base_names(_files(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed two or more days after the date in their name."""
    return fo.late_files(_files(spark, data_dir))


def missing_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site folder, days between its first and last file with no file."""
    return fo.missing_daily_files(_files(spark, data_dir))


def skip_imported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files whose base name is not yet in the import ledger."""
    return fo.skip_imported_files(_files(spark, data_dir), tables.import_ledger(spark, data_dir))


def encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's encoding, decided on its whole content."""
    return _files(spark, data_dir).select("file_id", en.encoding_of("content").alias("encoding"))


def encoding_guess_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty file's most plausible character set, with a confidence."""
    files = _files(spark, data_dir).where(F.col("length") > 0)
    g = en.guess_encoding("content")
    return files.select("file_id", g["encoding"].alias("encoding"), g["confidence"].alias("confidence"))


def decode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty file's text, decoded with its profiled encoding."""
    files = _files(spark, data_dir).where(F.col("length") > 0)
    return po.decoded(files).select("file_id", "encoding", "text")


def decode_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty, non-UTF-16 file read as UTF-8, dropping and replacing bad bytes."""
    files = _files(spark, data_dir).where(F.col("length") > 0)
    head = F.hex(F.substring("content", 1, 2))
    files = files.where(~head.isin("FFFE", "FEFF"))
    body = F.when(F.hex(F.substring("content", 1, 3)) == "EFBBBF", F.substring("content", 4, 2147483647)).otherwise(
        F.col("content")
    )
    return files.select(
        "file_id",
        en.utf8_dropping(body).alias("text_dropped"),
        en.utf8_replacing(body).alias("text_replaced"),
    )


def csv_header_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the header record of each CSV file, its raw column names unchanged."""
    files = po.decoded(po.csv_files(_files(spark, data_dir)))
    return files.select("file_id", po.header_fields("text").alias("columns"))


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header field of each CSV file with its table column name and any problem."""
    probe = csv_header_probe(spark, data_dir)
    names = probe.select("file_id", F.posexplode("columns").alias("_pos", "raw_name")).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        tx.sanitize_name("raw_name").alias("column_name"),
    )
    all_names = probe.select("file_id", po.sanitized(F.col("columns")).alias("_all"))
    joined = names.join(all_names, "file_id")
    same = F.size(F.filter("_all", lambda n: n == F.col("column_name")))
    problem = F.when(F.col("column_name") == "", F.lit("empty")).when(same > 1, F.lit("collision"))
    return joined.select("file_id", "position", "raw_name", "column_name", problem.alias("problem"))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files grouped by their sanitised header layout (order matters)."""
    probe = csv_header_probe(spark, data_dir)
    return (
        probe.select("file_id", po.sanitized(F.col("columns")).alias("layout"))
        .groupBy("layout")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("file_id")).alias("file_ids"))
    )


def drop_comment_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV file's header without its comment column(s), and how many were dropped."""
    probe = csv_header_probe(spark, data_dir)
    kept = F.filter("columns", lambda h: ~tx.is_comment_name(h))
    return probe.select(
        "file_id",
        kept.alias("kept_columns"),
        (F.size("columns") - F.size(kept)).cast("int").alias("dropped"),
    )


def _records(spark: SparkSession, data_dir: str, profile=STANDARD) -> DataFrame:
    return po.explode_records(_parsed(spark, data_dir, profile))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV record of every file as raw text fields, padded or cut to the header."""
    recs = _records(spark, data_dir)
    return recs.select("file_id", "record_no", po.fitted_fields(recs).alias("fields"))


def payload_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of comment-cut file text under the remote dialect; long rows dropped."""
    recs = _records(spark, data_dir, LINE_CUT)
    return recs.select("file_id", "record_no", po.fitted_fields(recs).alias("fields"))


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: data records, and those shorter or longer than the header."""
    parsed = _parsed(spark, data_dir)
    width = F.size("header")
    counts = parsed.select(
        "file_id", "records", "header", F.transform("records", lambda r: F.size(ct.fields(r, True))).alias("_n")
    )
    return counts.select(
        "file_id",
        F.size("records").cast("bigint").alias("records"),
        F.size(F.filter("_n", lambda n: n < width)).cast("bigint").alias("short_rows"),
        F.size(F.filter("_n", lambda n: n > width)).cast("bigint").alias("long_rows"),
    )


def long_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV records with more fields than their header, with raw text and a reason."""
    recs = _records(spark, data_dir)
    return recs.where(F.col("n_fields") > F.size("header")).select(
        "file_id",
        "record_no",
        F.col("file_name").alias("source_file"),
        "raw_line",
        F.col("n_fields").alias("fields"),
        F.lit("too_many_fields").alias("reason"),
    )


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with more fields than their header, written to a rejects table, read back."""
    rejects = f"{new_run_dir(spark, 'bad_line_quarantine')}/rejects"
    long_records(spark, data_dir).write.mode("errorifexists").parquet(rejects)
    return spark.read.parquet(rejects)


def union_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV records stacked into one table, columns matched by sanitised name."""
    files = _parsed(spark, data_dir).withColumnRenamed("file_name", "source_file")
    records = po.bind_by_name(files, keep=("file_id", "source_file"))
    return records.select("file_id", "record_no", "source_file", *RAW_CALL_COLUMNS)


def truncate_at_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical line of each CSV file, cut before the comment header's position."""
    files = po.decoded(po.csv_files(_files(spark, data_dir)), lossy=True).drop("content")
    lines = files.withColumn("_lines", ct.physical_lines("text"))
    lines = lines.withColumn("_k", ct.comment_position(F.element_at("_lines", 1)))
    cut = ct.cut_lines_at(F.col("_lines"), F.col("_k"))
    return (
        lines.select("file_id", F.posexplode_outer(cut).alias("_pos", "text"))
        .where(F.col("_pos").isNotNull())
        .select("file_id", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "text")
    )


# SQL stating the result of each job above (DuckDB dialect), over the tables as views by name.

LANDING_LISTING_SQL = """
SELECT file_id, folder || '/' || file_name AS path, folder, file_name, length, landed_at FROM drop_files
"""

RAW_BYTES_SCAN_SQL = "SELECT file_id, folder || '/' || file_name AS path, length, content FROM drop_files"

PATH_SCAN_SQL = r"""
SELECT file_id, folder, file_name FROM drop_files
WHERE regexp_full_match(folder, 'landing/[^/]+') AND lower(file_name) LIKE '%.csv'
"""

EMPTY_FILE_CHECK_SQL = "SELECT file_id, folder, file_name, 'error' AS status FROM drop_files WHERE length = 0"

SKIP_IMPORTED_FILES_SQL = """
SELECT file_id, folder, file_name FROM drop_files
WHERE lower(file_name) LIKE '%.csv' AND file_name NOT IN (SELECT file_name FROM import_ledger)
"""

DUPLICATE_BASE_NAMES_SQL = """
SELECT file_name, count(*) AS copies, count(DISTINCT content) AS distinct_contents,
       list_sort(list(file_id)) AS file_ids, list_sort(list(DISTINCT folder)) AS folders
FROM drop_files GROUP BY file_name HAVING count(*) >= 2
"""

LATE_FILES_SQL = r"""
SELECT * FROM (
  SELECT file_id, file_name, CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS file_date, landed_at,
         CAST(CAST(timezone('UTC', landed_at) AS DATE)
              - CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS INTEGER) AS days_late
  FROM drop_files WHERE regexp_matches(file_name, '^\d{4}-\d{2}-\d{2}'))
WHERE file_date IS NOT NULL AND days_late >= 2
"""

MISSING_DAILY_FILES_SQL = r"""
WITH days AS (
  SELECT DISTINCT folder, CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM drop_files
  WHERE regexp_full_match(folder, 'landing/[^/]+') AND lower(file_name) LIKE '%.csv'
    AND regexp_matches(file_name, '^\d{4}-\d{2}-\d{2}')
), known AS (SELECT * FROM days WHERE day IS NOT NULL),
spans AS (SELECT folder, min(day) AS lo, max(day) AS hi FROM known GROUP BY folder),
every_day AS (
  SELECT folder, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans)
SELECT e.folder, e.day AS missing_date FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.folder = e.folder AND k.day = e.day)
"""

ENCODING_PROFILE_SQL = """
SELECT file_id, CASE
  WHEN length = 0 THEN NULL
  WHEN starts_with(hex(content), 'EFBBBF') THEN 'utf-8-sig'
  WHEN starts_with(hex(content), 'FFFE') OR starts_with(hex(content), 'FEFF') THEN 'utf-16'
  WHEN try(decode(content)) IS NOT NULL THEN 'utf-8'
  ELSE 'cp1252' END AS encoding
FROM drop_files
"""
