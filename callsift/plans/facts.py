"""Jobs over the typed fact table (``call_facts``) and the import ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import contacts, dedupe, filters, ledger, reports, requests, staffing
from callsift.sources import tables


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.call_facts(spark, data_dir)


def filter_date_range(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Fact rows whose call date lies in an inclusive range."""
    return filters.filter_date_range(_facts(spark, data_dir), start, end)


def filter_day(spark: SparkSession, data_dir: str, day="2025-03-03") -> DataFrame:
    """Fact rows of one call date."""
    return filters.filter_day(_facts(spark, data_dir), day)


def filter_week_range(spark: SparkSession, data_dir: str, start_week: int = 2, end_week: int = 3) -> DataFrame:
    """Fact rows whose ISO week number lies in a numeric range, any year."""
    return filters.filter_week_range(_facts(spark, data_dir), start_week, end_week)


def filter_week(spark: SparkSession, data_dir: str, week: int = 5) -> DataFrame:
    """Fact rows of one ISO week number, any year."""
    return filters.filter_week(_facts(spark, data_dir), week)


def filter_week_range_text(spark: SparkSession, data_dir: str, start_week: str = "36", end_week: str = "40") -> DataFrame:
    """Fact rows whose week number, as text, lies between two text bounds."""
    return filters.filter_week_range_text(_facts(spark, data_dir), start_week, end_week)


def filter_week_range_in_year(
    spark: SparkSession, data_dir: str, iso_year: int = 2024, start_week: int = 2, end_week: int = 3
) -> DataFrame:
    """Fact rows of an ISO week range within one ISO week-based year."""
    return filters.filter_week_range_in_year(_facts(spark, data_dir), iso_year, start_week, end_week)


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_call_volume(_facts(spark, data_dir))


def weekly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_call_volume(_facts(spark, data_dir))


def agent_weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.agent_weekly_workload(_facts(spark, data_dir))


def hangup_rate_by_short_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hangup_rate_by_short_number(_facts(spark, data_dir))


def calls_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calls_by_hour(_facts(spark, data_dir))


def repeat_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_callers(_facts(spark, data_dir))


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calls that needed no further call within seven days, per week and short number."""
    return contacts.first_contact_resolution(_facts(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls in progress at once, per day and short number."""
    return contacts.peak_concurrent_calls(_facts(spark, data_dir))


def agent_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of an agent's name with the one chosen for that agent."""
    return contacts.agent_name_map(_facts(spark, data_dir))


def caller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per caller, with every way the number was written."""
    return contacts.caller_directory(_facts(spark, data_dir))


def staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents needed per short number and half hour of the week."""
    return staffing.staffing_plan(_facts(spark, data_dir))


def restated_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks that got calls from files imported after the week was complete."""
    return ledger.restated_weeks(_facts(spark, data_dir), tables.import_ledger(spark, data_dir))


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_callers(_facts(spark, data_dir))


def approx_distinct_callers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_callers_per_week(_facts(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles(_facts(spark, data_dir))


def site_daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per landing site and call date, sites taken from where each file landed."""
    return reports.site_daily_call_volume(_facts(spark, data_dir), tables.drop_files(spark, data_dir))


def agent_daily_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's first and last call and number of calls per call date."""
    return reports.agent_daily_shift(_facts(spark, data_dir))


def fact_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per loaded source file, repeats included."""
    return reports.rows_per_file(_facts(spark, data_dir))


def dedupe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table without exact repeated rows (left by interrupted, re-run loads)."""
    return dedupe.distinct_rows(_facts(spark, data_dir))


def fact_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file with repeats: rows, distinct rows and duplicate rows."""
    per_file = dedupe.duplicate_rows_per_file(_facts(spark, data_dir))
    return per_file.where("duplicate_rows > 0")


def view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting view: fact rows of files recorded in the ledger."""
    return ledger.reporting_view(_facts(spark, data_dir), tables.import_ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose presence disagrees between the fact table and the ledger."""
    return ledger.ledger_reconciliation(_facts(spark, data_dir), tables.import_ledger(spark, data_dir))


def import_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between a file's first landing and its recording in the ledger."""
    return ledger.import_delay(tables.drop_files(spark, data_dir), tables.import_ledger(spark, data_dir))


def export_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received export request replayed: the rows its export would hold."""
    return requests.export_request_rows(tables.export_requests(spark, data_dir), _facts(spark, data_dir))


# SQL stating the result of each job above (DuckDB dialect), over the tables as views by name.

FACT_COLUMNS_SQL = (
    "date_appel, heure_appel, numero_telephone, numero_court, duree_appel, duree_prise_en_charge, "
    "duree_post_travail_agent, indice, raccrochage, nom_agent, type_appel, semaine, datetime_appel, "
    "numero_telephone_clean"
)

FILTER_DATE_RANGE_SQL = "SELECT * FROM call_facts WHERE date_appel BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
FILTER_DAY_SQL = "SELECT * FROM call_facts WHERE date_appel = DATE '2025-03-03'"
FILTER_WEEK_RANGE_SQL = "SELECT * FROM call_facts WHERE semaine BETWEEN 2 AND 3"
FILTER_WEEK_SQL = "SELECT * FROM call_facts WHERE semaine = 5"
FILTER_WEEK_RANGE_TEXT_SQL = "SELECT * FROM call_facts WHERE CAST(semaine AS VARCHAR) BETWEEN '36' AND '40'"
FILTER_WEEK_RANGE_IN_YEAR_SQL = (
    "SELECT * FROM call_facts WHERE isoyear(date_appel) = 2024 AND semaine BETWEEN 2 AND 3"
)

DAILY_CALL_VOLUME_SQL = """
SELECT date_appel, count(*) AS calls, CAST(sum(duree_appel) AS BIGINT) AS total_duration
FROM call_facts WHERE date_appel IS NOT NULL GROUP BY date_appel
"""

WEEKLY_CALL_VOLUME_SQL = """
SELECT CAST(isoyear(date_appel) AS INTEGER) AS iso_year, CAST(week(date_appel) AS INTEGER) AS semaine,
       numero_court, count(*) AS calls, avg(duree_appel) AS avg_duration
FROM call_facts WHERE date_appel IS NOT NULL GROUP BY 1, 2, 3
"""

AGENT_WEEKLY_WORKLOAD_SQL = """
SELECT nom_agent, CAST(isoyear(date_appel) AS INTEGER) AS iso_year, CAST(week(date_appel) AS INTEGER) AS semaine,
       count(*) AS calls,
       CAST(coalesce(sum(duree_appel), 0) AS BIGINT) AS talk_seconds,
       CAST(coalesce(sum(duree_post_travail_agent), 0) AS BIGINT) AS wrap_seconds
FROM call_facts WHERE nom_agent IS NOT NULL AND date_appel IS NOT NULL GROUP BY 1, 2, 3
"""

HANGUP_RATE_BY_SHORT_NUMBER_SQL = """
SELECT numero_court, count(*) AS calls, count(raccrochage) AS coded,
       count(*) FILTER (WHERE raccrochage = 1) AS hangups,
       CASE WHEN count(raccrochage) > 0
            THEN CAST(count(*) FILTER (WHERE raccrochage = 1) AS DOUBLE) / count(raccrochage) END AS hangup_rate
FROM call_facts GROUP BY numero_court
"""

CALLS_BY_HOUR_SQL = """
SELECT CAST(hour(datetime_appel) AS INTEGER) AS hour, count(*) AS calls
FROM call_facts WHERE datetime_appel IS NOT NULL GROUP BY 1
"""

REPEAT_CALLERS_SQL = """
SELECT numero_telephone_clean, date_appel, count(*) AS calls
FROM call_facts WHERE numero_telephone_clean IS NOT NULL AND date_appel IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
"""

TOP_CALLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calls DESC, numero_telephone_clean) AS INTEGER) AS rank,
       numero_telephone_clean, calls
FROM (SELECT numero_telephone_clean, count(*) AS calls FROM call_facts
      WHERE numero_telephone_clean IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

SITE_DAILY_CALL_VOLUME_SQL = r"""
WITH sites AS (
  SELECT file_name AS source_file, regexp_extract(folder, '^landing/([^/]+)', 1) AS site
  FROM drop_files WHERE regexp_extract(folder, '^landing/([^/]+)', 1) <> ''
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at NULLS LAST, file_id) = 1)
SELECT s.site, f.date_appel, count(*) AS calls
FROM call_facts f LEFT JOIN sites s ON f.source_file = s.source_file
GROUP BY 1, 2
"""

AGENT_DAILY_SHIFT_SQL = """
SELECT nom_agent, date_appel, min(datetime_appel) AS first_call, max(datetime_appel) AS last_call, count(*) AS calls
FROM call_facts WHERE nom_agent IS NOT NULL AND date_appel IS NOT NULL GROUP BY 1, 2
"""

FACT_ROWS_PER_FILE_SQL = "SELECT source_file, count(*) AS rows FROM call_facts GROUP BY source_file"

DEDUPE_FACTS_SQL = "SELECT DISTINCT * FROM call_facts"

FACT_DUPLICATE_FILES_SQL = """
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT *, count(*) AS n FROM call_facts GROUP BY ALL)
GROUP BY source_file HAVING sum(n) > count(*)
"""

VIEW_SCAN_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM call_facts
WHERE source_file IN (SELECT file_name FROM import_ledger)
"""

LEDGER_RECONCILIATION_SQL = """
WITH f AS (SELECT source_file AS file_name, count(*) AS n FROM call_facts GROUP BY 1),
     l AS (SELECT DISTINCT file_name FROM import_ledger)
SELECT coalesce(f.file_name, l.file_name) AS file_name,
       f.file_name IS NOT NULL AS in_facts, l.file_name IS NOT NULL AS in_ledger,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows
FROM f FULL OUTER JOIN l ON f.file_name = l.file_name
WHERE (f.file_name IS NULL) <> (l.file_name IS NULL)
"""

IMPORT_DELAY_SQL = """
SELECT l.file_name, f.first_landed_at, l.imported_at,
       (epoch_us(l.imported_at) - epoch_us(f.first_landed_at)) / 3600000000.0 AS delay_hours
FROM import_ledger l
JOIN (SELECT file_name, min(landed_at) AS first_landed_at FROM drop_files GROUP BY file_name) f
  ON l.file_name = f.file_name
"""

EXPORT_REQUESTS_RUN_SQL = r"""
WITH r AS (
  SELECT request_id, route, start_value AS s,
         CASE WHEN route = 'daily' THEN start_value ELSE end_value END AS e
  FROM export_requests
), d AS (
  SELECT *, CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS sd,
            CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e, '%Y-%m-%d') AS DATE) END AS ed
  FROM r
)
SELECT request_id, route,
  CAST(CASE
    WHEN route IN ('daily', 'rangeofdate') AND sd IS NOT NULL AND ed IS NOT NULL
      THEN (SELECT count(*) FROM call_facts f WHERE f.date_appel BETWEEN d.sd AND d.ed)
    WHEN route IN ('weekly', 'rangeofweek')
      THEN (SELECT count(*) FROM call_facts f WHERE CAST(f.semaine AS VARCHAR) BETWEEN d.s AND d.e)
    WHEN route = 'alldata' THEN (SELECT count(*) FROM call_facts)
  END AS BIGINT) AS rows
FROM d
"""
