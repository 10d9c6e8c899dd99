"""Loading the files that an ordinary load refuses because of their header.

A header may name a known column with an accent ('Durée appel'), or have columns that the
fact table lacks. Here the accents are taken off the names, and what no column of the table
can hold goes into one more column, ``extra``, as names with values.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions import text as tx
from callsift.operators import cleaning
from callsift.operators import parsing as po
from callsift.plans.ingest import LoadTargets, load_decisions, load_report, parse_tried
from callsift.profiles import STANDARD, Profile, get_profile
from callsift.schema import COMMENT_COLUMN, DERIVED_COLUMNS, FACT_SCHEMA, RAW_CALL_COLUMNS
from callsift.sinks import facts as fs

EXTRA = T.StructField("extra", T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])))
RECOVERED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, EXTRA])

# Columns of a file that are worked out anew or not kept.
IGNORED = ("", COMMENT_COLUMN, *DERIVED_COLUMNS, "source_file")


def column_names(header: Column) -> Column:
    """The names of a header's fields without accents; '' for comments and other columns that are ignored."""

    def name(field: Column) -> Column:
        plain = tx.sanitize_accented_name(field)
        return F.when(tx.is_comment_name(field) | plain.isin(*IGNORED), F.lit("")).otherwise(plain)

    return F.transform(header, name)


def remaining_problem(names: Column) -> Column:
    """Why a file cannot load even so, or NULL."""
    known = F.filter(names, lambda n: n.isin(*RAW_CALL_COLUMNS))
    repeated = F.size(F.array_distinct(known)) < F.size(known)
    return F.when(F.size(known) == 0, F.lit("header has none of the table's columns")).when(
        repeated, F.concat(F.lit("header has repeated column names: "), F.array_join(known, ","))
    )


def recovered_rows(files: DataFrame, profile: Profile) -> DataFrame:
    """Clean fact rows of parsed files with ``names``, and their other columns in ``extra``."""
    records = po.explode_records(files.withColumnRenamed("file_name", "source_file"), keep=("source_file", "names"))

    def field(column: str) -> Column:
        position = F.array_position("names", F.lit(column)).cast("int")
        return F.when(position > 0, F.try_element_at("raw_fields", position))

    def other(name: Column, i: Column) -> Column:
        value = tx.clean_text(F.get("raw_fields", i), profile.null_tokens)
        return F.struct(name.alias("name"), value.alias("value"))

    extra = F.filter(F.transform("names", other), lambda e: ~e["name"].isin("", *RAW_CALL_COLUMNS))
    raw = records.select("source_file", extra.alias("extra"), *[field(c).alias(c) for c in RAW_CALL_COLUMNS])
    return cleaning.clean_calls(raw, profile, keep=("source_file", "extra"))


def recover_files(
    spark: SparkSession,
    files: DataFrame,
    targets: LoadTargets,
    profile: str | Profile = STANDARD,
    initial_ledger: DataFrame | None = None,
) -> DataFrame:
    """Load the landed files that ``load_files`` reports as errors; return a report of those files alone.

    Their rows are added to the fact table as one load, and the table gains the column
    ``extra``, which is NULL in all earlier rows. Recovered files are recorded in the ledger
    last, so a run that stops before leaves no trace and a re-run loads nothing twice. Empty
    files, and those whose header has no known column or one twice, stay errors.
    """
    profile = get_profile(profile)
    fs.seed(spark, targets.table, targets.ledger, initial_ledger)
    decisions = load_decisions(files, fs.read_ledger(spark, targets.ledger)).persist(StorageLevel.MEMORY_AND_DISK)

    def refused(decisions: DataFrame) -> DataFrame:
        parsed = parse_tried(files, decisions, profile).where("problem is not null").withColumn("names", column_names(F.col("header")))
        return parsed.withColumn("problem", F.when(F.col("length") == 0, F.lit("empty file")).otherwise(remaining_problem(F.col("names"))))

    checked = refused(decisions).select("file_id", "encoding", "problem").persist(StorageLevel.MEMORY_AND_DISK)
    load_id = fs.new_load_id("recovery")
    try:
        loadable = decisions.join(checked.where("problem is null"), "file_id", "left_semi")
        if not loadable.isEmpty():
            present = fs.stored_schema(spark, targets.table)
            schema = present if EXTRA.name in present.names else T.StructType([*present.fields, EXTRA])
            rows = recovered_rows(refused(loadable), profile)
            lacking = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in rows.columns}
            fs.write_load(spark, rows.withColumns(lacking), targets.table, targets.ledger, load_id, schema)
            fs.store_schema(spark, targets.table, schema)
        counts = fs.rows_per_loaded_file(spark, targets.table, load_id)
        load_report(decisions.join(checked, "file_id", "left_semi"), checked, counts).write.mode("overwrite").parquet(targets.report)
    finally:
        checked.unpersist()
        decisions.unpersist()
    report = spark.read.parquet(targets.report)
    recovered = report.where("status = 'success'").select(F.col("file").alias("file_name"))
    if not recovered.isEmpty():
        fs.record_load(spark, targets.ledger, load_id, recovered)
    return report
