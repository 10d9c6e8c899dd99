"""The fact table as partitioned Parquet, and the import ledger beside it.

Two layouts share one reader:

* ``write_fact_rows`` keeps ``date_appel=<day>/source_file=<name>`` partitions and replaces
  those that it writes.
* ``write_load`` adds the rows of one load under ``load_id=<id>/date_appel=<day>`` and never
  touches earlier ones. They count from the moment the ledger names the load: until then,
  and if the load stops before, readers pass them over. A retry is a load of its own.

The ledger is a folder with one part for each load: the names of the files it loaded. A part
counts once its marker file is there, which is written last and in one step, so a stop at
any point leaves the ledger as it was before or as it is after.

The table schema is stored next to the data and used for every read, so a table whose
dates are all NULL still reads back with ``date_appel`` as a date.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.schema import FACT_PARTITION_COLUMNS, FACT_SCHEMA, LEDGER_SCHEMA
from callsift.session import matching_paths, path_exists, read_small_text, write_small_text

SCHEMA_FILE = "_table_schema.json"
LEDGER_FILE = "_ledger.txt"
RECORDED = "_RECORDED"
LOAD_ID = "load_id"

# Loads whose id begins so hold rows and names from before the first load into the table.
EXISTING = "existing"


def align(rows: DataFrame, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """Columns bound by name to the table schema, in its order and types."""
    have = set(rows.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"rows lack table columns: {missing}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_schema(spark: SparkSession, table: str, schema: T.StructType = FACT_SCHEMA) -> None:
    write_small_text(spark, f"{table}/{SCHEMA_FILE}", schema.json())


def stored_schema(spark: SparkSession, table: str, default: T.StructType = FACT_SCHEMA) -> T.StructType:
    text = read_small_text(spark, f"{table}/{SCHEMA_FILE}")
    return T.StructType.fromJson(json.loads(text)) if text else default


def write_fact_rows(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    partition_by=FACT_PARTITION_COLUMNS,
    schema: T.StructType = FACT_SCHEMA,
) -> None:
    """Append rows to the table, replacing the partitions they fall in.

    A ``REBALANCE`` on the partition columns gives each partition directory few,
    evenly sized files, and lets adaptive execution split a file or day that holds a
    large share of the rows instead of sending it to one task.
    """
    aligned = align(rows, schema).hint("rebalance", *partition_by)
    (
        aligned.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table)
    )
    store_schema(spark, table, schema)


def new_load_id(kind: str = "load") -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def write_load(
    spark: SparkSession, rows: DataFrame, table: str, ledger: str, load_id: str, schema: T.StructType = FACT_SCHEMA
) -> None:
    """Add the rows of one load; they count once ``record_load`` has named the load in ``ledger``.

    ``REBALANCE`` gives each day few, evenly sized files and lets adaptive execution split a
    day or file that holds a large share of the rows.
    """
    if not path_exists(spark, f"{table}/{LEDGER_FILE}"):
        write_small_text(spark, f"{table}/{LEDGER_FILE}", ledger)
        store_schema(spark, table, schema)
    added = align(rows, schema).hint("rebalance", "date_appel").withColumn(LOAD_ID, F.lit(load_id))
    added.write.mode("append").partitionBy(LOAD_ID, "date_appel").parquet(table)


def _load_rows(spark: SparkSession, table: str, load_ids: list[str]) -> DataFrame:
    """Rows of the given loads; the folders of all others are not even listed."""
    schema = stored_schema(spark, table)
    there = set(matching_paths(spark, f"{table}/{LOAD_ID}=*"))
    paths = [p for p in (f"{LOAD_ID}={i}" for i in load_ids) if p in there]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())]))
    return reader.option("basePath", table).parquet(*[f"{table}/{p}" for p in paths]).select(*schema.names)


def rows_per_loaded_file(spark: SparkSession, table: str, load_id: str) -> DataFrame:
    """``source_file`` and ``rows`` of one load, recorded or not, from the written table."""
    return _load_rows(spark, table, [load_id]).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def read_fact_table(spark: SparkSession, table: str, default: T.StructType = FACT_SCHEMA) -> DataFrame:
    """The table read with its stored schema, in table column order; empty with ``default`` if nothing was loaded.

    Of a table that loads add to, the rows of recorded loads; a file's rows from before the
    first load give way to those of the load that recorded it.
    """
    schema = stored_schema(spark, table, default)
    ledger = read_small_text(spark, f"{table}/{LEDGER_FILE}")
    if ledger is None:
        if not path_exists(spark, table):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(table).select(*schema.names)
    recorded = recorded_loads(spark, ledger)
    existing = [i for i in recorded if i.startswith(EXISTING)]
    added = [i for i in recorded if not i.startswith(EXISTING)]
    rows = _load_rows(spark, table, added)
    if not existing:
        return rows
    replaced = _ledger_parts(spark, ledger, added).select(F.col("file_name").alias("source_file"))
    kept = _load_rows(spark, table, existing).join(replaced, "source_file", "left_anti").select(*schema.names)
    return kept.unionByName(rows)


def recorded_loads(spark: SparkSession, ledger: str) -> list[str]:
    """Ids of the loads that the ledger names, from a listing of its marker files."""
    return [p.split("/")[0] for p in matching_paths(spark, f"{ledger}/*/{RECORDED}", levels=2)]


def _ledger_parts(spark: SparkSession, ledger: str, load_ids: list[str]) -> DataFrame:
    if not load_ids:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{ledger}/{i}" for i in load_ids])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """``file_name`` and ``imported_at`` of every recorded file, once each: files that were loaded anew keep their first time."""
    parts = _ledger_parts(spark, ledger, recorded_loads(spark, ledger))
    return parts.groupBy("file_name").agg(F.min("imported_at").alias("imported_at"))


def record_load(spark: SparkSession, ledger: str, load_id: str, names: DataFrame) -> None:
    """Name a load and its files in the ledger: the step that makes the load count.

    ``names`` may bring its own ``imported_at``; the time of recording stands where it has none.
    """
    when = F.col("imported_at") if "imported_at" in names.columns else F.lit(None)
    rows = names.select(
        F.col("file_name").cast("string"), F.coalesce(when.cast("timestamp"), F.current_timestamp()).alias("imported_at")
    )
    rows.dropDuplicates(["file_name"]).write.parquet(f"{ledger}/{load_id}")
    write_small_text(spark, f"{ledger}/{load_id}/{RECORDED}", "")


def seed(
    spark: SparkSession,
    table: str,
    ledger: str,
    names: DataFrame | None = None,
    rows: DataFrame | None = None,
    schema: T.StructType = FACT_SCHEMA,
) -> None:
    """Begin a table and its ledger with the names and rows there are already, unless the ledger has begun."""
    if recorded_loads(spark, ledger):
        return
    load_id = new_load_id(EXISTING)
    if rows is not None:
        write_load(spark, rows, table, ledger, load_id, schema)
    record_load(spark, ledger, load_id, spark.createDataFrame([], LEDGER_SCHEMA) if names is None else names)
