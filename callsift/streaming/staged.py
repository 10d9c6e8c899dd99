"""Structured Streaming over staged call lines and landed files.

Every stream keeps its progress in a checkpoint folder and writes through an idempotent
sink, so a stop and restart neither loses nor repeats rows:

* ``clean_stream`` uses the Parquet file sink, which commits each micro-batch once.
* ``dedupe_stream`` and ``ingest_stream`` use ``foreachBatch`` and write each batch
  into its own ``_batch`` partition with dynamic overwrite, so a replayed batch
  replaces what its first attempt wrote.
* ``calls_per_day_stream`` keeps one running count per call date in the state store
  (no watermark: late lines still count) and rewrites its small result every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callsift.operators import cleaning
from callsift.operators.dedupe import RECORD_KEY, first_staged_copies
from callsift.plans.ingest import LoadTargets, load_files
from callsift.profiles import STANDARD, Profile
from callsift.session import is_directory, path_exists
from callsift.sinks import facts as fs

SLICES = 64


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of newly arriving files.

    A folder is watched as it is, so later arrivals belong in a table folder. Of a single
    file's folder only that file is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def clean_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each arriving staged line once into a Parquet table."""
    cleaned = cleaning.clean_calls(lines, STANDARD)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def _batch_partition(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", F.lit(batch_id).cast("long"))


def dedupe_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first arrival of each staged record, however late its copies come.

    Per micro-batch: the earliest copy per record within the batch, minus records an
    earlier batch already kept. The kept rows are the state; source files are dealt over
    ``SLICES`` folders, so the look-up only reads the folders of files the batch touches, and
    a batch writes few files however many source files it brings.
    """
    cols = ["line_id", *RECORD_KEY, "landed_at"]
    slice_of = F.pmod(F.crc32(F.col("source_file").cast("binary")), F.lit(SLICES)).cast("int").alias("_slice")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_staged_copies(batch.select(*cols))
        if path_exists(spark, output):
            # With its schema given, a folder that a stopped first write left empty reads as no rows.
            schema = T.StructType([*firsts.schema, T.StructField("_slice", T.IntegerType()), T.StructField("_batch", T.LongType())])
            kept = spark.read.schema(schema).parquet(output).where(F.col("_batch") < batch_id).select(*RECORD_KEY, "_slice")
            # A semi join on the partition column lets Spark prune the kept table to the
            # slices this batch touches (dynamic partition pruning) before the anti join.
            touched = batch.select(slice_of).distinct()
            seen = kept.join(touched, "_slice", "left_semi")
            firsts = firsts.join(seen, list(RECORD_KEY), "left_anti")
        (
            _batch_partition(firsts.select("*", slice_of).hint("rebalance", "_slice"), batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_slice", "_batch")
            .parquet(output)
        )

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("line_id", "source_file", "line_no", "landed_at")


def calls_per_day_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of cleaned calls per call date, late lines included."""
    counts = (
        cleaning.clean_calls(lines, STANDARD)
        .where(F.col("date_appel").isNotNull())
        .groupBy("date_appel")
        .agg(F.count(F.lit(1)).alias("calls"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_stream(
    files: DataFrame,
    targets: LoadTargets,
    checkpoint: str,
    initial_ledger: DataFrame | None = None,
    available_now: bool = True,
    profile: str | Profile = STANDARD,
    next_copy: bool = False,
) -> StreamingQuery:
    """Load each newly landed CSV file once, as the batch load does (either profile).

    Each micro-batch runs the load over the files it brings, with the ledger as it
    stands. A name tried by an earlier batch (loaded or failed) is skipped, as a later
    copy of a name is in one batch load; with ``next_copy`` only loaded names are, so that
    a failed file's next copy is tried. Reports go to one ``_batch`` folder per batch. A
    batch that runs again after its files were recorded keeps its first report.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        report_root = targets.report
        tried_before = None
        if path_exists(spark, report_root):
            reports = spark.read.schema("file string, status string, _batch bigint").parquet(report_root)
            mine = reports.where((F.col("_batch") == batch_id) & (F.col("status") == "success")).select(F.col("file").alias("file_name"))
            if not mine.isEmpty() and mine.join(fs.read_ledger(spark, targets.ledger), "file_name", "left_anti").isEmpty():
                return
            if not next_copy:
                earlier = reports.where((F.col("_batch") < batch_id) & (F.col("status") != "skipped"))
                tried_before = earlier.select(F.col("file").alias("file_name"))
        load_files(
            spark,
            batch,
            LoadTargets(targets.table, targets.ledger, f"{report_root}/_batch={batch_id}"),
            profile=profile,
            initial_ledger=initial_ledger,
            tried_before=tried_before,
            next_copy=next_copy,
        )

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to drain its input, and surface its failure."""
    _run(query)


def read_facts(spark: SparkSession, targets: LoadTargets) -> DataFrame:
    return fs.read_fact_table(spark, targets.table)
