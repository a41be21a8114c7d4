"""Streaming jobs over flight files as they arrive.

The ingest watches a folder of CSV files. The other jobs read a folder of staged line files (Parquet, one file per delivered CSV,
holding its lines bound by header name, ``src_file`` included), read with
the file stream source. The source's checkpoint records which files each
micro-batch took, so a restart resumes where it stopped and a path seen
once is never read again. Files enter in modification-time order and a
file never spans two batches, so deduplication within a file needs no
streaming state.

Each job runs ``foreachBatch``. Everything a batch writes goes to a
partition named by its batch id with dynamic partition overwrite: a batch
retried after a failure replaces its own output, so retries leave no
duplicates. Running state (sums per hour, counts per day and carrier, keys
already seen) is kept as such partitions too; a batch reads the state of
the batches before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.functions.convert import departure_hour
from aerolith.operators.cleaning import clean_flights
from aerolith.operators.quality import FLIGHT_KEY, keyed_flights
from aerolith.plans.ingest import FlightStore, archive_files, ingest_files, is_flight_file
from aerolith.schemas import DELAY_COLUMNS, RAW_SCHEMA, SOURCE_COLUMN
from aerolith.sources.files import without_scheme


def staged_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of staged flight lines from the files arriving in ``folder``.

    The file source normally ignores files older than the newest file seen
    minus ``maxFileAge``; a delivery carrying an old timestamp would then be
    skipped. The age window is made wide enough to admit every file, and the
    source's seen-files log still reads each path once.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of all batches before ``batch_id`` stored under ``path`` (empty at first)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(f"{schema}, batch_id long")
        .parquet(path)
        .where(F.col("batch_id") < F.lit(batch_id))
        .drop("batch_id")
    )


def _run(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Running sums and counts of each cause per departure hour.
HOUR_STATE = "DepTimeHour int, " + ", ".join(
    f"sum_{c} bigint, n_{c} bigint" for c in DELAY_COLUMNS
)


def delay_by_hour_stream(stream: DataFrame, state_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep per-hour sums and counts of each cause up to date: one partial per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        flights = clean_flights(batch).withColumn("DepTimeHour", departure_hour("DepTime"))
        partial = flights.groupBy("DepTimeHour").agg(
            *[
                agg
                for c in DELAY_COLUMNS
                for agg in (F.sum(c).cast("long").alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))
            ]
        )
        _write_batch(partial, state_path, batch_id)

    return _run(stream, checkpoint, handle, **kw)


def hourly_averages(spark: SparkSession, state_path: str) -> DataFrame:
    """The published per-hour averages: the committed partials summed, then divided."""
    versions = spark.read.schema(f"{HOUR_STATE}, batch_id long").parquet(state_path)
    totals = versions.groupBy("DepTimeHour").agg(
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in DELAY_COLUMNS],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in DELAY_COLUMNS],
    )
    return totals.select(
        "DepTimeHour",
        *[
            F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}") / F.col(f"n_{c}")).alias(f"Avg{c}")
            for c in DELAY_COLUMNS
        ],
    )


DAILY_STATE = "FlightDate date, Operating_Airline string, flights bigint, cancelled bigint"


def daily_cancellations_stream(stream: DataFrame, state_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Count flights and cancellations per flight day and carrier; late lines are never dropped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        flights = clean_flights(batch).where(F.col("FlightDate").isNotNull())
        partial = flights.groupBy("FlightDate", "Operating_Airline").agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("Cancelled"), 1)).alias("cancelled"),
        )
        _write_batch(partial, state_path, batch_id)

    return _run(stream, checkpoint, handle, **kw)


def daily_cancellations(spark: SparkSession, state_path: str) -> DataFrame:
    """Running counts per flight day and carrier, summed over all committed batches."""
    parts = spark.read.schema(f"{DAILY_STATE}, batch_id long").parquet(state_path)
    return parts.groupBy("FlightDate", "Operating_Airline").agg(
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled")
    )


SEEN_STATE = (
    "FlightDate date, Marketing_Airline_Network string, Flight_Number_Marketing_Airline int, "
    "OriginAirportID int, first_file string"
)


def first_seen_stream(
    stream: DataFrame, files: DataFrame, state_path: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Record each flight key once, with the first delivered file (stream order) that held it.

    ``files`` gives ``file_path`` and ``modified_at`` for ordering files that
    arrive in the same batch. Keys already recorded by earlier batches are
    dropped with an anti join against the stored keys.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = keyed_flights(batch)
        for k in FLIGHT_KEY:
            rows = rows.where(F.col(k).isNotNull())
        stamped = rows.join(
            files.select(F.col("file_path").alias(SOURCE_COLUMN), "modified_at"), SOURCE_COLUMN, "left"
        )
        firsts = stamped.groupBy(*FLIGHT_KEY).agg(
            F.min_by(SOURCE_COLUMN, F.struct("modified_at", SOURCE_COLUMN)).alias("first_file")
        )
        seen = _before(spark, state_path, batch_id, SEEN_STATE).select(*FLIGHT_KEY)
        new = firsts.join(seen, FLIGHT_KEY, "left_anti")
        _write_batch(new, state_path, batch_id)

    return _run(stream, checkpoint, handle, **kw)


def first_seen(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(f"{SEEN_STATE}, batch_id long").parquet(state_path).drop("batch_id")


def ingest_folder_stream(
    spark: SparkSession,
    folder: str,
    store: FlightStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    empty_text: bool = False,
) -> StreamingQuery:
    """Load each flight CSV file that arrives in ``folder`` exactly once, then move it out.

    The stream only finds the files; their bytes are read by the load. A file's own name and header
    decide whether it is fit, so it doesn't matter when any listing gets to know it. A fit file's rows
    are committed before it moves to ``completed``, an unfit one moves to ``error``; each has a ledger row.
    A batch that is tried again loads only what the store's commit log lacks. Spark's file source passes
    over files without a byte; they stay until they have one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = [without_scheme(r["path"]) for r in batch.select("path").collect()]
        fit = [path for path in found if is_flight_file(path)]
        if fit:
            ingest_files(batch.sparkSession, fit, store, empty_text)
            archive_files(batch.sparkSession, fit, store)

    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFileAge", "36500d")
        .option("ignoreMissingFiles", True)  # a batch tried again may have moved its files
        .option("pathGlobFilter", "*.csv")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _run(reader.load(folder), checkpoint, handle, available_now)
