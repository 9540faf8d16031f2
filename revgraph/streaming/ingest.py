"""Structured Streaming ingest of landed revisions.

A stream appends landed records to a staging table and does nothing else: each file
is staged once, whatever stops in between.  Choosing every revision's earliest copy
and leaving out what is stored already is batch work over the staged records, which
a job repeats safely (see ``revgraph.plans.sync``).  There is no watermark, because
history arrives years late and a lateness cut-off would drop back-filled revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from revgraph.schemas import RAW_REVISIONS


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single landed file can feed a stream.

    The file stream source watches folders or globs; bracketing the last
    character turns a file path into a one-file glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def landed_revision_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Landed revision records as a stream with the fixed landing schema."""
    reader = spark.readStream.schema(RAW_REVISIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_parquet(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, partition_by: str | None = None
                   ) -> StreamingQuery:
    """Start appending a stream to a Parquet folder with a checkpoint.

    ``available_now`` processes everything landed so far (in as many
    micro-batches as the source limits ask) and stops; otherwise the query
    keeps running on ``processing_time``.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


class StagedRuns:
    """Landed rows staged by a stream, in runs that are worked off one after the other.

    Each run stages under its own number.  A run that stops before :meth:`finish` leaves its
    rows to the next one, which takes over its number; rows of finished runs are not read
    again unless a job asks for them.  What a job does with new rows must bear repeating.
    """

    def __init__(self, spark: SparkSession, staging: str, checkpoint: str, columns: list[str]):
        self.spark, self.staging, self.checkpoint = spark, staging, checkpoint
        self.schema = StructType([RAW_REVISIONS[c] for c in columns]).add("run", LongType())
        self.log = f"{staging.rstrip('/')}-finished"
        log_schema = "run bigint, key bigint"
        # An empty append creates the log where there is none.
        spark.createDataFrame([], log_schema).write.mode("append").parquet(self.log)
        self.finished = spark.read.schema(log_schema).parquet(self.log)
        self.run = (self.finished.agg(F.max("run")).first()[0] or 0) + 1

    def stage(self, path: str, max_files_per_trigger: int | None = None) -> None:
        """Append what has newly landed to the staging table."""
        stream = landed_revision_stream(self.spark, path, max_files_per_trigger)
        rows = stream.withColumn("run", F.lit(self.run).cast("bigint")).select(self.schema.names)
        run_to_parquet(rows, self.staging, self.checkpoint, partition_by="run").awaitTermination()

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.staging)

    def new_rows(self) -> DataFrame:
        """Rows that no finished run has seen."""
        return self._rows().where(F.col("run") >= self.run).drop("run")

    def old_rows(self) -> DataFrame:
        """Rows of finished runs."""
        return self._rows().where(F.col("run") < self.run).drop("run")

    def finished_keys(self, name: str) -> DataFrame:
        """The keys that finished runs have noted."""
        return self.finished.where("key IS NOT NULL").select(F.col("key").alias(name)).distinct()

    def finish(self, keys: DataFrame | None = None) -> None:
        """Mark the run as finished, and note the ``keys`` (one column) that it took on."""
        done = self.spark.createDataFrame([(None,)], "key bigint")
        if keys is not None:
            done = done.union(keys)
        done.select(F.lit(self.run).cast("bigint").alias("run"), "key").write.mode("append").parquet(
            self.log)
