"""Shared pieces of the streaming jobs: file-stream sources, sinks that can be
replayed safely, and running a query until the available input is consumed.

Progress and state live in the query's checkpoint folder, so a stopped or
failed job restarted on the same checkpoint neither loses nor repeats input.
Sinks are idempotent per micro-batch: complete results and appended rows go to
a folder named after the batch id that a replayed batch simply rewrites.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fennec.plans.workspace import path_exists

MAX_FILE_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Each task looks up many files while this lasts.  Spark would otherwise
    start a task for each file of a pattern, which takes longer than reading it."""
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, glob: str | None = None,
                **options: str) -> DataFrame:
    """Stream of the rows of files arriving under ``source`` (oldest first).

    Files count as new however old they are: Spark would otherwise skip those
    dated over a week before the newest one it has seen."""
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(source)


def publish_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """Sink for complete results: each batch writes its own folder, so that the
    result published before stays whole until the new one is there."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The result of the last batch, no rows before the first one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == last).drop("batch")


def append_by_batch(path: str, build: Callable[[DataFrame], DataFrame],
                    partition_by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """Sink for new rows: batch ``n`` is written to ``path/batch=n``; a
    replayed batch overwrites its own folder, so no row is written twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = build(batch).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` into ``sink`` with progress kept in ``checkpoint``.  By
    default the query consumes what is available and stops."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_consumed(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
