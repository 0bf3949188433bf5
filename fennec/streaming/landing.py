"""Streaming landing-folder ingestion: append the lines of each newly
arrived text file to a Parquet table.

The file source records every file it has processed in the checkpoint, and
the Parquet file sink commits each batch once, so a restarted job neither
skips nor repeats a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.plans.workspace import path_exists
from fennec.sources.readers import shown_files
from fennec.streaming.common import file_stream, run_until_consumed, shared_listing

FILES_PER_BATCH = 1000  # every batch has fixed costs of its own, so that small ones add up in a full folder
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def landing_line_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Lines (LF or CRLF) of files matching ``pattern`` as they arrive."""
    with shared_listing(spark):
        raw = file_stream(spark, pattern, LINE_SCHEMA, "text", max_files_per_trigger, lineSep="\n")
    return shown_files(raw).select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def append_lines(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the stream's lines to the Parquet table at ``out`` until the
    files present are consumed; return the table."""
    spark = lines.sparkSession
    with shared_listing(spark):
        run_until_consumed(lines.writeStream.format("parquet").outputMode("append")
                           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    if not path_exists(spark, out):
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).parquet(out)
