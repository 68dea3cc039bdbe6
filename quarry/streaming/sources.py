"""Stream sources: lines of files landing in a folder, and random sentences.

Landed files carry ``file_name, line_no, value, written_at`` (Parquet), so each line
keeps its origin.  Spark's file source picks up new files only, in modification
order, and records which files it has processed in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from quarry.core import ordered_positions

STREAM_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()), T.StructField("written_at", T.TimestampNTZType())])


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame of the lines of files dropped into ``folder``.

    ``fmt='parquet'`` reads landed line files with ``STREAM_LINE_SCHEMA``;
    ``fmt='text'`` reads raw text files, naming each line's file (no line numbers).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(folder).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"), "value",
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"))
    return reader.schema(STREAM_LINE_SCHEMA).parquet(folder)


def started(writer: DataStreamWriter, every: str | None) -> StreamingQuery:
    """Handle the input that is there and stop; with ``every``, go on at that interval.

    The query returned for an interval such as ``"10 seconds"`` is running; the caller stops it.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_line_stream(stream: DataFrame, output_dir: str, checkpoint: str,
                    every: str | None = None) -> StreamingQuery:
    """Deliver every line to a Parquet file sink once (``every``: see ``started``)."""
    return started(stream.writeStream.format("parquet").option("path", output_dir)
                   .option("checkpointLocation", checkpoint), every)


def sentence_stream(spark: SparkSession, sentences: DataFrame, rows_per_second: int = 10,
                    seed: int = 0, source: str = "rate", rows_per_batch: int | None = None
                    ) -> DataFrame:
    """An unbounded stream of sentences picked uniformly at random from ``sentences``.

    Each generated row hashes its sequence number with ``seed`` to an index into the
    sentence list, which is numbered densely without a one-task window and joined to
    the stream as a static side (broadcast when its size allows).
    """
    listed = ordered_positions(sentences.select("value").distinct(), ["value"], "idx")
    listed = listed.select((F.col("idx") - 1).alias("idx"), "value").checkpoint()
    n = listed.count()
    if n == 0:
        raise ValueError("sentence list is empty")
    if source == "rate-micro-batch":
        ticks = (spark.readStream.format("rate-micro-batch")
                 .option("rowsPerBatch", rows_per_batch or rows_per_second).load())
    else:
        ticks = (spark.readStream.format("rate")
                 .option("rowsPerSecond", rows_per_second).load())
    picks = ticks.select("timestamp", F.col("value").alias("seq"),
                         F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(n)).alias("idx"))
    return picks.join(listed, "idx").select("seq", "timestamp", "value")
