"""File sources and trigger configuration for Structured Streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallframe.operators.partitions import spread
from tallframe.sources.lines import is_table
from tallframe.sources.tables import LINE_SCHEMA
from tallframe.storage import hadoop_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If None, the query
            processes all available files and then stops.
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Create a stream reader with the configured batch size."""
        if self.files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def writer(self, df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Create a stream writer with the configured trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_path
        )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark streams only from directories and globs."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.isFile(jvm_path):
        return path
    parent_dir, _, file_name = fs.makeQualified(jvm_path).toString().rpartition("/")
    return f"{parent_dir}/{{{file_name}}}"


def stream_table(
    spark: SparkSession, path: str, schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet file or a directory of incoming Parquet files as a stream."""
    return (
        trigger.reader(spark).schema(schema).parquet(_resolve_stream_path(spark, path))
    )


def stream_lines(spark: SparkSession, path: str, trigger: TriggerConfig) -> DataFrame:
    """Stream ``(line_id, file_name, line)`` rows. ``line_id`` is null for plain text files."""
    if is_table(path):
        lines = stream_table(spark, path, LINE_SCHEMA, trigger)
        if _resolve_stream_path(spark, path) == path:
            return lines
        # A single-file source cannot grow, so its size is known up front.
        return spread(
            lines, "line_id", sized_like=spark.read.schema(LINE_SCHEMA).parquet(path)
        )
    df = trigger.reader(spark).text(_resolve_stream_path(spark, path))
    null_id = F.lit(None).cast("long")
    return df.select(null_id, "_metadata.file_name", "value").toDF(
        "line_id", "file_name", "line"
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
