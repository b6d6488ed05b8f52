"""Streaming aggregations that are updated incrementally as input arrives."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallframe.functions.scalars import is_finite
from tallframe.operators.partitions import cached
from tallframe.sources.formats import OK, DenseVectors
from tallframe.sources.tables import LINE_SCHEMA, SCHEMAS
from tallframe.stats.summary import dense_summary, merge_summaries
from tallframe.storage import VersionedDirectory
from tallframe.streaming.current_table import MergeOnReadTable
from tallframe.streaming.files import TriggerConfig, stream_lines, stream_table

# Defaults for state that does not fit on the heap. Values set on the session take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings. Streams started in the block clone the session and keep them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class _ItemTotals(MergeOnReadTable):
    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("rating_mean", F.col("rating_sum") / F.col("n_ratings"))
        )


def item_totals_table(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    """Return the table maintained by :func:`track_item_totals`."""
    schema = "item_id long, n_ratings long, rating_sum double"
    return _ItemTotals(spark, output_path, schema, ["item_id"], additive=True)


def track_item_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Start a stream that maintains the count, sum and mean of each item's ratings.

    Duplicate ratings can arrive arbitrarily late, so deduplication state has no watermark.
    It uses an aggregation, which unlike ``dropDuplicates`` combines duplicates before the shuffle.
    Item totals are also partially aggregated before their shuffle, so neither step has hot keys.
    """
    ratings = (
        stream_table(spark, input_path, SCHEMAS["ratings"], pace)
        .filter(F.isnotnull("item_id") & is_finite("rating"))
        .select("rating_id", "item_id", "rating")
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_time = F.current_timestamp()
    deduplicated_ratings = (
        ratings.withColumn("arrived", batch_time)
        .groupBy(*ratings.columns)
        .agg(F.min("arrived").alias("arrived"))
        .filter(F.col("arrived") == batch_time)
    )
    table = item_totals_table(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = F.count("*").alias("n_ratings"), F.sum("rating").alias(
            "rating_sum"
        )
        table.upsert(batch_df.groupBy("item_id").agg(*aggregations), batch_id)

    writer = pace.writer(deduplicated_ratings, checkpoint_path).outputMode("update")
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    with _stream_settings(spark, settings):
        return [writer.foreachBatch(process_batch).start()]


def column_summary_table(spark: SparkSession, output_path: str) -> MergeOnReadTable:
    """Return the table maintained by :func:`track_column_summary`."""
    schema = (
        "col_index int, n_lines long, min_value double, max_value double, mean_value double, "
        "variance double, norm_l1 double, norm_l2 double"
    )
    return MergeOnReadTable(spark, f"{output_path}/summary", schema, ["col_index"])


def track_column_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    width: int,
    delimiter: str = "\t",
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Start a stream that maintains column statistics of numeric lines and quarantines the rest.

    Each line is read and parsed once for both outputs. The summary table is the only state, and
    a retried batch performs only the writes that its first attempt did not complete.
    """
    table = column_summary_table(spark, output_path)
    quarantine = _quarantine_store(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == OK
        with cached(
            batch_df.withColumn("line", F.when(~is_valid, F.col("line")))
        ) as lines:
            summary = merge_summaries(
                dense_summary(lines.filter(is_valid)), table.read()
            )
            table.upsert(summary, batch_id)
            if not quarantine.complete(batch_id):
                quarantine.publish(
                    batch_id, lines.filter(~is_valid).drop("features").write.parquet
                )

    parsed = DenseVectors(width, delimiter).parse(stream_lines(spark, input_path, pace))
    return [pace.writer(parsed, checkpoint_path).foreachBatch(process_batch).start()]


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each line quarantined by :func:`track_column_summary` once, with its ``status``."""
    paths = (
        version.path for version in _quarantine_store(spark, output_path).complete()
    )
    return spark.read.schema(f"{LINE_SCHEMA}, status string").parquet(*paths)


def _quarantine_store(spark: SparkSession, output_path: str) -> VersionedDirectory:
    return VersionedDirectory(spark, f"{output_path}/quarantine", retained=None)
