"""Text file I/O and line numbering."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.operators.joins import lookup_join
from tallframe.operators.ordering import Ordering
from tallframe.operators.partitions import Batches, spread
from tallframe.sources.tables import LINE_SCHEMA
from tallframe.storage import materialize


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob into a DataFrame with a ``line`` column.

    ``path`` may be relative, absolute or a URI. LF, CR and CRLF are all line terminators. A U+FEFF
    at the start of a file is treated as a byte order mark (BOM) and stripped.
    """
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def write_text(lines: DataFrame, path: str) -> None:
    """Write non-null ``line`` values to a new directory so that they round-trip unchanged.

    Each file starts with a BOM, so a leading U+FEFF in its first line is preserved on read.
    """

    def prepend_bom(batches: Batches) -> Batches:
        for index, batch in enumerate(filter(len, batches)):
            if index == 0:
                yield pa.record_batch([["\ufeff" + batch[0][0].as_py()]], batch.schema)
            yield batch.slice(1) if index == 0 else batch

    output_df = lines.select("line").dropna().mapInArrow(prepend_bom, "line string")
    output_df.write.option("maxRecordsPerFile", 0).text(path)


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct line under ``path`` with its occurrence count, ``n_copies``."""
    return read_text(spark, path).groupBy("line").agg(F.count("*").alias("n_copies"))


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, file_name, line)`` rows from text files or a ``.parquet`` table."""
    if is_table(path):
        return spread(spark.read.schema(LINE_SCHEMA).parquet(path), "line_id")
    return _number_lines(read_text(spark, path))


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line IDs by file path and position, regardless of how Spark splits the files.

    Only the per-split line counts are shuffled, not the lines themselves.
    """
    split_key = ["path", "offset"]
    # Materialize the scan because its row IDs are only stable within a single execution.
    scanned = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("scan_id"),
            F.col("_metadata.file_name").alias("file_name"),
            "line",
        )
    )
    split_stats = materialize(
        scanned.groupBy(*split_key).agg(
            F.count("*").alias("lines"), F.max("scan_id").alias("last")
        )
    )
    ordering = Ordering(split_stats, split_key)
    id_offset = (ordering.running_sum("lines").cast("long") - F.col("last")).alias(
        "shift"
    )
    id_offsets = ordering.arrange().select(*split_key, id_offset)
    # For the size estimate, a file path counts as roughly 30 numeric values.
    joined = lookup_join(
        scanned, id_offsets, split_key, table_values=32 * ordering.row_count
    )
    return joined.select(
        (F.col("scan_id") + F.col("shift")).alias("line_id"), "file_name", "line"
    )
