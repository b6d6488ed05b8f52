"""Text ingestion that parses input once into a typed table and quarantines invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import MalformedInput
from tallframe.sources.formats import MALFORMED, OK, LineFormat
from tallframe.sources.lines import read_lines
from tallframe.sources.reports import write_json

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParsedLines:
    """Persisted lines partitioned by ``status``. Both views use partition pruning."""

    table: DataFrame
    line_format: LineFormat

    @property
    def rows(self) -> DataFrame:
        """The ``line_id`` and typed columns of every valid line."""
        valid_df = self.table.filter(F.col("status") == OK)
        return valid_df.select("line_id", *self.line_format.field_names)

    @property
    def quarantine(self) -> DataFrame:
        """The file name, line ID, raw text and status of every invalid line."""
        invalid_df = self.table.filter(F.col("status") != OK)
        return invalid_df.select("file_name", "line_id", "line", "status")


def drop_redundant_text(parsed: DataFrame) -> DataFrame:
    """Set the raw text to null for rows that parsed successfully and have a line ID."""
    needs_raw_text = (F.col("status") != OK) | F.isnull("line_id")
    return parsed.withColumn("line", F.when(needs_raw_text, F.col("line")))


def ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: LineFormat,
    strict: bool = False,
    require: Callable[[LineFormat], None] = lambda line_format: None,
) -> ParsedLines:
    """Parse text files or a table of lines into a new Parquet directory at ``output_path``.

    A single pass writes valid rows to the ``status=ok`` partition and quarantines the rest in one
    partition per status. Later passes read the typed columns without reparsing. Inferring
    unspecified format settings takes one extra pass; they are logged and written to
    ``_inferred.json`` along with the number of quarantined lines.

    Args:
        require: Validation callback run on the resolved format before any write. May raise.

    Raises:
        MalformedInput: If ``strict`` is set and any line is malformed. All malformed lines
            are still written to the quarantine.
    """
    lines = read_lines(spark, input_path)
    original_format = line_format
    line_format = line_format.adapted_to(lines)
    require(line_format)
    parsed = drop_redundant_text(line_format.parse(lines))
    parsed.write.partitionBy("status").parquet(output_path)
    result = ParsedLines(
        spark.read.schema(parsed.schema).parquet(output_path), line_format
    )
    if line_format != original_format:
        report = asdict(line_format) | {"lines_set_aside": result.quarantine.count()}
        _LOG.warning("the format of %s was inferred: %s", input_path, report)
        write_json(spark, f"{output_path}/_inferred.json", report)
    if strict:
        bad_row = (
            result.quarantine.filter(F.col("status") == MALFORMED)
            .orderBy("line_id")
            .first()
        )
        if bad_row is not None:
            raise MalformedInput(
                f"line {bad_row.line_id} (in {bad_row.file_name}) is malformed; "
                f"all such lines are in {output_path}/status={MALFORMED}"
            )
    return result
