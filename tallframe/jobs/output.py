"""Output directory management for jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.models.base import Model
from tallframe.sources.formats import OK, LineFormat
from tallframe.sources.ingest import ParsedLines, ingest
from tallframe.sources.reports import write_json, write_tsv
from tallframe.storage import hadoop_path, require_empty_path

Fitted = TypeVar("Fitted", bound=Model)


@dataclass(frozen=True)
class JobOutput:
    """A job's output directories. Both are validated up front to fail fast before a long fit.

    Attributes:
        folder: Directory for ``lines`` (typed table and quarantine), reports and ``summary.json``.
        model_folder: Directory for the saved model, if the job produces one.
    """

    spark: SparkSession
    folder: str
    model_folder: str | None = None

    def __post_init__(self) -> None:
        for path in filter(None, (self.folder, self.model_folder)):
            require_empty_path(self.spark, path)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def ingest(
        self, input_path: str, line_format: LineFormat, **options: Any
    ) -> ParsedLines:
        """Parse the job's input and quarantine invalid lines."""
        lines = ingest(
            self.spark, input_path, self.path("lines"), line_format, **options
        )
        file_system, valid_partition = hadoop_path(
            self.spark, self.path(f"lines/status={OK}")
        )
        if not file_system.exists(valid_partition):
            raise NotEnoughData(
                f"no line is usable; they are all in {self.path('lines')}"
            )
        return lines

    def keep(self, model: Fitted) -> Fitted:
        """Save the model and return the reloaded copy, so reports reflect the saved model."""
        return model.save_and_reload(self.spark, self.model_folder)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a tab-separated report, with arrays as bracketed lists."""
        array_cols = (
            column for column, dtype in df.dtypes if dtype.startswith("array")
        )
        write_tsv(
            df.withColumns({c: F.col(c).cast("string") for c in array_cols}),
            self.path(name),
        )

    def summarize(self, **metrics: Any) -> None:
        """Write the job's summary metrics. NaN and infinity are invalid JSON and become null."""
        non_finite_keys = (
            k
            for k, v in metrics.items()
            if isinstance(v, float) and not math.isfinite(v)
        )
        write_json(
            self.spark,
            self.path("summary.json"),
            metrics | dict.fromkeys(non_finite_keys),
        )

    def evaluate(
        self,
        predictions: DataFrame,
        eval_subset: DataFrame | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write predictions and summary metrics, and return the predictions with metric columns."""
        self.report("predictions", predictions)
        eval_df = predictions if eval_subset is None else eval_subset
        metric_values = dict(zip(metrics, eval_df.agg(*metrics.values()).first()))
        self.summarize(**metric_values)
        return predictions.withColumns(
            {name: F.lit(metric_values[name]).cast("double") for name in metric_values}
        )
