"""Ingestion jobs that parse text into a typed table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallframe.sources import formats
from tallframe.sources.ingest import ingest

LINE_FORMATS = {
    "dense": formats.DenseVectors,
    "labeled": formats.LabeledPoints,
    "libsvm": formats.SparsePoints,
    "ratings": formats.Ratings,
    "weighted": formats.WeightedPoints,
    "baskets": formats.Baskets,
}


def load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: str,
    width: int | None = None,
    delimiter: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse dense, labeled, libsvm, ratings, weighted or baskets lines into a typed table."""
    if layout not in LINE_FORMATS:
        raise ValueError(
            f"layout must be one of {', '.join(LINE_FORMATS)}, not {layout!r}"
        )
    overrides = {"width": width, "delimiter": delimiter}
    format_options = {
        name: value for name, value in overrides.items() if value is not None
    }
    return ingest(
        spark, input_path, output_path, LINE_FORMATS[layout](**format_options), strict
    ).table
