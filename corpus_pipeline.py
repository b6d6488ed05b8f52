"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve their input columns, including any extra ones, and every stage
returns an empty DataFrame for empty input. As a script, this file calls :func:`run_resumable`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.llm.documents import add_optimizer_barrier
from tallframe.llm.language import LanguageTrainer
from tallframe.llm.queries import (
    EXACT_DEDUPLICATOR,
    NEAR_DEDUPLICATOR,
    build_packing_manifest,
    train_starter_scanner,
)
from tallframe.operators.partitions import spread
from tallframe.session import build_session
from tallframe.sources.reports import read_json, write_json
from tallframe.sources.tables import table_path
from tallframe.storage import RollingCheckpoints, VersionedDirectory, require_empty_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a ``lang`` and drop unidentified documents.

    A document is dropped if its text is null, has no letters, or has no language covering at
    least a third of it. If no row has a ``lang``, only the first two checks apply. The filter
    uses only the text column.
    """
    return docs.filter(LanguageTrainer().fit(docs).accepts("text"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as an empty string, and null ids sort lowest.
    """
    return EXACT_DEDUPLICATOR.drop(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per connected component.

    Texts with no words form one group. A null id is kept only if its group has no non-null id.
    """
    return NEAR_DEDUPLICATOR.drop(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows.

    All other values, including nulls, are unchanged.
    """
    redacted = train_starter_scanner(spark).redacted("text", "source")
    nested_df = add_optimizer_barrier(
        docs.select(F.struct("*").alias("doc"), redacted.alias("text"))
    )
    doc, text = F.col("doc"), F.col("text")
    n_chars = F.when(text != doc["text"], F.length(text)).otherwise(doc["n_chars"])
    updated_doc = doc.withField("text", text).withField("n_chars", n_chars)
    return nested_df.select(updated_doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences. Null text yields only an EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet on shared storage."""
    docs = _read_documents(spark, sf_dir)
    checkpoints = RollingCheckpoints()
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_path: str) -> dict[str, str]:
    """Like :func:`run`, but save each stage under ``output_path`` and return the paths by stage.

    A rerun after a failure resumes after the last completed stage. An output directory created
    for a different input path or row count is rejected.
    """
    docs = _read_documents(spark, sf_dir)
    stage_paths = {}
    _claim_output_path(
        spark, output_path, {"input": str(sf_dir).rstrip("/"), "rows": docs.count()}
    )
    for name, stage in STAGES:
        stage_dir = VersionedDirectory(spark, f"{output_path}/{name}")
        if not stage_dir.complete():
            stage_dir.publish(0, stage(spark, docs, sf_dir).write.parquet)
        stage_paths[name] = stage_dir.latest().path
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id")


def _claim_output_path(
    spark: SparkSession, output_path: str, source: dict[str, str | int]
) -> None:
    metadata_path = f"{output_path}/source.json"
    try:
        previous_source = read_json(spark, metadata_path)
    except FileNotFoundError:
        require_empty_path(spark, output_path)
        write_json(spark, metadata_path, source)
    else:
        if previous_source != source:
            raise FileExistsError(
                f"{output_path} was begun for {previous_source}, not for {source}"
            )


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    for name, path in run_resumable(spark, options.data_dir, options.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
