"""Queries that run each corpus operator with production settings on a full input table.

Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.llm.bpe import BytePairCodec, token_count
from tallframe.llm.capture_index import capture_prefix
from tallframe.llm.exact_copies import ExactDeduplicator
from tallframe.llm.language import LanguageTrainer
from tallframe.llm.neighbours import NeighbourSearch
from tallframe.llm.packing import split_into_pieces, pack_pieces
from tallframe.llm.passages import RepeatedPassages
from tallframe.llm.secret_scan import SecretScanner, SecretTrainer
from tallframe.llm.simhash import SimHash
from tallframe.llm.starter_findings import generate_starter_findings
from tallframe.llm.warc import WebArchive
from tallframe.llm.wordpiece import WordPieceCounter, load_sentencepiece_vocabulary
from tallframe.operators.partitions import spread
from tallframe.sources.tables import table_path
from tallframe.storage import new_storage_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
}

EXACT_DEDUPLICATOR = ExactDeduplicator(ignore_case=True)
NEAR_DEDUPLICATOR = SimHash(shingle_words=3, max_distance=2)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def tokenizer_path(filename: str) -> Path:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(os.environ["TOKENIZER_DIR"], filename)


def train_starter_scanner(spark: SparkSession) -> SecretScanner:
    """Train a secret scanner on the library's built-in labelled findings."""
    return SecretTrainer().fit(generate_starter_findings(spark))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum instead of token ids."""
    codec = BytePairCodec.load(tokenizer_path("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    pieces = split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    return spread(df, df.columns[0])


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret with its prediction, using ``source`` as the file path."""
    findings = train_starter_scanner(spark).findings("text", "source")
    return _read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(findings)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec.load(tokenizer_path("byte_bpe_50k.json"))
    docs = _read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the manifest."""
    return build_packing_manifest(_read_table(spark, data_dir, "documents"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    counter = WordPieceCounter.of(
        load_sentencepiece_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    )
    docs = _read_table(spark, data_dir, "documents")
    return docs.select("doc_id", counter.count("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    prediction = LanguageTrainer().fit(docs.filter(~F.col("held_out"))).identify("text")
    columns = (
        "verdict.lang AS lang_pred",
        "verdict.score",
        "size(verdict.spans) AS n_spans",
    )
    return docs.withColumn("verdict", prediction).selectExpr(
        "doc_id", "held_out", *columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = NEAR_DEDUPLICATOR.mark(_read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all passages of at least 50 words that are similar to one in an earlier document."""
    return RepeatedPassages().find(_read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look each one up in the index, and return its record metadata."""
    pages = _read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_storage_path(spark, "archive"))
    archive.write(pages, min_revisit_bytes=0)
    records = archive.fetch(
        pages.select(capture_prefix("url", "page_id").alias("prefix"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return NeighbourSearch(neighbours=5).search(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's case-insensitive duplicate group and the document to keep."""
    digest = F.sha2(EXACT_DEDUPLICATOR.normalized("text"), 256).alias("text_sha256")
    return EXACT_DEDUPLICATOR.mark(
        _read_table(spark, data_dir, "documents"), carry=[digest]
    )


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalized AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""
