"""Pack tokenized documents into training sequences, splitting only those that are too long.

The driver plans the packing from the length histogram alone. The plan is a list of slots sorted by
length, so the *n*-th shortest piece is assigned the *n*-th slot. The corpus is therefore packed
globally, even though each task sees only one range of it.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import constant_array, count_below
from tallframe.llm.bpe import ID_TYPE, token_count
from tallframe.llm.patterns import Pattern, plan_sequences
from tallframe.operators.ordering import with_row_index
from tallframe.storage import store


def split_into_pieces(encoded_df: DataFrame, capacity: int, eos_id: int) -> DataFrame:
    """Append ``eos_id`` to each row's ``ids`` and split them into pieces that fit a sequence.

    Only a document's first piece can be shorter than ``capacity``. Null or empty ids produce one
    piece containing only ``eos_id``. The result has ``doc_id``, ``piece`` and ``start`` (both
    0-based), ``length`` and ``ids``.
    """
    eos_bytes = F.lit(np.array([eos_id], ID_TYPE).tobytes())
    terminated_df = encoded_df.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), eos_bytes).alias("ids")
    )
    num_tokens = token_count("ids")
    stops = F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity))
    start = F.greatest(F.col("stop") - capacity, F.lit(0))
    length = F.col("stop") - start
    byte_offset, byte_length = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start, length)
    )
    return terminated_df.select("*", F.posexplode(stops).alias("piece", "stop")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Sequence ids and
    offsets start at 0 and leave no gaps. Pieces of equal length are assigned slots in order of
    ``doc_id`` and ``piece``. Duplicate rows and rows with a null id are packed like any other.
    Empty input produces an empty result.
    """
    row_struct = F.struct("*").alias("content")
    stored_df = store(pieces.drop("sequence_id", "offset").select("length", row_struct))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stored_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    runs = _slot_runs(plan_sequences(histogram, capacity))
    run_starts = list(accumulate((run.pop("slots") for run in runs), initial=0))
    boundaries = constant_array(run_starts, "long")
    ranked_df = with_row_index(
        stored_df, ["length", "content.doc_id", "content.piece"], "slot"
    )
    ranked_df = ranked_df.withColumn(
        "run", count_below(boundaries, F.col("slot") + 1, len(run_starts)) - 1
    )
    run = constant_array(runs, "struct<sequence long, offset long, pieces long>")[
        F.col("run")
    ]
    index_in_run = F.col("slot") - boundaries[F.col("run")]
    return ranked_df.select(
        "content.*",
        (run["sequence"] + F.call_function("div", index_in_run, run["pieces"])).alias(
            "sequence_id"
        ),
        (run["offset"] + index_in_run % run["pieces"] * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, with its pieces' ``doc_ids`` and ``offsets`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    sequences = packed_df.groupBy("sequence_id").agg(parts)
    return sequences.select("sequence_id", ids.alias("ids"), *columns)


def _slot_runs(plan: dict[Pattern, int]) -> list[dict[str, int]]:
    """Return one run of slots for each pattern and piece length, sorted by length."""
    runs, sequence_id = [], 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, num_pieces in pattern:
            runs.append(
                (length, sequence_id, offset, num_pieces, num_pieces * num_sequences)
            )
            offset += length * num_pieces
        sequence_id += num_sequences
    return [
        dict(zip(("sequence", "offset", "pieces", "slots"), run[1:]))
        for run in sorted(runs)
    ]
