"""Stream partitions through a tuple generator, for work dominated by file I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallframe.llm.texts import PORTION_BYTES, limit_batch_bytes
from tallframe.operators.partitions import Batches
from tallframe.sources.local import as_schema, tuples_to_record_batch

_ROW_BYTES = 256


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, transferring them in size-bounded Arrow batches."""
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def map_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, nbytes = [], 0
        for result in func(rows):
            buffer.append(result)
            nbytes += _ROW_BYTES + sum(
                len(value) for value in result if isinstance(value, bytes)
            )
            if nbytes >= PORTION_BYTES:
                yield tuples_to_record_batch(buffer, arrow_schema)
                buffer, nbytes = [], 0
        yield tuples_to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
