"""Multi-stage aggregations that need more than a single ``groupBy``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, as_column
from tallframe.limits import Limits
from tallframe.operators.ordering import with_row_index
from tallframe.storage import materialize

Aggregate = Callable[[Column], Column]

# Column values per chunk of a grid row; lookups within a chunk take linear time.
_GRID_CHUNK_SIZE = 64


def cogroup(key: str, value: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key in any input, with each input's non-null values as an ascending array.

    Duplicates are shuffled as counts and only expanded in the result, so a hot key costs
    no more than its distinct values. If a key's values may not fit in one row, use
    :func:`group_values_in_pages`.

    Args:
        inputs: DataFrames with ``key`` and ``value`` columns, keyed by output column name.
    """
    tagged = (
        df.select(key, value, F.lit(i).alias("side"))
        for i, df in enumerate(inputs.values())
    )
    value_counts = (
        reduce(DataFrame.unionByName, tagged).groupBy(key, "side", value).count()
    )

    def collect_values(side: int) -> Column:
        run = F.when(
            (F.col("side") == side) & F.isnotnull(value), F.struct(value, "count")
        )
        sorted_runs = F.sort_array(F.collect_list(run))
        return F.flatten(
            F.transform(
                sorted_runs,
                lambda run: F.array_repeat(run[value], run["count"].cast("int")),
            )
        )

    return value_counts.groupBy(key).agg(
        *(collect_values(i).alias(name) for i, name in enumerate(inputs))
    )


def group_values(
    df: DataFrame, key: str, value: str, name: str = "values"
) -> DataFrame:
    """Collect each key's non-null values into an ascending array, keeping duplicates."""
    return cogroup(key, value, {name: df})


def group_values_in_pages(
    df: DataFrame, key: str, value: str, row_id: ColumnOrName, page_size: int
) -> DataFrame:
    """Paginate each key's non-null values, in ascending order, into ``(key, page, values)`` rows.

    No row or task has to hold all of a key's values, regardless of skew. ``row_id`` breaks ties
    between rows with the same key and value, so duplicates can also be split across tasks.
    """
    non_null = df.filter(F.isnotnull(value))
    indexed = with_row_index(non_null, [value, row_id], "_position", group=[key])
    page = F.call_function("div", F.col("_position"), F.lit(page_size)).alias("page")
    return indexed.groupBy(key, page).agg(
        F.sort_array(F.collect_list(value)).alias("values")
    )


def aggregate_in_two_levels(
    df: DataFrame,
    keys: Sequence[str],
    bucket: ColumnOrName,
    within_bucket: Column,
    across_buckets: Mapping[str, Aggregate],
) -> DataFrame:
    """Aggregate by key and bucket, then combine each key's buckets with separate aggregates.

    The bucket is an explicit column, so the result does not depend on the partitioning.
    """
    buckets = df.groupBy(*keys, bucket).agg(within_bucket.alias("_partial"))
    results = (
        combine(F.col("_partial")).alias(name)
        for name, combine in across_buckets.items()
    )
    return buckets.groupBy(*keys).agg(*results)


def first_rows(
    df: DataFrame, order: Sequence[ColumnOrName], count: int, name: str = "pos"
) -> DataFrame:
    """Return the first ``count`` rows in ascending order, numbered from 1.

    Each task keeps only ``count`` rows.
    """
    sort_key = F.struct(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order))
    )
    entry = F.struct(sort_key.alias("key"), F.struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order)
        .limit(count)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_rows.select(F.posexplode("best.row")).select(
        (F.col("pos") + 1).alias(name), "col.*"
    )


def count_grid(
    df: DataFrame, row_key: str, column_key: str, name: str = "count"
) -> DataFrame:
    """Count the rows for every combination of the non-null values of two columns.

    The result is the Cartesian product of the two sets. Column values are packed into small
    chunks, and each row value's counts are expanded against each chunk, so zero-count combinations
    are generated in the final stage and are never shuffled.
    """
    counts = materialize(df.groupBy(row_key, column_key).agg(F.count("*").alias(name)))
    columns = materialize(
        counts.select(column_key).filter(F.isnotnull(column_key)).distinct()
    )
    column_count = columns.count()
    max_chunk_id = column_count // _GRID_CHUNK_SIZE
    chunk_id = F.pmod(F.hash(column_key), F.lit(max_chunk_id + 1)).alias("_piece")

    chunks = columns.groupBy(chunk_id).agg(F.collect_list(column_key).alias("_columns"))
    if Limits.of(df.sparkSession).can_broadcast(column_count):
        chunks = F.broadcast(chunks)

    cells = counts.filter(F.isnotnull(row_key)).select("*", chunk_id)
    if max_chunk_id > 0:
        all_chunk_ids = F.explode(F.sequence(F.lit(0), F.lit(max_chunk_id))).alias(
            "_piece"
        )
        placeholders = cells.select(row_key).distinct().select(row_key, all_chunk_ids)
        cells = cells.unionByName(placeholders, allowMissingColumns=True)
    observed_counts = F.collect_list(
        F.when(F.isnotnull(column_key), F.struct(column_key, name))
    )
    return (
        cells.groupBy(row_key, "_piece")
        .agg(F.map_from_entries(observed_counts).alias("_known"))
        .join(chunks, "_piece")
        .select(row_key, F.explode("_columns").alias(column_key), "_known")
        .withColumn(name, F.coalesce(F.try_element_at("_known", column_key), F.lit(0)))
        .drop("_known")
    )
