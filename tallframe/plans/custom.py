"""Example queries showing how to run user-defined Python functions and external commands."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallframe.functions.scalars import is_finite
from tallframe.operators import custom
from tallframe.operators.external import pipe_lines
from tallframe.operators.partitions import spread
from tallframe.plans.inputs import finite_vector_sql
from tallframe.sources.tables import read_table

# State for Welford's algorithm: (count, mean, sum of squared deviations from the mean).
_VarianceState = tuple[int, float, float]


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "dense_rows").select("row_id", "features"), "row_id"
    )


def _is_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _logistic_score(
    weights: Sequence[float], features: list[float] | None
) -> float | None:
    if (
        features is None
        or len(features) != len(weights)
        or not all(map(_is_number, features))
    ):
        return None
    margin = sum(weight * value for weight, value in zip(weights, features))
    return math.exp(min(margin, 0.0)) / (1.0 + math.exp(-abs(margin)))


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with a Python logistic function that uses fixed weights."""
    score_fn = partial(
        _logistic_score, [(position - 8) / 100 for position in range(16)]
    )
    vectors = _vectors(spark, data_dir)
    return custom.map_rows(vectors, score_fn, ["features"], "score", "double").select(
        "row_id", "score"
    )


CUSTOM_ROW_FUNCTION_SQL = f"""
SELECT row_id,
       CASE WHEN {finite_vector_sql("features", 16)}
            THEN 1 / (1 + exp(-list_sum(list_transform(features, lambda x, i: x * (i - 9) / 100))))
       END AS score
FROM dense_rows
"""


def _iter_nonzero_entries(row: Row) -> Iterator[tuple]:
    row_id, features = row
    for position, value in enumerate(features or ()):
        if _is_number(value) and value != 0:
            yield row_id, position, value


def custom_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each vector into its finite non-zero elements using a Python generator."""
    vectors = _vectors(spark, data_dir)
    return custom.flat_map_rows(
        vectors, _iter_nonzero_entries, "row_id long, pos int, element double"
    )


CUSTOM_TABLE_FUNCTION_SQL = """
SELECT * FROM (
    SELECT row_id, (generate_subscripts(features, 1) - 1)::INTEGER AS pos,
           unnest(features) AS element
    FROM dense_rows
) WHERE isfinite(element) AND element <> 0
"""


def _update_variance_state(state: _VarianceState, value: float) -> _VarianceState:
    count, mean, sum_sq_dev = state
    new_mean = mean + (value - mean) / (count + 1)
    return count + 1, new_mean, sum_sq_dev + (value - mean) * (value - new_mean)


def _merge_variance_states(
    first: _VarianceState, second: _VarianceState
) -> _VarianceState:
    count = first[0] + second[0]
    delta = second[1] - first[1]
    correction = delta * delta * first[0] * second[0] / count
    return (
        count,
        first[1] + delta * second[0] / count,
        first[2] + second[2] + correction,
    )


def _finalize_variance_state(state: _VarianceState) -> tuple:
    count, mean, sum_sq_dev = state
    return count, mean, sum_sq_dev / (count - 1) if count > 1 else None


def custom_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count, mean and sample variance with a Python accumulator."""
    variance_accumulator = custom.Accumulator(
        create=lambda value: (1, value, 0.0),
        add=_update_variance_state,
        merge=_merge_variance_states,
        finish=_finalize_variance_state,
        schema="n_ratings long, rating_mean double, rating_variance double",
    )
    ratings = read_table(spark, data_dir, "ratings")
    valid_ratings = ratings.filter(F.isnotnull("item_id") & is_finite("rating"))
    return custom.accumulate(valid_ratings, "rating", variance_accumulator, ["item_id"])


CUSTOM_ACCUMULATOR_SQL = """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS rating_mean,
       var_samp(rating) AS rating_variance
FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating) GROUP BY item_id
"""


def _compare_with_previous(lines: Iterator[Row]) -> Iterator[tuple]:
    for previous, current in itertools.pairwise(lines):
        yield current.line_id, current.file_name, previous.line_id, current.line == previous.line


def custom_sequence_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive duplicate lines within each file using a stateful Python function."""
    return custom.map_sequences(
        read_table(spark, data_dir, "regression_lines"),
        _compare_with_previous,
        "line_id long, file_name string, previous_id long, same_text boolean",
        order=["line_id"],
        group=["file_name"],
        lookback=1,
    )


CUSTOM_SEQUENCE_FUNCTION_SQL = """
SELECT line_id, file_name, lag(line_id) OVER in_file AS previous_id,
       line IS NOT DISTINCT FROM lag(line) OVER in_file AS same_text
FROM regression_lines
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
QUALIFY previous_id IS NOT NULL
"""


def external_command_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe the basket lines through ``tr`` to convert ASCII letters to uppercase."""
    lines = read_table(spark, data_dir, "basket_lines").filter(F.isnotnull("line"))
    input_line = F.concat_ws("\t", "line_id", F.regexp_replace("line", "[\r\n]", ""))
    output_lines = pipe_lines(
        spread(lines, "line_id"), input_line, ["tr", "a-z", "A-Z"], {"LC_ALL": "C"}
    )
    fields = F.split("line", "\t", 2)
    return output_lines.select(
        fields[0].cast("long").alias("line_id"), fields[1].alias("printed")
    )


EXTERNAL_COMMAND_LINES_SQL = """
SELECT line_id,
       translate(line, 'abcdefghijklmnopqrstuvwxyz' || chr(13) || chr(10),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS printed
FROM basket_lines WHERE line IS NOT NULL
"""
