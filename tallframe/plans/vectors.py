"""Element-wise queries on the vector columns of ``dense_rows``; each is a scan and a projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.functions import vectors
from tallframe.plans.inputs import finite_vector_sql
from tallframe.sources.tables import read_table


def _select_derived_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return read_table(spark, data_dir, "dense_rows").select("row_id", *aliased_cols)


def vector_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first and last elements, plus inner, reversed and tail slices."""
    return _select_derived_columns(
        spark,
        data_dir,
        first_element=vectors.element("features", 0),
        last_element=vectors.element("features", -1),
        inner_slice=vectors.slice_between("features", 1, 4),
        reversed_slice=vectors.slice_between("features", 5, 0, step=-1),
        tail_slice=vectors.slice_between("features", 1, -1),
    )


VECTOR_SLICE_SQL = """
SELECT row_id, features[1] AS first_element, features[-1] AS last_element,
       if(len(features) >= 5, features[2:5], NULL) AS inner_slice,
       if(len(features) >= 6, list_reverse(features[1:6]), NULL) AS reversed_slice,
       if(len(features) >= 1, features[2:], NULL) AS tail_slice
FROM dense_rows
"""


def vector_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace indices 1 to 4 of each vector with a scalar and, separately, with another vector."""
    return _select_derived_columns(
        spark,
        data_dir,
        with_scalar=vectors.replace_slice("features", 1, 4, 5.0),
        with_vector=vectors.replace_slice("features", 1, 4, [1.0, 2.0, 3.0, 4.0]),
    )


VECTOR_REPLACE_SQL = """
SELECT row_id,
       if(len(features) >= 5, features[:1] || [5, 5, 5, 5] || features[6:], NULL) AS with_scalar,
       if(len(features) >= 5, features[:1] || [1, 2, 3, 4] || features[6:], NULL) AS with_vector
FROM dense_rows
"""


def vector_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the two vectors in each row."""
    combined = F.concat("features", "paired")
    return _select_derived_columns(
        spark, data_dir, combined=combined, n_elements=F.array_size(combined)
    )


VECTOR_CONCAT_SQL = """
SELECT row_id, if(features IS NULL OR paired IS NULL, NULL, features || paired) AS combined,
       (len(features) + len(paired))::INTEGER AS n_elements
FROM dense_rows
"""


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of the two vectors in each row."""
    return _select_derived_columns(
        spark, data_dir, dot=vectors.dot("features", "paired")
    )


VECTOR_DOT_SQL = f"""
SELECT row_id,
       CASE WHEN len(features) = len(paired)
             AND {finite_vector_sql("features")} AND {finite_vector_sql("paired")}
            THEN coalesce(list_sum(list_transform(features, lambda x, i: x * paired[i])), 0)
       END AS dot
FROM dense_rows
"""


def vector_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply AND, OR and NOT to each row's masks and check if any or all features are non-zero."""
    return _select_derived_columns(
        spark,
        data_dir,
        mask_and=vectors.mask_and("mask_a", "mask_b"),
        mask_or=vectors.mask_or("mask_a", "mask_b"),
        mask_not=vectors.mask_not("mask_a"),
        any_nonzero=vectors.any_nonzero("features"),
        all_nonzero=vectors.all_nonzero("features"),
    )


VECTOR_LOGIC_SQL = """
SELECT row_id,
       if(len(mask_a) = len(mask_b), list_transform(mask_a, lambda a, i: a AND mask_b[i]), NULL)
           AS mask_and,
       if(len(mask_a) = len(mask_b), list_transform(mask_a, lambda a, i: a OR mask_b[i]), NULL)
           AS mask_or,
       list_transform(mask_a, lambda a: NOT a) AS mask_not,
       len(list_filter(features, lambda x: x <> 0)) > 0 AS any_nonzero,
       len(list_filter(features, lambda x: x = 0)) = 0 AS all_nonzero
FROM dense_rows
"""


def vector_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each element's rounded value, ceiling, floor, sign and absolute value."""
    return _select_derived_columns(
        spark,
        data_dir,
        rounded=vectors.rounded("features"),
        ceilings=vectors.ceilings("features"),
        floors=vectors.floors("features"),
        signs=vectors.signs("features"),
        magnitudes=vectors.absolute_values("features"),
    )


VECTOR_ROUNDING_SQL = """
SELECT row_id,
       list_transform(v, lambda x: floor(x) + (x - floor(x) >= 0.5)::INTEGER) AS rounded,
       list_transform(v, lambda x: ceil(x) + 0.0) AS ceilings,
       list_transform(v, lambda x: floor(x) + 0.0) AS floors,
       list_transform(v, lambda x: sign(x)::DOUBLE) AS signs,
       list_transform(v, lambda x: abs(x)) AS magnitudes
FROM (SELECT row_id, list_transform(features, lambda x: if(isfinite(x), x, NULL)) AS v
      FROM dense_rows)
"""
