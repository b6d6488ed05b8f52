"""Text input tables in the data directory, with their formats and equivalent DuckDB parsing SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallframe.sources import formats
from tallframe.sources.lines import read_lines
from tallframe.sources.tables import table_path
from tallframe.storage import new_storage_path

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_TRIM_LINE_SQL = "trim(line, ' ' || chr(9) || chr(13) || chr(10))"
_TRIM_TRAILING_COMMAS_SQL = f"rtrim({_TRIM_LINE_SQL}, ',')"


def finite_vector_sql(vector: str, width: int | None = None) -> str:
    """Build a SQL predicate requiring all elements to be finite and, if given, length ``width``."""
    all_finite = f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"
    return all_finite if width is None else f"len({vector}) = {width} AND {all_finite}"


@dataclass(frozen=True)
class LineTable:
    """A table of text lines and the format used to parse them.

    The SQL attributes mirror the format: ``text_sql`` normalizes ``line`` into ``text``, which
    must match ``pattern``; ``fields_sql`` extracts the fields, which must satisfy ``valid_sql``.
    """

    name: str
    line_format: formats.LineFormat
    pattern: str
    fields_sql: dict[str, str]
    valid_sql: str
    text_sql: str = _TRIM_LINE_SQL
    blank_sql: str = "text = ''"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return table_path(data_dir, self.name)

    def job_paths(self, spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
        """Return the input path, a new output path and a new model path for a job."""
        return (
            self.path(data_dir),
            new_storage_path(spark, "output"),
            new_storage_path(spark, "model"),
        )

    def usable(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``line_id`` and the parsed columns for each valid line."""
        return self.line_format.usable(read_lines(spark, self.path(data_dir)))

    @property
    def parsed_sql(self) -> str:
        """SQL query returning ``line_id``, ``status`` and the parsed columns for every line."""
        fields = ", ".join(f"{sql} AS {name}" for name, sql in self.fields_sql.items())
        output_columns = ", ".join(
            f"if(status = 'ok', {name}, NULL) AS {name}" for name in self.fields_sql
        )
        return f"""
        SELECT line_id, status, {output_columns}
        FROM (
            SELECT *, CASE WHEN text IS NULL OR {self.blank_sql} THEN 'blank'
                           WHEN regexp_full_match(text, '{self.pattern}') AND {self.valid_sql}
                           THEN 'ok' ELSE 'malformed' END AS status
            FROM (SELECT *, {fields}
                  FROM (SELECT line_id, {self.text_sql} AS text FROM {self.name}))
        )"""

    @property
    def usable_sql(self) -> str:
        """SQL subquery equivalent to :meth:`usable`."""
        return (
            f"(SELECT * EXCLUDE (status) FROM ({self.parsed_sql}) WHERE status = 'ok')"
        )


def _field_sql(position: int, data_type: str = "DOUBLE") -> str:
    return f"TRY_CAST(split_part(text, ',', {position}) AS {data_type})"


def _make_vector_table(name: str, line_format: formats.DenseVectors) -> LineTable:
    delimiter = line_format.delimiter
    pattern = f"{_DECIMAL_PATTERN}({delimiter}{_DECIMAL_PATTERN})*"
    features_sql = "text"
    fields = {}
    valid_sql = finite_vector_sql("features", line_format.width)
    if line_format.non_negative:
        valid_sql += " AND list_min(features) >= 0"
    if isinstance(line_format, formats.LabeledPoints):
        pattern = f"{_DECIMAL_PATTERN},{pattern}"
        features_sql = "split_part(text, ',', 2)"
        fields["label"] = _field_sql(1)
        valid_sql += " AND isfinite(label)"
    fields["features"] = (
        f"TRY_CAST(string_split({features_sql}, '{delimiter}') AS DOUBLE[])"
    )
    return LineTable(name, line_format, pattern, fields, valid_sql)


def _make_sparse_table(line_format: formats.SparsePoints) -> LineTable:
    raw_indices_sql = "TRY_CAST(regexp_extract_all(text, ' ([^ :]+):', 1) AS INTEGER[])"
    valid_label_sql = (
        "isfinite(label)"
        if line_format.labels is None
        else f"label IN {line_format.labels}"
    )
    return LineTable(
        "sparse_lines",
        line_format,
        f"{_DECIMAL_PATTERN}( +{_INTEGER_PATTERN}:{_DECIMAL_PATTERN})*",
        {
            "label": "TRY_CAST(split_part(text, ' ', 1) AS DOUBLE)",
            "indices": f"list_transform({raw_indices_sql}, lambda i: if(i > 0, i - 1, NULL))",
            "entries": "TRY_CAST(regexp_extract_all(text, ':([^ ]+)', 1) AS DOUBLE[])",
        },
        f"""{valid_label_sql} AND {finite_vector_sql("entries")}
            AND indices IS NOT DISTINCT FROM list_sort(list_distinct(indices))""",
        blank_sql="text = '' OR starts_with(text, '#')",
    )


VECTORS = _make_vector_table("vector_lines", formats.DenseVectors(8))
CORPUS = _make_vector_table(
    "corpus_lines", formats.DenseVectors(200, " ", non_negative=True)
)
REGRESSION = _make_vector_table("regression_lines", formats.LabeledPoints(8))
CLASSES = _make_vector_table(
    "class_lines", formats.LabeledPoints(24, non_negative=True)
)
SPARSE = _make_sparse_table(formats.SparsePoints())
SPARSE_BINARY = _make_sparse_table(formats.SparsePoints(labels=(0, 1)))
RESPONSES = LineTable(
    "isotonic_lines",
    formats.WeightedPoints(),
    f"{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}",
    {"label": _field_sql(1), "feature": _field_sql(2), "weight": "1.0::DOUBLE"},
    "isfinite(label) AND isfinite(feature)",
    _TRIM_TRAILING_COMMAS_SQL,
)
RATINGS = LineTable(
    "rating_lines",
    formats.Ratings(),
    f"{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_DECIMAL_PATTERN}",
    {
        "user_id": _field_sql(1, "BIGINT"),
        "item_id": _field_sql(2, "BIGINT"),
        "rating": _field_sql(3),
    },
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)",
    _TRIM_TRAILING_COMMAS_SQL,
)
BASKETS = LineTable(
    "basket_lines",
    formats.Baskets(),
    "(?s).+",
    {
        "n_tokens": "len(regexp_extract_all(text, '[^ ]+'))::INTEGER",
        "basket": "list_sort(list_distinct(regexp_extract_all(text, '[^ ]+')))",
    },
    "true",
)
