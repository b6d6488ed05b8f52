"""Model persistence: ``model.json`` metadata, plus Parquet for parameters that grow with the data."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tallframe.sources.reports import read_json, write_json

_METADATA_FILE = "model.json"
_FORMAT_VERSION = 1


def read_model_class_name(spark: SparkSession, path: str) -> str:
    """Return the class name of the model saved at ``path``."""
    return read_json(spark, f"{path}/{_METADATA_FILE}")["kind"]


class Model(ABC):
    """A fitted model that can be saved to and loaded from a self-contained directory."""

    @abstractmethod
    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the model's predictions to ``rows``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last to mark the save complete."""
        self._save_tables(path)
        header = {"kind": type(self).__name__, "format": _FORMAT_VERSION}
        write_json(spark, f"{path}/{_METADATA_FILE}", header | self._describe())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from ``path``, validating its class and format version."""
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        class_name = metadata.pop("kind")
        version = metadata.pop("format")
        if class_name != cls.__name__:
            raise ValueError(f"{path} holds a {class_name}, not a {cls.__name__}")
        if version != _FORMAT_VERSION:
            raise ValueError(f"{path} is in format {version}, not {_FORMAT_VERSION}")
        return cls._restore(spark, path, metadata)

    def save_and_reload(self, spark: SparkSession, path: str) -> Self:
        """Save the model, verify the round trip and return the reloaded copy."""
        self.save(spark, path)
        loaded = self.load(spark, path)
        # Compare serialized JSON so that NaN values are treated as equal.
        metadata_matches = json.dumps(self._describe()) == json.dumps(
            loaded._describe()
        )
        if not (metadata_matches and self._same_tables(loaded)):
            raise OSError(f"the model read from {path} differs from the one written")
        return loaded

    def _describe(self) -> dict[str, Any]:
        """Return the parameters whose size is fixed by the configuration, as JSON values."""
        return {}

    def _save_tables(self, path: str) -> None:
        """Write the parameters that are not stored in the metadata."""

    def _same_tables(self, other: Self) -> bool:
        return True

    @classmethod
    @abstractmethod
    def _restore(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Rebuild the model from its metadata and tables."""
