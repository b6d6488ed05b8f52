"""Errors that callers are expected to handle."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOG = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


class NotEnoughData(ValueError):
    """The input has too few usable rows to define the requested model or statistic."""


class Diverged(ArithmeticError):
    """A fit's weights grew beyond the range of numbers."""


class MalformedInput(ValueError):
    """A line does not follow its format and the load was asked to be strict."""


def empty_on_insufficient_data(schema: str) -> Callable[[Job], Job]:
    """Make a job log a warning and return no rows of ``schema`` when it has too little input."""

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NotEnoughData as reason:
                _LOG.warning("%s has no result: %s", job.__name__, reason)
                return spark.createDataFrame([], schema)

        return guarded

    return decorate
