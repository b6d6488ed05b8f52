"""Bootstrap standard errors for least-squares weights, computed in a single scan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.errors import NotEnoughData
from tallframe.linalg.arrays import as_matrix, keyed_uniform
from tallframe.linalg.moments import validate_square_matrix_width
from tallframe.operators.partitions import Batches, fold_partitions
from tallframe.operators.sampling import sampling_thresholds
from tallframe.sources.local import create_local_dataframe

WEIGHT_SCHEMA = (
    "resample int, feature_index int, n_drawn long, n_distinct long, "
    "weight double, std_error double"
)

# Per resample: total and distinct row counts, and the QR R factor of its features and labels.
_State = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bootstrap:
    """Deterministic resampling by key that draws each point ``fraction`` times on average.

    Resamples are never materialized: a point drawn *n* times is weighted by sqrt(n) in the QR
    decomposition.
    """

    resamples: int = 100
    fraction: float = 1.0
    replacement: bool = True
    seed: int = 0

    def least_squares(
        self, points: DataFrame, width: int, key_col: str = "line_id"
    ) -> DataFrame:
        """Regress ``label`` on ``features`` in each resample.

        Returns the minimum-norm weights as a DataFrame with ``WEIGHT_SCHEMA``.
        """
        validate_square_matrix_width(width)
        df = points.select(key_col, F.array_append("features", F.col("label")))
        n_values = self.resamples * (width + 1) ** 2
        state = fold_partitions(
            df, lambda data: self._factors(data, width + 1), _merged, n_values
        )
        if state is None:
            raise NotEnoughData("there are no points to fit")
        sizes, factors = state
        weights = np.array(
            [np.linalg.lstsq(r[:, :-1], r[:, -1], 1e-12)[0] for r in factors]
        )
        std_errors = weights.std(axis=0, ddof=1)
        weight_rows = [
            (resample + 1, feature + 1, *sizes[resample], weight, std_errors[feature])
            for (resample, feature), weight in np.ndenumerate(weights)
        ]
        return create_local_dataframe(points.sparkSession, weight_rows, WEIGHT_SCHEMA)

    def _factors(self, batches: Batches, n_cols: int) -> Iterator[_State]:
        thresholds = np.array(sampling_thresholds(self.fraction, self.replacement))
        for batch in filter(len, batches):
            keys, rows = batch[0].to_numpy(), as_matrix(batch[1], n_cols)
            draws = (
                keyed_uniform(keys, self.seed, resample)
                for resample in range(self.resamples)
            )
            counts = [thresholds.searchsorted(draw, "right") for draw in draws]
            factors = [
                np.linalg.qr(rows * np.sqrt(n)[:, None], mode="r") for n in counts
            ]
            yield np.array([(n.sum(), np.count_nonzero(n)) for n in counts]), np.array(
                factors
            )


def _merged(first: _State, second: _State) -> _State:
    return first[0] + second[0], np.linalg.qr(
        np.hstack([first[1], second[1]]), mode="r"
    )
