"""Pearson's chi-square test of observed counts against an expected distribution."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallframe.storage import materialize


def chi_square_upper_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square survival function, ``P(X >= statistic)``.

    For integer degrees of freedom this is a finite sum (Abramowitz and Stegun, 26.4.4 and 26.4.5).
    """
    if statistic <= 0 or degrees_of_freedom == 0:
        return 1.0
    half_stat = statistic / 2
    tail_prob = math.erfc(math.sqrt(half_stat)) if degrees_of_freedom % 2 else 0.0
    for power in itertools.count(degrees_of_freedom / 2 - 1, -1):
        if power < 0:
            break
        term = math.exp(
            power * math.log(half_stat) - half_stat - math.lgamma(power + 1)
        )
        tail_prob += term
        if power < half_stat and term <= tail_prob * 1e-18:
            break
    return min(tail_prob, 1.0)


def chi_square_test(categories: DataFrame) -> DataFrame:
    """Run a goodness-of-fit test on ``observed`` counts and ``expected`` weights.

    The input has one row per category. ``expected`` is rescaled to the observed total, and
    ``statistic``, ``degrees_of_freedom`` and ``p_value`` are added to every row. If any expected
    count is zero, the test is undefined and the statistic and p-value are null. This is not a test
    of independence.
    """
    categories = materialize(categories)
    n_categories, total_observed, total_weight = categories.agg(
        F.count("*"), F.sum("observed"), F.sum("expected")
    ).first()
    scale = F.lit(total_observed / total_weight if total_weight else None).cast(
        "double"
    )
    scaled = categories.withColumn("expected", F.col("expected") * scale)

    term = F.try_divide((F.col("observed") - F.col("expected")) ** 2, "expected")
    statistic = scaled.agg(F.when(F.count(term) == n_categories, F.sum(term))).first()[
        0
    ]
    p_value = (
        None
        if statistic is None
        else chi_square_upper_tail(statistic, n_categories - 1)
    )
    return scaled.withColumns(
        {
            "statistic": F.lit(statistic).cast("double"),
            "degrees_of_freedom": F.lit(n_categories - 1),
            "p_value": F.lit(p_value).cast("double"),
        }
    )
