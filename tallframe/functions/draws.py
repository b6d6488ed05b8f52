"""Random draws that are a function of a seed and a row's key.

``rand`` depends on where a row lies, so its draws change with the partitioning and when a lost
task is recomputed. These do not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallframe.functions.scalars import ColumnOrName, as_column


def random_bits(seed: int, *keys: ColumnOrName) -> Column:
    """64 random bits per combination of keys."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """A uniform draw from [0, 1) per combination of keys."""
    return F.shiftrightunsigned(random_bits(seed, *keys), 11) / float(2**53)


def normal(seed: int, *keys: ColumnOrName) -> Column:
    """A standard normal draw per combination of keys, by the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, *keys, F.lit("radius"))))
    return radius * F.cos(math.tau * uniform(seed, *keys, F.lit("angle")))


def portable_uniform(seed: int, key: ColumnOrName) -> Column:
    """A uniform draw that any tool can repeat: the first 32 bits of MD5 of ``<seed>:<key>``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
