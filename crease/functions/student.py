"""Quantiles of Student's t distribution as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Halvings of the interval that holds the quantile; more would not change a double.
_HALVINGS = 54
#: From so many degrees of freedom on, an expansion around the normal quantile is as exact.
_MANY = 1000


def _share_within(angle: Column, df: Column) -> Column:
    """Probability that ``|T|`` stays below ``sqrt(df) * tan(angle)``, a finite sum for whole ``df``."""
    odd = df % 2
    terms = F.sequence(F.lit(0), F.greatest(F.lit(0), ((df - 2 - odd) / 2).cast("int")))
    first = F.when(odd == 1, F.cos(angle)).otherwise(1.0)

    def add(seen: Column, j: Column) -> Column:
        grown = seen["term"] * (2 * j - 1 + odd) / (2 * j + odd) * F.pow(F.cos(angle), 2)
        term = F.when(j == 0, first).otherwise(grown)
        return F.struct(term.alias("term"), (seen["total"] + term).alias("total"))

    start = F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.sin(angle) * F.aggregate(terms, start, add, lambda seen: seen["total"])
    return F.when(df == 1, 2 / math.pi * angle).when(odd == 1, 2 / math.pi * (angle + total)).otherwise(total)


def student_t(df: Column, normal: float = 1.959963984540054, level: float = 0.95) -> Column:
    """How many standard errors around a mean hold ``level`` of Student's t distribution.

    ``df`` is the whole number of degrees of freedom; the result is null below 1.
    ``normal`` is the same figure for the normal distribution, its limit for many degrees.
    """
    df = df.cast("int")

    def halve(seen: Column, _: Column) -> Column:
        middle = (seen["low"] + seen["high"]) / 2
        below = _share_within(middle, df) < level
        return F.struct(
            F.when(below, middle).otherwise(seen["low"]).alias("low"), F.when(below, seen["high"]).otherwise(middle).alias("high")
        )

    start = F.struct(F.lit(0.0).alias("low"), F.lit(math.pi / 2).alias("high"))
    angle = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), start, halve, lambda seen: seen["low"])
    z = normal
    expansion = z + (z**3 + z) / 4 / df + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / df**2 + (
        3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z
    ) / 384 / df**3
    return F.when(df >= _MANY, expansion).when(df >= 1, F.sqrt(df) * F.tan(angle))
