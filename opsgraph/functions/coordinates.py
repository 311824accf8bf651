"""Coordinate helpers: a coordinate is missing when it is NULL or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(coord: Column | str) -> Column:
    coord = F.col(coord) if isinstance(coord, str) else coord
    return coord.isNull() | F.isnan(coord)


def filled(coord: Column | str, value: float = 0.0) -> Column:
    """The coordinate as a double, with NULL and NaN replaced by `value`."""
    coord = F.col(coord) if isinstance(coord, str) else coord
    as_double = coord.try_cast("double")
    return F.when(is_missing(as_double), F.lit(value)).otherwise(as_double)
