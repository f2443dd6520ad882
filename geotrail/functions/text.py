"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_mode(col="transportation_mode") -> Column:
    """Transport modes compare without case; white space and accents count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)
