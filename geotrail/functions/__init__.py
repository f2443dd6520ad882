"""Column expressions shared by the jobs; all are built-in Spark functions."""

from geotrail.functions.geo import grid_cell, haversine_km, in_box, EARTH_RADIUS_KM
from geotrail.functions.timecols import (
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    month_start,
    parse_wall_clock,
    seconds_between,
    whole_hours,
    whole_minutes,
    year_of,
)
from geotrail.functions.text import lower_mode

__all__ = [
    "EARTH_RADIUS_KM",
    "epoch_seconds",
    "from_epoch_seconds",
    "grid_cell",
    "haversine_km",
    "hour_start",
    "in_box",
    "lower_mode",
    "month_start",
    "parse_wall_clock",
    "seconds_between",
    "whole_hours",
    "whole_minutes",
    "year_of",
]
