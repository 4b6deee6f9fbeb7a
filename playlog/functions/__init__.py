"""Column expressions shared by the operators."""

from playlog.functions.images import IMAGE_SIZES, best_image_url
from playlog.functions.time import (
    Period,
    day_label,
    day_range,
    local_hour_of_utc_hour,
    local_wall_time,
    period,
    relative_age,
    ts_literal,
    utc_range,
    week_label,
    year_range,
)
from playlog.functions.zones import checked_zone, is_valid_zone, zone_or_default

__all__ = [
    "IMAGE_SIZES",
    "Period",
    "best_image_url",
    "checked_zone",
    "day_label",
    "day_range",
    "is_valid_zone",
    "local_hour_of_utc_hour",
    "local_wall_time",
    "period",
    "relative_age",
    "ts_literal",
    "utc_range",
    "week_label",
    "year_range",
    "zone_or_default",
]
