"""Column expressions used across the jobs."""

from wakeline.functions.geo import box_contains, boxes_of_set, within_boxes
from wakeline.functions.labels import STATUS_LABELS, status_label
from wakeline.functions.sentinels import SENTINELS, null_sentinels, sentinel_to_null
from wakeline.functions.timekeys import (
    day_key, hour_start, lag_ms, month_key, plus_one_calendar_year, to_ts,
)

__all__ = [
    "SENTINELS", "STATUS_LABELS", "box_contains", "boxes_of_set", "day_key", "hour_start",
    "lag_ms", "month_key", "null_sentinels", "plus_one_calendar_year", "sentinel_to_null",
    "status_label", "to_ts", "within_boxes",
]
