"""Column-level helpers shared by the jobs."""

from hourloom.functions.numeric import exact_avg, half_up_mean, null_safe_differs
from hourloom.functions.timefns import floor_hour, utc_date

__all__ = ["exact_avg", "half_up_mean", "null_safe_differs", "floor_hour", "utc_date"]
