"""Coverage period lengths in whole months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.config import DAYS_PER_MONTH, DateWindow


def period_days(start: Column, end: Column, clip: DateWindow | None = None) -> Column:
    """Days from start to end, optionally after clipping both ends to a window.

    ``least`` and ``greatest`` skip nulls, so nulls are guarded explicitly: a period with a
    missing date has a null length.
    """
    s, e = start, end
    if clip is not None:
        s = F.greatest(start, F.lit(clip.start))
        e = F.least(end, F.lit(clip.end))
    return F.when(start.isNotNull() & end.isNotNull(), F.datediff(e, s))


def period_months(start: Column, end: Column, clip: DateWindow | None = None) -> Column:
    """round(max(days, 0) / 30.4375), rounding half to even; 0 for a period with a null date."""
    days = period_days(start, end, clip)
    months = F.bround(F.greatest(days, F.lit(0)) / F.lit(DAYS_PER_MONTH), 0).cast("long")
    return F.coalesce(months, F.lit(0).cast("long"))
