"""Date text normalisation.

Claims dates arrive as text: mostly ``yyyy-MM-dd``, some ``yyyyMMdd``, some null, empty or invalid.
A value is a date only when, after trimming, it has one of the two shapes and forms a real
calendar date; everything else becomes null.  ``try_to_date`` is strict about both the shape
and the calendar, so ``2009-02-30`` and ``20081301`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.config import DateWindow


def parse_date_text(col: str | Column) -> Column:
    """Text to ``DateType``; null for anything that is not an ISO or compact calendar date.

    Nearly all text is a plain date without white space. A cast reads that much faster than a date format
    does, which raises and catches an error for each value of another shape.
    """
    raw = F.col(col) if isinstance(col, str) else col
    dashed = F.concat_ws("-", F.substring(raw, 1, 4), F.substring(raw, 5, 2), F.substring(raw, 7, 2))
    c = F.btrim(raw, F.lit(" \t\r\n\f\x0b"))
    return (F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date"))
            .when(raw.rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))
            .otherwise(F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "yyyyMMdd"))))


def in_window(date_col: str | Column, window: DateWindow | None) -> Column:
    """True when the (parsed) date lies in the inclusive window; always true without a window."""
    if window is None:
        return F.lit(True)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d.between(F.lit(window.start), F.lit(window.end))
