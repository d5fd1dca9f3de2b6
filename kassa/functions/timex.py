"""Calendar helpers on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clock_hour(ts) -> Column:
    """Start of the clock hour, kept zone-less."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def _completed(a: Column, b: Column) -> Column:
    """Whole years from a to b for a <= b; a 29 February start completes on 1 March."""
    before_anniversary = (F.month(b) < F.month(a)) | ((F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a)))
    return F.year(b) - F.year(a) - F.when(before_anniversary, 1).otherwise(0)


def completed_years(start, as_of) -> Column:
    """Completed years from ``start`` to ``as_of``, truncated toward zero."""
    s, e = _c(start), _c(as_of)
    return F.when(s <= e, _completed(s, e)).otherwise(-_completed(e, s)).cast("int")


def event_time(ts) -> Column:
    """The UTC instant whose wall time is the zone-less ``ts``.

    Watermarks and event-time windows need an instant; building it in UTC
    explicitly keeps hour windows aligned with the zone-less clock hours
    whatever the session time zone is.
    """
    c = _c(ts)
    secs = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs,
                                F.lit("UTC"))
