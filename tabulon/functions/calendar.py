"""Calendar attributes with Monday = 0 weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(c) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)


def epoch_day(seconds) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def written_seconds(c, date_alone: bool = True) -> Column:
    """Seconds from 1970 to the time written as yyyy-MM-dd HH:mm:ss, by the clock that wrote it; null for any other text.

    With ``date_alone``, yyyy-MM-dd means midnight. No time zone plays a part.
    """
    c = F.col(c) if isinstance(c, str) else c
    part = [F.substring(c, at, 2).try_cast("int") for at in (12, 15, 18)]
    seconds = F.coalesce(part[0] * 3600 + part[1] * 60 + part[2], F.lit(0))
    time = " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    shape = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({time}){'?' if date_alone else ''}\z"
    day = F.unix_date(F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).cast("long")
    return F.when(c.rlike(shape), day * 86400 + seconds)
