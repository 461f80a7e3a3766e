"""Calendar expressions. Weekdays number Monday = 0 .. Sunday = 6 throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday0(date: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6 (Spark's ``weekday``, not ``dayofweek``)."""
    return F.weekday(_col(date)).cast("int")


def day_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(date), "EEEE")


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def future_steps(horizon: int) -> Column:
    """An array ``1..horizon`` to explode into forecast steps."""
    return F.sequence(F.lit(1), F.lit(horizon))
