"""Calendar fields and encodings of a timestamp column, all native expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday0(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def season(ts) -> Column:
    """1 for Dec-Feb, 2 Mar-May, 3 Jun-Aug, 4 Sep-Nov."""
    return (F.floor((F.month(_col(ts)) % 12) / 3) + 1).cast("int")


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (weekday0(ts) >= 5).cast("int")


def cyclical(value, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = _col(value).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: str = "ts") -> list[Column]:
    """year, month, hour, weekday, day_name, month_name, season, is_weekend."""
    t = F.col(ts)
    return [
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
        F.hour(t).cast("int").alias("hour"),
        weekday0(t).alias("weekday"),
        F.date_format(t, "EEEE").alias("day_name"),
        F.date_format(t, "MMMM").alias("month_name"),
        season(t).alias("season"),
        is_weekend(t).alias("is_weekend"),
    ]


def one_hot(c, domain, prefix: str) -> list[Column]:
    """One 0/1 column per declared category, so absent categories still get a column."""
    return [(_col(c) == F.lit(v)).cast("int").alias(f"{prefix}{v}") for v in domain]
