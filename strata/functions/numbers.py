"""Unit conversions and display formatting of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_measures(c: Column | str, digits: int = 2) -> Column:
    """Display text such as ``1,234.50``: the exact value rounded half-even,
    digits grouped in threes; NULL stays NULL."""
    return F.format_number(_col(c), digits)


def kelvin_to_celsius(c: Column | str, digits: int = 2) -> Column:
    """Kelvin to degrees Celsius rounded half-even to ``digits`` places."""
    return F.bround(_col(c) - F.lit(273.15), digits)


def epoch_to_local(seconds: Column | str, offset: Column | str | None = None) -> Column:
    """Epoch seconds plus an offset in seconds as a zone-less local time.

    Computed as calendar arithmetic on a zone-less epoch, so the result does not
    depend on the session time zone.
    """
    total = _col(seconds) if offset is None else _col(seconds) + _col(offset)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", total, epoch)
