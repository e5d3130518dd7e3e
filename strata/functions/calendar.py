"""Calendar parts of wall-clock times."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each time column with its calendar date (no zone shift)."""
    return df.withColumns({c: F.to_date(F.col(c)) for c in cols})


def calendar_parts(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_hour``, ``_day``, ``_month``, ``_year`` and ``_weekday``
    (1 = Sunday ... 7 = Saturday); a NULL time gives NULL parts."""
    c = F.col(col)
    return df.withColumns({
        f"{prefix}_hour": F.hour(c),
        f"{prefix}_day": F.dayofmonth(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_year": F.year(c),
        f"{prefix}_weekday": F.dayofweek(c),
    })
