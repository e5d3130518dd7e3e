"""Repair of date strings whose day/month order is known per table.

Case exports write dates day first (``5/4/2020`` is 5 April 2020, two-digit
years mean 20yy); test exports write them month first with four-digit years.
The order is declared by the caller and never guessed from the values. A
string of any other shape, or naming no real calendar day, becomes NULL.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shapes accepted by each rule; \z anchors at the very end so that a trailing
# newline does not pass.
_DAY_FIRST_LONG = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DAY_FIRST_SHORT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """``d/M/yyyy`` or ``d/M/yy`` (20yy) text to a date; anything else NULL."""
    s = _col(c)
    return (
        F.when(s.rlike(_DAY_FIRST_LONG), F.try_to_date(s, "d/M/yyyy"))
        .when(s.rlike(_DAY_FIRST_SHORT), F.try_to_date(s, "d/M/yy"))
    )


def parse_month_first(c: Column | str) -> Column:
    """``M/d/yyyy`` text to a date; anything else NULL."""
    s = _col(c)
    return F.when(s.rlike(_MONTH_FIRST), F.try_to_date(s, "M/d/yyyy"))


def parse_dates_by_shape(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Parse with the first rule whose regular expression matches the whole
    string; ``rules`` are ``(shape, pattern)`` pairs. No match, or no real
    calendar day, gives NULL."""
    s = _col(c)
    out = None
    for shape, pattern in rules:
        branch = F.try_to_date(s, pattern)
        out = F.when(s.rlike(shape), branch) if out is None else out.when(s.rlike(shape), branch)
    return out if out is not None else F.lit(None).cast("date")


def reformat_dates(c: Column | str, parse=parse_day_first, pattern: str = "yyyy/MM/dd") -> Column:
    """Parse with a rule and print with a pattern; invalid input stays NULL."""
    return F.date_format(parse(c), pattern)


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Bodies of the session SQL functions; they state the same rules as above.
DAY_FIRST_SQL_BODY = (
    f"CASE WHEN s RLIKE {_sql_literal(_DAY_FIRST_LONG)} THEN try_to_date(s, 'd/M/yyyy') "
    f"WHEN s RLIKE {_sql_literal(_DAY_FIRST_SHORT)} THEN try_to_date(s, 'd/M/yy') END"
)
MONTH_FIRST_SQL_BODY = (
    f"CASE WHEN s RLIKE {_sql_literal(_MONTH_FIRST)} THEN try_to_date(s, 'M/d/yyyy') END"
)


def register_sql_functions(
    spark: SparkSession,
    day_first: str = "parse_day_first",
    month_first: str = "parse_month_first",
) -> tuple[str, str]:
    """Register both rules as temporary SQL functions of the session.

    They are SQL-bodied functions, so statements that call them keep whole-stage
    code generation; no Python runs per row.
    """
    for name, body in ((day_first, DAY_FIRST_SQL_BODY), (month_first, MONTH_FIRST_SQL_BODY)):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS DATE RETURN {body}"
        )
    return day_first, month_first


def with_case_dates(cases: DataFrame, name: str = "case_date") -> DataFrame:
    """Cases with their day-first date repaired into ``name``."""
    return cases.withColumn(name, parse_day_first("dates"))


def with_test_dates(tests: DataFrame, name: str = "test_date") -> DataFrame:
    """Tests with their month-first date repaired into ``name``."""
    return tests.withColumn(name, parse_month_first("dates"))
