"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from strata.functions.calendar import calendar_parts, truncate_to_date
from strata.functions.dates import (
    parse_dates_by_shape,
    parse_day_first,
    parse_month_first,
    reformat_dates,
    register_sql_functions,
)
from strata.functions.labels import PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, decode_labels
from strata.functions.numbers import epoch_to_local, format_measures, kelvin_to_celsius

__all__ = [
    "PAYMENT_TYPE_LABELS",
    "RATE_CODE_LABELS",
    "calendar_parts",
    "decode_labels",
    "epoch_to_local",
    "format_measures",
    "kelvin_to_celsius",
    "parse_dates_by_shape",
    "parse_day_first",
    "parse_month_first",
    "reformat_dates",
    "register_sql_functions",
    "truncate_to_date",
]
