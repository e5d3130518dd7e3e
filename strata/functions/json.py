"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is one JSON object; NULL for anything else.

    Text after the object makes it unusable. The parser stops at the end of the first
    value, so the text is read as the only element of an array, where a rest shows.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return F.when(F.regexp_like(text, F.lit(r"^\s*\{")) & (F.size(found) == 1), F.get(found, 0))


def is_string_field(text: Column, name: str) -> Column:
    """Whether a JSON object's field is a string, not a number, boolean, array or object.

    Number tokens that strict JSON lacks (NaN, Infinity) may stand in other fields.
    """
    strict = F.regexp_replace(text, r":\s*[+-]?(?:NaN|INF|Infinity)\b", ":null")
    value = F.try_variant_get(F.try_parse_json(strict), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
