"""Code-to-label lookups for trip records, as literal maps inside the plan."""

from __future__ import annotations

from itertools import chain
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate code labels of the taxi trip files, codes 1 to 6.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Payment type labels of the taxi trip files, codes 1 to 6.
PAYMENT_TYPE_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def decode_labels(c: Column | str, labels: Mapping[int, str], default: str = "") -> Column:
    """Label of a code; unknown codes and NULL give ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))
