"""Zoneless timestamp literals.

``lit(datetime)`` goes through the session time zone; writing the value as
text and casting it to ``TIMESTAMP_NTZ`` keeps its wall-clock value whatever
the session or machine time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly the given wall-clock value."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
