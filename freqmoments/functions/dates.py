"""Dates written as text in raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_date(text: Column) -> Column:
    """The day of a text that is exactly MM/DD/YYYY or YYYY-MM-DD and names a real day of the years 1 to 9999, else null."""
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))
