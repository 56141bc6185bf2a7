"""Date parsing of the distributors' text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a Spark datetime pattern; an unparsable value gives NULL.

    Callers tell a missing date (NULL text) from a malformed one (text present, result NULL)
    so malformed rows can be quarantined rather than silently dated NULL.
    """
    return F.try_to_date(text, pattern)
