"""Word tokenization for free-text descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words (runs of letters), or ``[""]`` if there are none."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "
    )
    return F.array_distinct(F.split(F.trim(normalized), " "))
