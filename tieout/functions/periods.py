"""Parsing and sorting of month labels such as ``Jan-25``."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_LABEL_PATTERN = rf"\A(?:{'|'.join(MONTH_NAMES)})-\d\d\z"


class MonthOrder(StrEnum):
    """Sort order for month labels.

    ``CALENDAR`` sorts chronologically and excludes invalid labels. ``LABEL`` sorts all labels
    lexicographically (April first), to tie out against reports that use that order.
    """

    CALENDAR = "calendar"
    LABEL = "label"


def month_start(label: Column) -> Column:
    """Parse a strict ``Jan-25`` label to the first day of its month (2000-2099); null if invalid."""
    month = F.find_in_set(label.substr(1, 3), F.lit(",".join(MONTH_NAMES)))
    year = label.substr(5, 2).try_cast("int") + 2000
    return F.when(label.rlike(_MONTH_LABEL_PATTERN), F.make_date(year, month, F.lit(1)))


def month_sort_key(label: Column, order: MonthOrder) -> Column:
    """Return the sort key for month labels in the given order."""
    return month_start(label) if MonthOrder(order) is MonthOrder.CALENDAR else label
