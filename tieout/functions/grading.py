"""Expressions that map conditions to labels, and labels to sort ranks and highlight colours."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RGB highlight colour for each keyword in flagged report values, in order of precedence.
HIGHLIGHT_COLOURS = {
    "CRITICAL": "FF0000",
    "MISSING PRICE": "FF6600",
    "HIGH": "FF9900",
    "MEDIUM": "FFFF00",
    "BREAK": "FF9900",
    "MATERIAL": "FF6600",
    "UNFAVORABLE": "FFE0E0",
}


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions count as false."""
    first, *rest = cases
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def label_rank(label: Column, order: Sequence[str]) -> Column:
    """Return the index of a label in ``order``, for use as a sort key."""
    return first_match((label == value, rank) for rank, value in enumerate(order))


def highlight(value: Column) -> Column:
    """Return the colour of the first keyword the value contains (case-insensitive), or null."""
    upper_text = F.upper(value.cast("string"))
    return first_match(
        (upper_text.contains(keyword), colour)
        for keyword, colour in HIGHLIGHT_COLOURS.items()
    )
