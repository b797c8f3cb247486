"""Column expression helpers for strings and arrays that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import alias_columns

_BLOCK_CHARS = 1024


def coalesce_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.struct(*alias_columns(**fields))


def empty_array(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return F.array().cast(f"array<{element_type}>")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, doubling the offset on each pass. Appending to an accumulator
    array instead would copy it for every element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + or_zero(F.get(sums, i - offset)))

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let_bind(numbers.cast("array<int>"), scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each zero-based, end-exclusive ``(start, end)`` code point span.

    Spark locates an offset by scanning from the start of the string, so the text is first split
    into blocks that allow random access.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            (span[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substr(
            block_text, span["start"] % _BLOCK_CHARS + 1, span["end"] - span["start"]
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let_bind(
        blocks,
        lambda bound_blocks: F.transform(
            spans, lambda span: extract_span(bound_blocks, span)
        ),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
