"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of
paragraph digests. Each digest is inserted into one cell in each of three rows, and a cell stores
only a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels
any number of shared paragraphs. The difference is decoded by peeling: a pure cell (one that holds
a single digest) yields that digest, and removing it from its other cells exposes more pure cells.
If peeling stalls, the table was too small for the difference and a larger one is tried.

All operations are row-level column expressions, so there is no shuffle, and duplicate rows, extra
columns and empty tables need no special handling. Tables are sparse: zero cells are not stored.

A paragraph is a non-blank line with surrounding whitespace trimmed. A text is treated as a set of
paragraphs, ignoring order and duplicates. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.expressions import let_bind, empty_array, coalesce_empty, make_struct

# Cells per row. Three rows of 16 recover about 30 differing paragraphs.
DEFAULT_WIDTH = 16

_TABLE_ROWS = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**29
_PEELING_PASSES = 24
_CELL_SCHEMA = "struct<cell:int,count:int,digest:bigint,checksum:bigint>"
_RECOVERY_SCHEMA = (
    "struct<complete:boolean,width:int,removed:array<bigint>,added:array<bigint>>"
)


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.transform(
        F.split(coalesce_empty(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return a text's serialized IBLT, with at most ``3 * width`` cells for any text length."""
    return _serialize_table(_table(paragraph_digests(text), F.lit(width)), width)


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name."""
    return docs.withColumn("fingerprint", fingerprint(text_col, width))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Recover the ``removed`` and ``added`` paragraph digests from two stored fingerprints.

    If the struct's ``complete`` field is false, the difference is too large to decode at this
    ``width``; use ``compare_versions`` on the original texts instead. The result is null if
    either fingerprint is null or their widths differ.
    """
    old_width, new_width = (
        F.substring_index(col, ";", 1).cast("int") for col in (old, new)
    )
    return F.when(
        old_width == new_width,
        _peel(
            _subtract_tables(_deserialize_table(old), _deserialize_table(new)),
            old_width,
        ),
    )


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Fingerprint two texts and recover their full diff, retrying with larger tables if needed.

    Returns a struct of ``old_fingerprint`` and ``new_fingerprint``, the sorted digests of the
    ``removed`` and ``added`` paragraphs, the ``width`` at which peeling succeeded, and
    ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """
    widths = [
        width * _WIDTH_GROWTH_FACTOR**step
        for step in range(16)
        if width * _WIDTH_GROWTH_FACTOR**step <= _MAX_WIDTH
    ]

    def compare(digests: Column) -> Column:
        def try_width(state: Column, candidate_width: Column) -> Column:
            def decode_diff(tables: Column) -> Column:
                serialized = F.transform(
                    tables, lambda table: _serialize_table(table, width)
                )
                return make_struct(
                    fingerprints=F.coalesce(state["fingerprints"], serialized),
                    recovery=_peel(
                        _subtract_tables(tables[0], tables[1]), candidate_width
                    ),
                )

            next_state = let_bind(
                F.transform(digests, lambda x: _table(x, candidate_width)), decode_diff
            )
            return F.when(state["recovery"]["complete"], state).otherwise(next_state)

        def build_result(state: Column) -> Column:
            removed = state["recovery"]["removed"]
            added = state["recovery"]["added"]
            n_old = F.size(digests[0])
            similarity = F.try_divide(n_old - F.size(removed), n_old + F.size(added))
            return make_struct(
                old_fingerprint=state["fingerprints"][0],
                new_fingerprint=state["fingerprints"][1],
                removed=removed,
                added=added,
                width=state["recovery"]["width"],
                likeness=F.coalesce(similarity, F.lit(1.0)),
            )

        initial_state = F.lit(None).cast(
            f"struct<fingerprints:array<string>,recovery:{_RECOVERY_SCHEMA}>"
        )
        return F.aggregate(F.lit(widths), initial_state, try_width, build_result)

    return let_bind(F.array(paragraph_digests(old), paragraph_digests(new)), compare)


def _make_cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return make_struct(cell=cell_index, count=count, digest=digest, checksum=checksum)


def _digest_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return one entry per IBLT row for inserting a digest with the signed ``count``."""
    indices = [
        row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
        for row in range(_TABLE_ROWS)
    ]
    return F.array(
        *[_make_cell(i.cast("int"), count, digest, F.xxhash64(digest)) for i in indices]
    )


def _aggregate_cells(entries: Column) -> Column:
    """Sum entries per cell into a table sorted by cell index, dropping cells that cancel out."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xors = [acc[field].bitwiseXOR(entry[field]) for field in ("digest", "checksum")]
        return _make_cell(acc["cell"], acc["count"] + entry["count"], *xors)

    def sum_by_cell(sorted_entries: Column) -> Column:
        def get_group_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, i + 1)["cell"]), i + 1
            )

        def sum_group(ends: Column, group_index: Column) -> Column:
            start = F.coalesce(F.get(ends, group_index - 1), F.lit(0))
            remaining = F.slice(
                sorted_entries, start + 2, F.get(ends, group_index) - start - 1
            )
            return F.aggregate(remaining, F.get(sorted_entries, start), merge_entry)

        group_ends = F.array_compact(F.transform(sorted_entries, get_group_end))
        return let_bind(
            group_ends, lambda ends: F.transform(ends, lambda _, i: sum_group(ends, i))
        )

    cells = let_bind(F.sort_array(entries.cast(f"array<{_CELL_SCHEMA}>")), sum_by_cell)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0))


def _table(digests: Column, width: Column) -> Column:
    return _aggregate_cells(
        F.flatten(F.transform(digests, lambda x: _digest_entries(x, F.lit(1), width)))
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    def negate(cell: Column) -> Column:
        return _make_cell(
            cell["cell"], -cell["count"], cell["digest"], cell["checksum"]
        )

    return _aggregate_cells(F.concat(old, F.transform(new, negate)))


def _peel(difference: Column, width: Column) -> Column:
    """Recover digests from the difference of two tables, peeling all pure cells in each pass."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == F.xxhash64(cell["digest"])
        )

    def remove_digests(state: Column, recovered: Column) -> Column:
        inverse_entries = F.transform(
            recovered, lambda x: _digest_entries(x["digest"], -x["count"], width)
        )
        return make_struct(
            table=_aggregate_cells(
                F.concat(state["table"], F.flatten(inverse_entries))
            ),
            freed=F.concat(state["freed"], recovered),
        )

    def deduplicate(sorted_digests: Column) -> Column:
        return F.filter(
            sorted_digests, lambda x, i: ~x.eqNullSafe(F.get(sorted_digests, i - 1))
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_cells = F.filter(state["table"], is_pure)
        signed_digests = F.transform(
            pure_cells,
            lambda cell: make_struct(digest=cell["digest"], count=cell["count"]),
        )
        next_state = let_bind(
            let_bind(F.sort_array(signed_digests), deduplicate),
            lambda x: remove_digests(state, x),
        )
        return F.when(F.exists(state["table"], is_pure), next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            recovered = F.filter(state["freed"], lambda x: x["count"] == sign)
            return F.sort_array(recovered["digest"])

        complete = F.size(state["table"]) == 0
        return make_struct(
            complete=complete,
            width=width,
            removed=get_digests(1),
            added=get_digests(-1),
        )

    initial_state = make_struct(
        table=difference, freed=empty_array("struct<digest:bigint,count:int>")
    )
    state_type = f"struct<table:array<{_CELL_SCHEMA}>,freed:array<struct<digest:bigint,count:int>>>"
    passes = F.sequence(F.lit(1), F.lit(_PEELING_PASSES))
    return F.aggregate(
        passes, initial_state.cast(state_type), peel_once, build_result
    ).cast(_RECOVERY_SCHEMA)


def _serialize_table(table: Column, width: int) -> Column:
    """Serialize a table as ``width;cell,count,digest,checksum;...`` in decimal."""

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(
            ",", cell["cell"], cell["count"], cell["digest"], cell["checksum"]
        )

    return F.concat_ws(";", F.lit(str(width)), F.transform(table, serialize_cell))


def _deserialize_table(serialized: Column) -> Column:
    def parse_cell(cell: Column) -> Column:
        return let_bind(
            F.split(cell, ","), lambda parts: _make_cell(*[parts[i] for i in range(4)])
        )

    cells = F.filter(F.split(serialized, ";"), lambda _, i: i > 0)
    return F.transform(cells, parse_cell).cast(f"array<{_CELL_SCHEMA}>")
