"""Chat templating and loss masking for training data, using only native Spark expressions.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>``. Every control token starts with ``<|``, so
roles and texts are escaped by inserting a backslash after each ``<`` that precedes ``|`` or a
backslash. This prevents turn injection and lets ``parse_turns`` recover all turns exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns
from tieout.llm.expressions import (
    let_bind,
    empty_array,
    coalesce_empty,
    make_struct,
    prefix_sums,
    extract_substrings,
)
from tieout.scaling.groups import SkewAwareGroups

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# A newline terminates the role header, so newlines within a role are encoded as a control token.
_ROLE_LINE_BREAK = "<|line|>"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, text, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` of each text from ``trained_roles``, as zero-based
    code point offsets that exclude control tokens. Each conversation yields one row with
    ``segment`` 0 unless it exceeds ``segment_turns`` turns, in which case it is split into
    well-formed segments so that no single task or row has to hold all of it.

    Null roles and texts are treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    turns_df = turns.select(
        "conv_id",
        "turn",
        *alias_columns(role=coalesce_empty("role"), text=coalesce_empty("text")),
    )
    order_by = [F.col("turn").asc_nulls_last(), "role", "text"]
    numbered_df = SkewAwareGroups.measure(turns_df, ["conv_id"]).with_row_number(
        turns_df, order_by, "position"
    )
    segment = F.floor((F.col("position") - 1) / segment_turns).alias("segment")
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    parts = F.col("parts")
    return (
        numbered_df.groupBy("conv_id", segment)
        .agg(
            _format_parts(_merge_adjacent_turns(sorted_turns), trained_roles).alias(
                "parts"
            )
        )
        .select(
            "conv_id",
            "segment",
            *alias_columns(
                text=F.array_join(parts["text"], ""),
                loss_spans=_compute_loss_spans(parts),
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into ``(role, text)`` turns, splitting any that were merged."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(header, F.lit(_ROLE_LINE_BREAK), F.lit("\n")))
        body_length = F.length(message) - F.length(header) - 1 - len(END)
        texts = F.split(
            F.substr(message, F.length(header) + 2, body_length), re.escape(SEPARATOR)
        )
        return let_bind(
            role,
            lambda bound_role: F.transform(
                texts, lambda text: make_struct(role=bound_role, text=unescape(text))
            ),
        )

    messages = F.array_remove(F.split(formatted, re.escape(START)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(extract_substrings(formatted, loss_spans), unescape)


def escape(text: Column) -> Column:
    """Escape the text so that it contains no control tokens."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into ``(role, texts)`` messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_index = F.size(messages) - 1
        last_message = F.get(messages, last_index)
        merged_message = make_struct(
            role=last_message["role"],
            texts=F.array_append(last_message["texts"], turn["text"]),
        )
        new_message = make_struct(role=turn["role"], texts=F.array(turn["text"]))
        return F.when(
            last_message["role"] == turn["role"],
            F.concat(F.slice(messages, 1, last_index), F.array(merged_message)),
        ).otherwise(F.concat(messages, F.array(new_message)))

    return F.aggregate(
        turns, empty_array("struct<role:string,texts:array<string>>"), append_turn
    )


def _format_parts(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Render messages as a flat array of ``(text, trained)`` parts."""

    def make_control_part(text: Column) -> Column:
        return make_struct(text=text, trained=F.lit(False))

    def format_message(message: Column) -> Column:
        role, texts = message["role"], message["texts"]

        def format_turn(text: Column, index: Column) -> Column:
            delimiter = F.when(index < F.size(texts) - 1, SEPARATOR).otherwise(END)
            content_part = make_struct(
                text=escape(text), trained=role.isin(*trained_roles)
            )
            return F.array(content_part, make_control_part(delimiter))

        header = F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_LINE_BREAK))
        header_part = make_control_part(F.concat(F.lit(START), header, F.lit("\n")))
        return F.concat(
            F.array(header_part), F.flatten(F.transform(texts, format_turn))
        )

    return F.flatten(F.transform(messages, format_message))


def _compute_loss_spans(parts: Column) -> Column:
    def make_span(part: Column, end: Column) -> Column:
        return F.when(
            part["trained"], make_struct(start=end - F.length(part["text"]), end=end)
        )

    end_offsets = prefix_sums(F.transform(parts, lambda part: F.length(part["text"])))
    return F.array_compact(F.zip_with(parts, end_offsets, make_span))
