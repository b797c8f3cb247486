"""Vectorized normalization of text to lowercase words. Runs on executors."""

import sys
import unicodedata

import numpy as np

SPACE = ord(" ")

# Scripts beyond this code point have no case and no combining marks that are part of words.
_CASED_PLANES_END = 0x20000


def build_case_folding_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table mapping word characters to lowercase and others to space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_word_char = (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    table = np.where(is_word_char, code_points, np.uint32(SPACE))
    for code_point in np.flatnonzero(is_word_char & np.char.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    for code_point in np.flatnonzero(~is_word_char[:_CASED_PLANES_END]).tolist():
        if unicodedata.category(chr(code_point)).startswith("M"):
            table[code_point] = code_point
    return table


def fold(text: str, table: np.ndarray) -> np.ndarray:
    """Return the code points of the case-folded words, separated and padded by single spaces."""
    normalized = unicodedata.normalize("NFC", f" {text} ")
    code_points = table.take(np.frombuffer(normalized.encode("utf-32-le"), "<u4"))
    is_word_char = code_points != SPACE
    return code_points.compress(
        np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
    )
