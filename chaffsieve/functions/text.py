"""Column expressions that clean message bodies before segmentation.

Both cleaners are chains of built-in string functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sticker and image placeholders that chat clients put into message bodies, deleted in
# this order (a deletion can create a later match, so the order matters).
PLACEHOLDERS = ("[表情]", "表情", "[图片]", "图片")

# White space deleted before segmentation, one pass each, in this order.
DELETED_WHITESPACE = (" ", "\n", "\t", "\r")


def _replace_all(col: Column, search: str, replacement: str = "") -> Column:
    """Replace every non-overlapping occurrence, left to right (literal, not a regex)."""
    return F.replace(col, F.lit(search), F.lit(replacement))


def clean_delete(col: Column) -> Column:
    """Delete white space and placeholders, one literal pass each, in a fixed order.

    This is the segmenter's input: spaces are removed entirely, so words written with
    spaces between them are glued together.
    """
    out = col
    for token in DELETED_WHITESPACE + PLACEHOLDERS:
        out = _replace_all(out, token)
    return out


def clean_collapse(col: Column) -> Column:
    """Clean without gluing words: white space runs become one space, placeholders go.

    Runs of space, LF, TAB and CR become a single space, placeholders are deleted in
    order, then runs of spaces become one again and the ends are trimmed.
    """
    out = F.regexp_replace(col, r"[ \n\t\r]+", " ")
    for token in PLACEHOLDERS:
        out = _replace_all(out, token)
    out = F.regexp_replace(out, r" {2,}", " ")
    return F.trim(out, F.lit(" "))
