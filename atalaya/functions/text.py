"""String matching, parsing and normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"[+-]?[0-9]+"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``data_type``, or null if malformed or out of range."""
    return F.when(
        is_full_match(text, INTEGER_PATTERN), as_column(text).try_cast(data_type)
    )


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Return whether the text contains ``substring`` (case-insensitive, accent-sensitive)."""
    return F.upper(text).contains(substring.upper())


def fold_name(name: ColumnOrName) -> Column:
    """Trim, uppercase and strip accents from a name: ``' Niñez'`` becomes ``NINEZ``."""
    unaccented = F.translate(F.upper(F.trim(name)), *_build_accent_translation())
    return F.regexp_replace(unaccented, r"\p{M}", "")


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments mapping accented characters to their NFD base character."""
    base_by_char = {}
    for char in map(chr, range(0x80, 0xD800)):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.category(mark).startswith("M") for mark in marks):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
