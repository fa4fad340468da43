"""Phonetic name matching based on Soundex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, soundex, substring, trim, when

from onefold.functions.logic import count_true

_POSITIONS = range(1, 5)


def sound_code(name: Column) -> Column:
    """Return the American Soundex code of the whole name, or null unless it starts with an ASCII letter."""
    return when(name.rlike(r"\A *+[A-Za-z]"), soundex(trim(name)))


def phonetic_similarity(left: Column, right: Column) -> Column:
    """Count the matching positions (0 to 4) of two Soundex codes; return 0 if either is null."""
    return count_true(
        substring(left, pos, 1) == substring(right, pos, 1) for pos in _POSITIONS
    )


def phonetic_blocking_keys(code: Column) -> list[Column]:
    """Build blocking keys by masking each position of the Soundex code in turn.

    Two codes share a key if and only if they match in at least three positions, which turns
    fuzzy phonetic matching into an equality that can be grouped on.
    """
    return [overlay(code, lit("?"), pos, 1) for pos in _POSITIONS]
