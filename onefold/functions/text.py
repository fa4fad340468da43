"""Normalization of free text, person names and status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
    upper,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# Spanish name particles, which stay lowercase unless they start the name.
NAME_PARTICLES = ("de", "del", "la", "las", "los", "y")
ACTIVE, INACTIVE = "ACTIVO", "INACTIVO"
# Raw values that mark a customer or product as inactive; any other value is treated as active.
INACTIVE_VALUES = ("INACTIVO", "I", "0", "FALSE", "NO")
# Valid invoice statuses, and the fallback for unrecognized values.
INVOICE_STATUSES = ("PAGADA", "PENDIENTE", "ANULADA", "EMITIDA", "VENCIDA")
DEFAULT_INVOICE_STATUS = "EMITIDA"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return regexp_extract(text, rf"(?s)\A{WHITE_SPACE}*+(.*[^{WHITE_SPACE}])", 1)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def tidy(text: Column) -> Column:
    """Apply ``normalize_whitespace`` and convert empty strings to null."""
    return null_if_empty(normalize_whitespace(text))


def remove_chars(text: Column, characters: str) -> Column:
    return translate(text, characters, "")


def person_name(text: Column) -> Column:
    """Normalize whitespace and title-case a name: ``' MARIA  DE LOS RIOS'`` becomes ``'Maria de los Rios'``."""
    # initcap only treats a space as a word boundary, so a preceding tab keeps a particle lowercase.
    particle_pattern = rf" (?=(?:{'|'.join(NAME_PARTICLES)})(?: |\z))"
    escaped = regexp_replace(lower(normalize_whitespace(text)), particle_pattern, "\t")
    return null_if_empty(replace(initcap(escaped), lit("\t"), lit(" ")))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the raw first and last names with a space; the result is never null."""
    return concat(coalesce(first_name, lit("")), lit(" "), coalesce(last_name, lit("")))


def fold_accents(text: Column) -> Column:
    """Lowercase the text and remove Spanish diacritics for accent-insensitive comparison."""
    return translate(lower(text), "áéíóúüñ", "aeiouun")


def activity_status(text: Column) -> Column:
    return when(upper(strip(text)).isin(*INACTIVE_VALUES), INACTIVE).otherwise(ACTIVE)


def invoice_status(text: Column) -> Column:
    valid_status = regexp_substr(
        upper(strip(text)), lit(rf"\A(?:{'|'.join(INVOICE_STATUSES)})\z")
    )
    return coalesce(valid_status, lit(DEFAULT_INVOICE_STATUS))
