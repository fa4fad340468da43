"""Normalization and validation of document numbers, email addresses and phone numbers.

The two rule sets differ intentionally. Cleaning rules determine what the target stores and which
customers are merged. Screening rules, used by the source report, run on raw values and tolerate
only common punctuation, so that data entry errors stay visible to reviewers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
)

from onefold.functions.text import WHITE_SPACE, null_if_empty, strip, remove_chars

# Minimum number of digits for a phone number to identify a customer.
MIN_FULL_PHONE_DIGITS = 10
DOCUMENT_LENGTH = 10

# Possessive quantifiers prevent backtracking, so both email patterns match in linear time.
_CLEAN_EMAIL_PATTERN = rf"\A[^@{WHITE_SPACE}]++@[^@{WHITE_SPACE}][^@.{WHITE_SPACE}]*+\.[^@{WHITE_SPACE}]++\z"
_BASIC_EMAIL_PATTERN = r"(?s)\A.[^@]*+@.[^.]*+\..++"
_FULL_PHONE_PATTERN = rf"\A[0-9]{{{MIN_FULL_PHONE_DIGITS},}}+\z"


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\P{Nd}+", "")


def digits(text: Column) -> Column:
    """Extract Unicode decimal digits without converting them to ASCII; return null if there are none."""
    return null_if_empty(_extract_digits(text))


def digit_count(text: Column) -> Column:
    return length(_extract_digits(text))


def clean_email(text: Column) -> Column:
    """Lowercase the email address and remove spaces; return null if it is malformed."""
    return regexp_substr(
        replace(lower(strip(text)), lit(" ")), lit(_CLEAN_EMAIL_PATTERN)
    )


def screening_document(text: Column) -> Column:
    return null_if_empty(remove_chars(lower(text), " -."))


def screening_email(text: Column) -> Column:
    return regexp_substr(replace(lower(text), lit(" ")), lit(_BASIC_EMAIL_PATTERN))


def screening_phone(text: Column) -> Column:
    return regexp_substr(remove_chars(text, " -()+."), lit(_FULL_PHONE_PATTERN))


def is_mistyped_email(text: Column) -> Column:
    return text.isNull() | text.contains(" ") | ~text.rlike(_BASIC_EMAIL_PATTERN)


def is_mistyped_phone(text: Column) -> Column:
    return text.isNull() | ~remove_chars(text, " -()+").rlike(_FULL_PHONE_PATTERN)


def is_mistyped_document(text: Column) -> Column:
    return text.isNull() | (length(remove_chars(text, " -")) != DOCUMENT_LENGTH)
