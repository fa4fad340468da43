"""Strict JSON parsing without loss of numeric precision.

``from_json`` alone is too lenient for incoming batch files. It ignores trailing content after the
first value, converts numbers through a double when reading them into a string column, and cannot
distinguish the string ``"[1]"`` from the array ``[1]``. Every scalar is therefore first rewritten as
a "marked" string: a marker prefix followed by the original literal. Columns are then parsed as
strings and cast individually, so an invalid value does not affect any other field.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)

from onefold.model import TEXT

_MARKER = "="
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_BETWEEN_SCALARS = rf'(?:[\s{{}}\[\],:]++|null|"{_STRING_BODY}"(?=\s*+:))*+'
_NEXT_SCALAR = rf'\G({_BETWEEN_SCALARS})(?:"({_STRING_BODY})"|({_NUMBER}|true|false))(?=\s*+[,\]}}])'

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _string_struct_schema(keys: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{key}: string" for key in keys) + ">"


def parse_document(payload: Column, keys: Iterable[str]) -> Column:
    """Parse the payload into a struct of marked strings; return null unless it is exactly one JSON object.

    Trailing content goes undetected only if it starts with ``]`` when wrapped in an array, or with
    ``,`` or ``}`` when wrapped in an object. Parsing with both wrappers therefore rules it out.
    """
    marked = regexp_replace(payload, _NEXT_SCALAR, f'$1"{_MARKER}$2$3"')
    object_wrapped = concat(lit('{"document":'), marked, lit("}"))
    array_wrapped = concat(lit("["), payload, lit("]"))
    parsed = from_json(
        object_wrapped,
        f"document {_string_struct_schema(keys)}, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    valid = get(F.filter(array(parsed), lambda result: result.corrupt.isNull()), 0)
    return when(json_array_length(array_wrapped) == 1, valid.document)


def parse_array(json_text: Column) -> Column:
    """Parse a JSON array into its marked elements; return null if the input is not an array."""
    return from_json(json_text, "array<string>")


def parse_object(json_text: Column, keys: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of marked values; all fields are null if the input is not an object."""
    return from_json(
        when(json_text.startswith("{"), json_text), _string_struct_schema(keys)
    )


def cast_marked_value(value: Column, data_type: str) -> Column:
    """Cast a marked value to string, integer or decimal (rounding half away from zero); return null if invalid."""
    raw_value = substr(value, lit(len(_MARKER) + 1))
    if data_type == TEXT:
        return when(value.startswith(_MARKER), raw_value)
    pattern = _DECIMAL if data_type.startswith("decimal") else _INTEGER
    return when(value.rlike(rf"\A{_MARKER}{pattern}\z"), raw_value.try_cast(data_type))


def record_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
