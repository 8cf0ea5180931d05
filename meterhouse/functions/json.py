"""Strictly typed accessors for JSON stored as variants.

A variant distinguishes cases that a struct schema conflates: a missing key (SQL null), a JSON null,
and a value of an unexpected type. The `as_*` functions return null on a JSON type mismatch,
so the string "9.99" is not coerced to a number.
"""

from meterhouse.functions.numbers import format_plain_number
from meterhouse.functions.text import literal


def get_field(value: str, key: str) -> str:
    """Return the value of a top-level key; SQL null for a missing key or a non-object."""
    if key.isascii() and key.isidentifier():
        return f"try_variant_get({value}, '$.{key}')"
    return f"try_element_at(try_cast({value} AS map<string, variant>), {literal(key)})"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; return null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def _variant_type(value: str) -> str:
    return f"substring_index(schema_of_variant({value}), '(', 1)"


def as_string(value: str) -> str:
    return f"if({_variant_type(value)} = 'STRING', CAST({value} AS string), NULL)"


def as_integer(value: str) -> str:
    return f"if({_variant_type(value)} = 'BIGINT', try_cast({value} AS bigint), NULL)"


def as_number(value: str, data_type: str = "double") -> str:
    is_number = f"{_variant_type(value)} IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} AS {data_type}), NULL)"


def as_text(value: str) -> str:
    """Return a string unchanged, or format a number as its shortest plain decimal."""
    return f"""CASE
        WHEN {_variant_type(value)} IN ('STRING', 'BIGINT', 'DECIMAL') THEN CAST({value} AS string)
        WHEN {_variant_type(value)} = 'DOUBLE' THEN {format_plain_number(f"try_cast({value} AS double)")}
    END"""


def first_or_self(value: str) -> str:
    """Return the first element of a non-empty array, otherwise the value itself."""
    return f"coalesce(try_variant_get({value}, '$[0]'), {value})"
