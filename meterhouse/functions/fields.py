"""Split, validate and cast the fields of raw CSV lines.

Spark's CSV reader repairs stray quotes, skips blank-looking lines and accepts many number formats.
A loader that must report exactly why a line is invalid needs the stricter rules defined here.
"""

from collections.abc import Iterable, Mapping

from meterhouse.functions.text import literal, matches

# Patterns for valid values. Possessive quantifiers keep matching linear on very long lines.
INTEGER_PATTERN = r"-?+\d{1,9}+"
INTEGER_WITH_POINT_PATTERN = rf"{INTEGER_PATTERN}(?:\.0)?+"
NUMBER_PATTERN = r"-?+(?:\d{1,9}+(?:\.\d\d?+)?+|\.\d\d?+)"
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
TIMESTAMP_PATTERN = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "decimal(38,9)": NUMBER_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}

_UNQUOTED_PATTERN = r'[^",]*+'
_QUOTED_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"({_QUOTED_PATTERN})"|({_UNQUOTED_PATTERN}))'


def split_fields(line: str) -> str:
    """Split a CSV line into field values; return an empty array if its quoting is malformed."""
    has_valid_quoting = matches(line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    newline_delimited = rf"regexp_replace(concat(',', {line}), {literal(',' + _FIELD_PATTERN)}, '\n$1$2')"
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {has_valid_quoting} THEN split(replace(substring({newline_delimited}, 2), '""', '"'), '\n')
        ELSE CAST(array() AS array<string>)
    END"""


def is_valid(value: str, pattern: str) -> str:
    """Check whether a value is null, is empty or matches the pattern."""
    return f"coalesce({matches(value, f'{pattern}|')}, true)"


def is_valid_unquoted_line(line: str, patterns: Iterable[str | None]) -> str:
    """Check whether a line has no quotes and one valid field per pattern; None allows any text."""
    return matches(
        line,
        ",".join(
            f"(?:{pattern})?+" if pattern else _UNQUOTED_PATTERN for pattern in patterns
        ),
    )


def first_invalid(values: str, patterns: Mapping[str, str | None]) -> str:
    """Return the name of the first column whose entry in the array `values` is invalid, or null.

    A single regex matches all leading valid values; their count is the index of that column.
    """
    groups = (f"(?:(?:{pattern or r'[^\n]*+'})?+\n" for pattern in patterns.values())
    prefix_pattern = r"\A" + "".join(groups) + ")?+" * len(patterns)
    valid_prefix = rf"regexp_extract(concat(array_join({values}, '\n', ''), '\n'), {literal(prefix_pattern)}, 0)"
    return rf"get(array({', '.join(map(literal, patterns))}), regexp_count({valid_prefix}, '\n'))"


def cast_field(value: str, data_type: str) -> str:
    """Cast a validated value to its column's type; an empty string becomes null."""
    if data_type == "bigint":
        value = f"substring_index({value}, '.', 1)"
    return f"try_cast(nullif({value}, '') AS {data_type})"
