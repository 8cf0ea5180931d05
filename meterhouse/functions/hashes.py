"""Row hashes and surrogate keys. Persisted tables depend on this exact serialization."""

from collections.abc import Iterable

# Placeholder for null values in a surrogate key; existing keys were generated with this string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _concat_values(values: Iterable[str], separator: str, null_placeholder: str) -> str:
    parts = ", ".join(
        f"coalesce(CAST({value} AS string), '{null_placeholder}')" for value in values
    )
    return f"concat_ws('{separator}', {parts})"


def row_hash(values: Iterable[str]) -> str:
    """Return the hex MD5 of the concatenated non-null values; (1, 23) and (12, 3) collide."""
    return f"md5({_concat_values(values, '', '')})"


def surrogate_key(values: Iterable[str]) -> str:
    """Return the hex MD5 of the values joined by hyphens."""
    return f"md5({_concat_values(values, '-', NULL_KEY_PART)})"


def fingerprint(values: Iterable[str]) -> str:
    """Return a fast 64-bit hash; unlike plain `xxhash64`, (null, 1) and (1, null) differ."""
    parts = ", ".join(f"{value}, isnull({value})" for value in values)
    return f"xxhash64({parts})"
