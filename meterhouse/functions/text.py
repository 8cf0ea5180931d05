"""SQL quoting, regex matching, tokenization and code-to-label mapping."""

from collections.abc import Mapping

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def literal(value: str | int | None) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def identifier(name: str) -> str:
    """Quote a column or table name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def has_word(text: str) -> str:
    return f"({text} RLIKE {literal(WORD_CHARACTER)})"


def words(text: str) -> str:
    """Tokenize text into lowercase words (maximal sequences of letters and digits).

    Tokens are extracted first, because lowercasing can add combining marks that would split them.
    """
    tokens = f"regexp_extract_all({text}, {literal(WORD_CHARACTER + '+')}, 0)"
    return f"transform({tokens}, run -> lower(run))"


def decode(
    code: str, labels: Mapping[int | str, str], default: str | None = None
) -> str:
    """Map a code to its label, falling back to `default` for null and unmapped codes."""
    fallback = f"CAST({literal(default)} AS string)"
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {fallback} END" if labels else fallback
