"""Exact decimal arithmetic and number formatting."""

_PLAIN_FORMAT = "0." + "#" * 340


def to_decimal(amount: str) -> str:
    """Convert an amount to decimal(18,6), so that sums are exact and 7.55 stays 7.55.

    An interval's microsecond precision matches the decimal's scale of six. Casting through one is
    several times faster than a direct cast, which formats each double as a string and parses it.
    """
    return f"CAST({amount} * INTERVAL 1 SECOND AS decimal(18,6))"


def to_cents(amount: str) -> str:
    return f"CAST(rint({amount} * 1e2) AS bigint)"


def mean_to_cent(total: str, count: str) -> str:
    """Round `total / count` to the cent, half away from zero, with no intermediate rounding."""
    rounded_cents = f"(abs({total}) * 200 + {count}) DIV nullif(2 * {count}, 0)"
    return f"CAST(if({total} < 0, -0.01, 0.01) * ({rounded_cents}) AS decimal(18,2))"


def format_plain_number(number: str) -> str:
    """Format a double as its shortest decimal without scientific notation: 7, 0.5, 10000000.25.

    The first two branches are fast paths for values that a cast formats correctly.
    """
    return f"""CASE
        WHEN {number} = rint({number}) AND abs({number}) < 1e15
            THEN CAST(CAST({number} AS bigint) AS string)
        WHEN abs({number}) >= 1e-3 AND abs({number}) < 1e7 THEN CAST({number} AS string)
        ELSE format_number({number}, '{_PLAIN_FORMAT}')
    END"""
