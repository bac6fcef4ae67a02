"""Column helpers: plain functions returning ``Column``.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequency vocabulary of silver medications: upper-cased, trimmed free text
# on the left, controlled code on the right. Anything else passes through
# trimmed and lower-cased (so an unmapped value stays visible to the
# accepted-values check).
FREQUENCY_CODES = {
    "ONCE DAILY": "once_daily",
    "DAILY": "once_daily",
    "QD": "once_daily",
    "TWICE DAILY": "twice_daily",
    "BID": "twice_daily",
    "THREE TIMES": "three_times_daily",
    "TID": "three_times_daily",
    "FOUR TIMES": "four_times_daily",
    "QID": "four_times_daily",
    "AS NEEDED": "as_needed",
    "PRN": "as_needed",
}

# Messages of the registration-form national-ID rule, first failing rule wins.
ID_EMPTY = "National ID cannot be empty."
ID_NOT_DIGITS = "National ID must contain digits only."
ID_WRONG_LENGTH = "National ID must be exactly {n} digits (got {got})."

# One or more Unicode decimal digits (Arabic-Indic digits count, letters and
# spaces do not).
# \z, as $ would also match before a final line break.
ALL_DECIMAL_DIGITS = r"^\p{Nd}+\z"
# Null-safe "only white space" test, Unicode-aware.
ONLY_WHITESPACE = r"(?U)^\s*\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to(c: str | Column, default: str) -> Column:
    """Trim ASCII spaces; null or empty after trimming becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(col_(c)), F.lit("")), F.lit(default))


def zero_to_null(c: str | Column) -> Column:
    return F.nullif(col_(c), F.lit(0))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Keep a reading inside the inclusive range [lo, hi]; otherwise null."""
    c = col_(c)
    return F.when(c.between(lo, hi), c)


def title_case(c: str | Column) -> Column:
    """First character of every space-separated run upper-cased, rest lower-cased."""
    return F.initcap(col_(c))


def normalize_frequency(c: str | Column) -> Column:
    """Map free-text dosing frequency to the controlled vocabulary."""
    c = col_(c)
    key = F.upper(F.trim(c))
    codes = F.create_map(*[F.lit(x) for kv in FREQUENCY_CODES.items() for x in kv])
    return F.coalesce(codes[key], F.lower(F.trim(c)))


def is_all_digits(c: str | Column) -> Column:
    """True when the text is non-empty and made only of decimal digits."""
    return col_(c).rlike(ALL_DECIMAL_DIGITS)


def national_id_reason(c: str | Column, length: int | Column = 14) -> Column:
    """First failing rule of the registration-form ID check, or null when valid.

    The digit rule looks at the value as sent, so padding fails it.
    """
    c = col_(c)
    n = length if isinstance(length, Column) else F.lit(length)
    got = F.length(c)
    return (
        F.when(c.isNull() | c.rlike(ONLY_WHITESPACE), F.lit(ID_EMPTY))
        .when(~is_all_digits(c), F.lit(ID_NOT_DIGITS))
        .when(
            got != n,
            F.format_string("National ID must be exactly %d digits (got %d).", n, got),
        )
    )


def national_id_valid(value: str | Column, length: int | Column) -> Column:
    """Intake ID rule: non-null, non-empty, decimal digits only, exact length."""
    value = col_(value)
    n = length if isinstance(length, Column) else F.lit(length)
    return F.coalesce(
        value.isNotNull() & is_all_digits(value) & (F.length(value) == n), F.lit(False)
    )


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half up to ``digits`` decimals, as decimal arithmetic would.

    Double sums and quotients carry noise far below 1e-9 (and a distributed
    sum's noise depends on the order tasks combine), which can push an exact
    half such as 29.55 to 29.549999999999997. Rounding to 9 decimals first
    removes that noise, so exact halves round up on every run.
    """
    return F.round(F.round(col_(c).cast("double"), 9), digits)


def false_if_null(cond: Column) -> Column:
    """A flag whose test is unknown is false, never null."""
    return F.coalesce(cond, F.lit(False))
