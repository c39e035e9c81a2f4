"""Tolerant parsers for text exported by the source systems.

Every parser returns NULL for text it does not accept instead of raising, and
gives the same answer whether or not the session runs in ANSI mode: each one
checks the text with a regular expression first and then uses a ``try_``
conversion, so no plain cast ever sees junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnerlake.functions._cols import as_col

# ISO-8601 date or date-time: optional expanded year sign, year, then optional
# month, day, 'T' or space, HH:mm, optional seconds and fraction, and an
# optional 'Z' or +-HH:mm offset.  Outer white space is allowed.
TIMESTAMP_PATTERN = (
    r"^\s*[+-]?\d{4,6}"
    r"(-\d{2}"
    r"(-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?"
    r")?)?\s*$"
)

# Signed decimal or exponent text; no separators, symbols or words.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Signed digits with an optional point and fraction; no exponent.
INTEGER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# Words accepted as booleans, compared trimmed and lower-cased.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

MONEY_TYPE = "decimal(18,4)"

# Storable range used to clamp event times.
CLAMP_LOW = "1900-01-01 00:00:00"
CLAMP_HIGH = "2100-01-01 00:00:00"


# White-space characters removed around parsed values.
WHITESPACE = " \t\n\r\f\u000b"


def strip(col: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` removes only spaces)."""
    return F.btrim(as_col(col), F.lit(WHITESPACE))


def parse_timestamp(col: Column | str) -> Column:
    """Parse ISO-like text to a timestamp in the session zone; else NULL.

    A bare year or year-month is its first instant, an offset is honoured and
    text without one is read in the session time zone (UTC in every job).
    Impossible dates such as 2024-02-30 give NULL.
    """
    c = as_col(col)
    # A cast ignores outer white space, but takes an offset only after seconds.
    with_seconds = F.regexp_replace(strip(c), r"([T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$", "$1:00$2")
    parsed = F.coalesce(c.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(c.rlike(TIMESTAMP_PATTERN), parsed)


def parse_amount(col: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Parse money text to ``decimal(18,4)`` (rounded half up); else NULL.

    Separators, currency symbols, words, NaN and infinity give NULL, and so
    does any magnitude that does not fit the type.  ``data_type`` may name
    another numeric type, e.g. ``float`` to keep 32-bit money.
    """
    c = as_col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), strip(c).try_cast(data_type))


def parse_int(col: Column | str) -> Column:
    """Parse integer text, dropping any fraction toward zero; else NULL.

    ``12.7`` gives 12, ``-12.7`` gives -12 and ``.5`` gives 0.  Exponents,
    junk and values outside the 32-bit range give NULL.
    """
    c = as_col(col)
    sign = F.regexp_extract(c, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(c, r"^\s*[+-]?(\d*)", 1)
    whole = F.concat(sign, F.lit("0"), digits)
    return F.when(c.rlike(INTEGER_PATTERN), whole.try_cast("int"))


def parse_bool(col: Column | str) -> Column:
    """Parse true/t/yes/y/1 and false/f/no/n/0 (trimmed, any case); else NULL."""
    word = F.lower(strip(col))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(
        word.isin(FALSE_WORDS), F.lit(False)
    )


def clamp_timestamp(
    col: Column | str, low: str = CLAMP_LOW, high: str = CLAMP_HIGH
) -> Column:
    """Pull a timestamp into ``[low, high]``; NULL stays NULL."""
    c = as_col(col)
    lo = F.to_timestamp(F.lit(low))
    hi = F.to_timestamp(F.lit(high))
    return F.when(c > hi, hi).when(c < lo, lo).otherwise(c)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Number of calendar dates from ``start`` to ``end`` (may be negative)."""
    return F.datediff(as_col(end), as_col(start))


def date_label(col: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(as_col(col), "yyyy-MM-dd")


def month_label(col: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(as_col(col), "yyyy-MM")


def calendar_parts(col: Column | str) -> tuple[Column, Column]:
    """(year, month) of a timestamp in the session time zone."""
    c = as_col(col)
    return F.year(c).alias("year"), F.month(c).alias("month")
