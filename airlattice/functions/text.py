"""Strict string parsers. Invalid input returns null and never raises an error.

Spark's built-in casts are too lenient for this data: they accept ``NaN``, ``1d`` and date-only
strings, and they truncate or reject ``72.0`` depending on the ANSI mode.
"""

from airlattice.functions import sql_string_literal

DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PADDED_DECIMAL = sql_string_literal(rf"\A *{DECIMAL} *\z")
_LEADING_DECIMAL = sql_string_literal(
    rf"\A[\p{{IsWhite_Space}}\x{{FEFF}}]*+({DECIMAL})"
)
_PLAIN_INTEGER = sql_string_literal(r"\A-?[0-9]{1,18}\z")
_ZERO = sql_string_literal(r"\A[ +-]*[0.]++(?![1-9])")
_FRACTION_DIGITS = sql_string_literal(r"\.([0-9]*[1-9])")
_TRAILING_ZEROS = sql_string_literal(r"\A[ +-]*[0-9]*[1-9](0*)")
_EXPONENT = sql_string_literal(r"[eE]([+-]?[0-9]+)")
_INSTANT = sql_string_literal(
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-]\d\d:[0-5]\d)\z"
)


def parse_decimal(text: str) -> str:
    """Parse an ASCII decimal number as a double, allowing leading and trailing spaces."""
    return (
        f"CASE WHEN {text} RLIKE {_PADDED_DECIMAL} THEN try_cast({text} AS double) END"
    )


def parse_leading_number(text: str) -> str:
    """Parse the longest decimal prefix of ``text``, ignoring leading Unicode whitespace."""
    return f"try_cast(regexp_extract({text}, {_LEADING_DECIMAL}) AS double)"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer, accepting ``72``, ``72.0`` and ``7.2e1`` but not ``72.5``.

    The check for a fractional part uses the digits, because doubles lose precision on long numbers.
    """
    scale = (
        f"coalesce(nullif(length(regexp_extract({text}, {_FRACTION_DIGITS})), 0), "
        f"-length(regexp_extract({text}, {_TRAILING_ZEROS})))"
    )
    exponent = f"coalesce(try_cast(regexp_extract({text}, {_EXPONENT}) AS double), 0)"
    return f"""CASE
        WHEN {text} RLIKE {_PLAIN_INTEGER} THEN try_cast({text} AS bigint)
        WHEN abs({parse_decimal(text)}) < 1e19 THEN CASE
            WHEN {text} RLIKE {_ZERO} THEN 0L
            WHEN {scale} <= {exponent}
                THEN try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)
        END
    END"""


def parse_timestamp(text: str) -> str:
    """Parse a ``YYYY-MM-DDThh:mm:ss[.ffffff]`` timestamp followed by ``Z`` or a UTC offset."""
    return f"CASE WHEN {text} RLIKE {_INSTANT} THEN try_cast({text} AS timestamp) END"
