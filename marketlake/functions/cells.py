"""Parsing and normalization of raw string values.

Unparseable values become null and never fail the job, regardless of ANSI mode.
"""

from __future__ import annotations

from marketlake.functions.sql import is_in

# Missing-value markers produced by spreadsheet and DataFrame exports. Only exact matches count.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ZIP_PREFIX_LENGTH = 5

_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)" + _EXPONENT
_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)" + _EXPONENT
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?"

# Fast path: these simple formats cover nearly all values and match much faster, so they are tried first.
_PLAIN_NUMBER = r"-?\d{1,18}+\.?\d{0,18}+"
_PLAIN_WHOLE_NUMBER = r"\d{1,18}+"
_PLAIN_TIMESTAMP = r"[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def _matches_exactly(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{pattern}\z'"


def _matches_trimmed(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'(?U)\A\s*+{pattern}\s*+\z'"


def null_if_missing(cell: str) -> str:
    return f"CASE WHEN NOT {is_in(cell, MISSING_MARKERS)} THEN {cell} END"


def strip(cell: str) -> str:
    """Trim leading and trailing Unicode whitespace. A blank value becomes an empty string, not null."""
    return f"btrim({cell}, '{WHITE_SPACE}')"


def lower_text(cell: str) -> str:
    return f"lower({strip(cell)})"


def upper_text(cell: str) -> str:
    return f"upper({strip(cell)})"


def zip_prefix(cell: str) -> str:
    """Left-pad a ZIP prefix with zeros. Unlike plain `lpad`, this never truncates longer values."""
    return f"lpad({cell}, greatest(length({cell}), {ZIP_PREFIX_LENGTH}), '0')"


def number(cell: str) -> str:
    """Parse a finite decimal with optional sign and exponent as a double. Adding zero normalizes -0.0 to 0.0."""
    value = f"try_cast({strip(cell)} AS DOUBLE)"
    return f"""(CASE
        WHEN {_matches_exactly(cell, _PLAIN_NUMBER)} THEN try_cast({cell} AS DOUBLE)
        WHEN {_matches_trimmed(cell, _NUMBER)} AND abs({value}) < double('infinity') THEN {value}
    END + 0)"""


def whole_number(cell: str) -> str:
    """Parse a 64-bit integer, rejecting fractional values: `3.0` becomes 3 and `3.5` becomes null."""
    mantissa = f"regexp_extract({cell}, '[0-9.]+', 0)"
    digit_count = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.', '')))"
    exponent = f"coalesce(try_cast(regexp_extract({cell}, '[eE]([+-]?[0-9]+)', 1) AS DOUBLE), 0)"
    is_integer = (
        f"{digit_count} <= length(substring_index({mantissa}, '.', 1)) + {exponent}"
    )
    in_range = f"abs(try_cast({strip(cell)} AS DOUBLE)) < 1e19"
    return f"""CASE
        WHEN {_matches_exactly(cell, _PLAIN_WHOLE_NUMBER)} THEN try_cast({cell} AS BIGINT)
        WHEN {_matches_trimmed(cell, _ZERO)} THEN 0
        WHEN {_matches_trimmed(cell, _NUMBER)} AND {is_integer} AND {in_range}
            THEN try_cast(try_cast({strip(cell)} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def timestamp(cell: str) -> str:
    """Parse an ISO date with an optional time and no time zone."""
    return f"""try_cast(CASE
        WHEN {_matches_exactly(cell, _PLAIN_TIMESTAMP)} THEN {cell}
        WHEN {_matches_trimmed(cell, _TIMESTAMP)} THEN {strip(cell)}
    END AS TIMESTAMP_NTZ)"""


def one_spelling(cell: str) -> str:
    """Normalize numeric strings so that values like `1.0` and `1.00` compare equal. Other text is unchanged."""
    return f"coalesce(string({number(cell)}), {cell})"
