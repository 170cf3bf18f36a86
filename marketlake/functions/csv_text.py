"""Parsing of CSV text into records and fields.

Records end at LF, CRLF or the end of input, and fields are comma-delimited. A field that starts with a double
quote extends to its closing quote, may contain commas and line breaks, and escapes quotes by doubling them.
Any other quote is a literal character. All regex quantifiers are possessive, so matching runs in linear time
and does not overflow the stack on long fields.
"""

from __future__ import annotations

_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'

NO_HEADER = "the file has no header"
UNCLOSED_QUOTE = "the file ends inside a quoted field"
TOO_MANY_FIELDS = "a record has more fields than the header"


def strip_bom(text: str) -> str:
    return f"if(startswith({text}, '\ufeff'), substring({text}, 2), {text})"


def records(text: str) -> str:
    """Split CSV text into records, skipping empty lines. An unclosed quote extends to the end of input."""
    return (
        rf"array_remove(regexp_extract_all({text}, r'{_FIELD}(?:,{_FIELD})*+', 0), '')"
    )


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes."""
    return f"""if(contains({record}, '"'),
        regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1),
        split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. Any text after the closing quote is appended to the value."""
    pattern = f"""r'(?s)\\A"({_INSIDE_QUOTES})"?+(.*+)'"""
    return f"""if(startswith({field}, '"'),
        concat(replace(regexp_extract({field}, {pattern}, 1), '""', '"'), regexp_extract({field}, {pattern}, 2)),
        {field})"""


def values(record: str) -> str:
    """Parse a record into an array of unquoted field values."""
    return f"transform({split_fields(record)}, field -> {unquote_field('field')})"


def ends_inside_quotes(record: str) -> str:
    """Check whether a full or partial record ends inside a quoted field."""
    return rf"""(contains({record}, '"') AND NOT {record} RLIKE r'\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z')"""
