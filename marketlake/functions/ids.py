"""Compact, lossless binary encoding of ids to reduce shuffle size.

Ids make up most of a shuffled row, and Spark's shuffle compression is ineffective on random digits. The encoding
preserves equality but not sort order.
"""

from __future__ import annotations


def pack_id(text: str) -> str:
    """Encode a string id as binary.

    Lowercase hex strings whose length is a multiple of four are packed to half their size, an even number of bytes.
    Other strings keep their original bytes, with a one- or two-byte prefix that makes the total length odd.
    """
    return rf"""binary(CASE
        WHEN octet_length({text}) % 4 = 0 AND {text} RLIKE r'\A[0-9a-f]*+\z' THEN unhex({text})
        ELSE if(octet_length({text}) % 2 = 0, X'01', X'0202') || binary({text})
    END)"""


def unpack_id(packed: str) -> str:
    payload = f"substring({packed}, if(substring({packed}, 1, 1) = X'01', 2, 3))"
    return f"if(length({packed}) % 2 = 0, lower(hex({packed})), string({payload}))"
