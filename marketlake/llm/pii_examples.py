"""Synthetic labelled sentences for training the default PII model. All names and numbers are randomly generated."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"

# Mask placeholders: # = any digit, N = digit 2-9, H = hex digit, W = word, Y = year, M = month, D = day.
_PLACEHOLDER_GENERATORS: dict[str, Callable[[random.Random], str]] = {
    "#": lambda rng: rng.choice(string.digits),
    "N": lambda rng: rng.choice("23456789"),
    "H": lambda rng: rng.choice("0123456789abcdef"),
    "W": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    "Y": lambda rng: str(rng.randint(1935, 2025)),
    "M": lambda rng: f"{rng.randint(1, 12):02}",
    "D": lambda rng: f"{rng.randint(1, 28):02}",
}
_DATE_MASKS = ["Y-M-D", "D.M.Y", "M/D/Y", "D/M/##"]
_CARD_MASKS = [
    "4###############",
    "4### #### #### ####",
    "5###-####-####-####",
    "5###############",
    "4###.####.####.####",
]

# For each kind: (masks recognizable without context, masks that need a context keyword, context keywords).
_PII_TEMPLATES = {
    "email": (
        [
            "W.W@W.com",
            "W## @ W.org",
            "W [at] W [dot] com",
            "W(at)W.de",
            "W.W at W dot net",
            "W{at}W{dot}co{dot}uk",
        ],
        ["W at W.com", "W.W at W.W.org"],
        ["email", "E-mail:", "write to", "contact", "send it to", "reach me:"],
    ),
    "ip": (
        [
            "2HHH:HHH:HHHH:HHHH:HHH:HHHH:HH:HHHH",
            "2001:HHH::HHHH:HHH",
            "fe80::HHHH:HHHH:HHHH:HHHH",
            "2HHH:HHHH:H::H",
        ],
        [],
        ["IP", "client address", "connection from", "host"],
    ),
    "card": (
        [*_CARD_MASKS, "37#############", "34## ###### #####"],
        [],
        ["card", "Visa", "card number:", "Karte", "amex"],
    ),
    "phone": (
        [
            "+1 (N##) N##-####",
            "+1 N## N## ####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
            "+N# ### #######",
            "0N ## ## ## ##",
            "0N# #### ####",
        ],
        ["N##N######", "N## N## ####", "0N## #######", "0N#/#######", "0N###-######"],
        [
            "phone",
            "Tel.",
            "call me on",
            "mobile:",
            "fax",
            "Telefon",
            "my cell number is",
            "teléfono",
        ],
    ),
    "national_id": (
        ["N##-##-####", "1##-##-####"],
        ["#########", "### ## ####"],
        ["SSN", "social security number:"],
    ),
    "iban": (
        [
            "#### #### #### #### ##",
            "##################",
            "#### #### #### #### #### ###",
        ],
        [],
        ["IBAN", "account"],
    ),
    "birth_date": (
        [],
        _DATE_MASKS,
        [
            "born",
            "born on",
            "date of birth:",
            "DOB",
            "geboren am",
            "née le",
            "nacido el",
        ],
    ),
}

# Hard negatives: masks that resemble PII, paired with the keywords that precede them.
_NON_PII_TEMPLATES = [
    (
        [
            "N##N######",
            "#########",
            "1#########",
            "1############",
            "N###############",
            "978##########",
        ],
        [""],
    ),
    (
        [
            "#### #### #### ####",
            "Y Y Y Y",
            "0.#######",
            "0N.##",
            "+N#.##",
            "0N-1#",
            "N## ### ###",
            "0N 1#",
        ],
        ["", "in"],
    ),
    (
        [
            "N#.0##.N#.##",
            "N##.1#.N#.##",
            "N.1#.##",
            "N#.##########",
            "W-N##-###-####-W",
            "W/N#########/W",
        ],
        ["", "see"],
    ),
    (
        [
            *_CARD_MASKS,
            "N##-N##-####",
            "N##N######",
            "N##-##-####",
            "#########",
            "0N###-######",
            "PO## #### #### ####",
        ],
        [
            "order",
            "invoice no.",
            "tracking number",
            "serial:",
            "SKU",
            "part",
            "ticket",
            "ref.",
            "IMEI",
            "ISBN",
        ],
    ),
    (
        [
            "N######### bytes",
            "######### views",
            "N## N## #### km",
            "N############### ms",
        ],
        ["", "total"],
    ),
    (_DATE_MASKS, ["", "published", "updated on", "due", "version", "am", "le"]),
    (
        ["M:D:D", "HH:HH:HH:HH:HH:HH", "add::face", "N:N:N", "::N", "bad::add"],
        ["", "at", "from", "MAC"],
    ),
    (
        [
            "available at W.com",
            "W at W.W",
            "W at www.W.org/W",
            "W at N.##",
            "W at W.W.W",
        ],
        ["", "it is"],
    ),
]


def _fill_mask(mask: str, rng: random.Random) -> str:
    return "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in mask
    )


def _with_check_digits(kind: str, value: str, rng: random.Random) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        country = rng.choice(["DE", "ES", "FR", "GB", "NL"])
        number = int(
            "".join(
                str(int(char, 36)) for char in f"{value.replace(' ', '')}{country}00"
            )
        )
        return f"{country}{98 - number % 97:02}{' ' * (' ' in value)}{value}"
    return value


def _generate_phrase(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random (context keyword, value, kind). The keyword may be empty, and kind is None for non-PII."""
    if rng.random() < 0.45:
        masks, keywords = rng.choice(_NON_PII_TEMPLATES)
        return rng.choice(keywords), _fill_mask(rng.choice(masks), rng), None
    kind = rng.choice([*_PII_TEMPLATES, "phone", "card"])
    standalone_masks, ambiguous_masks, keywords = _PII_TEMPLATES[kind]
    mask = rng.choice(standalone_masks + ambiguous_masks)
    keyword = (
        "" if mask in standalone_masks and rng.random() < 0.6 else rng.choice(keywords)
    )
    return keyword, _with_check_digits(kind, _fill_mask(mask, rng), rng), kind


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[dict]]]:
    """Yield rows matching `SCHEMA`, each with one PII value or hard negative surrounded by random filler words."""
    rng = random.Random(seed)
    for _ in range(count):
        keyword, value, kind = _generate_phrase(rng)
        prefix = _fill_mask(rng.choice(["", "W W ", "W, W W W ", "W W.\n"]), rng) + (
            keyword and f"{keyword} "
        )
        suffix = _fill_mask(rng.choice(["", ".", " W W", ", W", ". W W", "\nW"]), rng)
        spans = (
            [{"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}]
            if kind
            else []
        )
        yield prefix + value + suffix, spans
