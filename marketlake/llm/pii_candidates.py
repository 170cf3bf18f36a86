"""Regex matchers for unambiguous and candidate PII, and the features used to classify candidates.

Patterns are anchored at the start of a character run and use possessive quantifiers for repeated groups. Otherwise
Java's regex engine would take quadratic time, or overflow its stack, on a long run of letters or digits.
"""

from __future__ import annotations

from marketlake.functions.sql import literal
from marketlake.llm.spans import RegexMatcher

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")

_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"
_LUHN = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS}), '[0-9]', 0),
        (digit, place) -> if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))),
    0, (total, term) -> total + term) % 10 = 0"""
_MOD_97 = """aggregate(
    regexp_extract_all(concat(substr(hit.value, 5), left(hit.value, 4)), '[A-Z0-9]', 0), 0,
    (rest, symbol) -> if(symbol > '9', 100 * rest + ascii(symbol) - 55, 10 * rest + ascii(symbol) - 48) % 97) = 1"""

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

# Precomputed predicates on `text` that the matchers can reference.
TEXT_PRECHECKS = {"has_digit": "text RLIKE '[0-9]'"}

# Formats that are treated as PII regardless of context.
CERTAIN_FINDERS = (
    RegexMatcher(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "contains(text, '@')",
    ),
    RegexMatcher(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "has_digit",
        "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
    ),
    RegexMatcher(
        "card",
        "[0-9](?:[ -]?[0-9]){15,}+",
        "has_digit",
        f"length({_DIGITS}) <= 19 AND {_LUHN}",
    ),
    RegexMatcher(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "has_digit",
        f"length({_DIGITS}) BETWEEN 8 AND 15",
    ),
)

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# High-recall, low-precision matchers. Their spans may overlap each other and the unambiguous matches.
CANDIDATE_FINDERS = (
    RegexMatcher(
        "email",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}{_LABEL}{{1,63}}+(?:{_DOT}{_LABEL}{{2,63}}+){{1,5}}+",
        f"text RLIKE {literal(r'(?i)\.[a-z0-9-]|dot[ \])}]')}",
        "right(hit.value, 2) RLIKE '[A-Za-z]{2}'",
    ),
    RegexMatcher(
        "ip",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?![\w:])",
        "contains(text, ':')",
    ),
    RegexMatcher("card", r"(?<!\d)\d{13,19}+(?!\d)", "has_digit"),
    RegexMatcher(
        "card",
        r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}|\d{6})\1\d{4,5}(?!\d)",
        "has_digit",
    ),
    RegexMatcher(
        "phone",
        r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
        "has_digit",
    ),
    RegexMatcher(
        "phone", r"(?<![\d-])[+0]\d{1,4}(?:[ ./-]\d{1,8}+(?!\d)){1,5}+", "has_digit"
    ),
    RegexMatcher("national_id", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)", "has_digit"),
    RegexMatcher(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "has_digit",
    ),
    RegexMatcher(
        "birth_date", r"(?<![\d.])\d{1,4}([./-])\d{1,2}\1\d{2,4}(?!\d)", "has_digit"
    ),
)

# Keywords that typically precede each kind of PII, plus keywords that indicate a non-personal number.
_CONTEXT_KEYWORDS = {
    "mail": "e-?mail|mail|write|contact|reach|send",
    "network": "ip|ipv6|address|host|client|from",
    "payment": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "calling": "phone|tel|tél|telefon|teléfono|call|fax|mobile|cell|dial",
    "identity": "ssn|social security|taxpayer|tax id",
    "birth": "born|birth|dob|birthday|geboren|née?|nacid[oa]",
    "impersonal": "order|invoice|isbn|tracking|serial|sku|part|build|version|ticket|timestamp|ref|imei|total|mac",
}


def _rlike(expression: str, pattern: str) -> str:
    return f"{expression} RLIKE {literal(pattern)}"


# Feature expressions for a single `hit`. Each can be cast to a small non-negative integer.
FEATURES = {
    **{f"is_{kind}": f"hit.kind = '{kind}'" for kind in KINDS},
    "length": "length(hit.value)",
    "digits": f"length({_DIGITS})",
    "distinct_digits": "size(array_distinct(regexp_extract_all(hit.value, '[0-9]', 0)))",
    "first_digit": f"coalesce(try_cast(left({_DIGITS}, 1) AS int), 10)",
    "groups": "regexp_count(hit.value, '[A-Za-z0-9]+')",
    "passes_luhn": _LUHN,
    "passes_mod_97": _MOD_97,
    "has_plus": "startswith(hit.value, '+')",
    "has_brackets": _rlike("hit.value", r"[\[({]"),
    "has_dots": "contains(hit.value, '.')",
    "has_hyphens": "contains(hit.value, '-')",
    "has_spaces": "contains(hit.value, ' ')",
    "has_at_sign": "contains(hit.value, '@')",
    "spells_dot": _rlike("hit.value", r"(?i)\bdot\b"),
    "abbreviates_zeros": _rlike("hit.value", "[0-9a-fA-F]{4}:.*::|^[fF][eE]80::"),
    "has_year": _rlike("hit.value", r"\b(?:19|20)[0-9]{2}\b"),
    "glued_before": _rlike("hit.before", r"(?:[\w/#$€=]|\w[.-])\z"),
    "glued_after": _rlike("hit.after", r"^(?:[\w/@]|[.,-]\w)"),
    "unit_after": _rlike(
        "hit.after",
        r"(?i)^ ?(?:(?:bytes|ms|seconds|km|kg|usd|eur|rows|views|people)\b|[%€])",
    ),
    **{
        f"{name}_cue": _rlike("hit.before", rf"(?iU)\b(?:{words})\b\D{{0,24}}\z")
        for name, words in _CONTEXT_KEYWORDS.items()
    },
}
