"""Detect secrets by linking nearby parts of a credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong (high-confidence) matches are
reported on their own. Weak matches, such as a username, a URL or a random-looking string, are common in ordinary
text, so they are only reported when an interval join finds a complementary part nearby in the same scope.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import literal, is_in, quoted
from marketlake.llm.spans import (
    RegexMatcher,
    find_all_matches,
    bind_variables,
    drop_contained_spans,
    prefix_scan,
)
from marketlake.llm.staging import stored
from marketlake.llm.words import sanitize_text
from marketlake.operators.frames import aggregate, project


@dataclass(frozen=True)
class CredentialRule:
    role: str
    finder: RegexMatcher


_HAS_ASSIGNMENT = "contains(text, '=') OR contains(text, ':')"
_HAS_URL = "contains(text, '://')"
_ASSIGNMENT_OPERATOR = """["']? *+[:=] *+["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_NAME_START = "(?<![A-Za-z0-9])"
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)"

STRONG_RULES = (
    CredentialRule(
        "secret",
        RegexMatcher(
            "assign",
            f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}{_VALUE}++",
            _HAS_ASSIGNMENT,
            f"hit.value RLIKE {literal(f'^[A-Za-z_]++{_ASSIGNMENT_OPERATOR}{_VALUE}{{6}}')}",
        ),
    ),
    CredentialRule(
        "identifier",
        RegexMatcher("access", "AKIA[A-Z0-9]{16,}+", "contains(text, 'AKIA')"),
    ),
    CredentialRule("secret", RegexMatcher("hex", "[0-9a-f]{24,}+")),
)

WEAK_RULES = (
    CredentialRule(
        "identifier",
        RegexMatcher(
            "user",
            rf"(?i){_NAME_START}(?:user(?:_?name| ?id)?|login|uid|(?:client|app|key)_?id|account(?:_?name|_?s?id)?)"
            rf"{_ASSIGNMENT_OPERATOR}[\w.@+-]{{2,}}+",
            _HAS_ASSIGNMENT,
        ),
    ),
    CredentialRule(
        "identifier",
        RegexMatcher("url_user", r"(?<=://)[^\s:/@]++(?=:[^\s/@]++@)", _HAS_URL),
    ),
    CredentialRule(
        "secret",
        RegexMatcher(
            "url_password", r"(?<=:)(?<=://[^\s:/@]{0,128}:)[^\s/@]++(?=@)", _HAS_URL
        ),
    ),
    CredentialRule(
        "secret",
        RegexMatcher(
            "password",
            rf"""(?i){_NAME_START}(?:pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|secret)_?key){_ASSIGNMENT_OPERATOR}"""
            r"""[^\s"';,<{$*][^\s"';,]{3,}+""",
            _HAS_ASSIGNMENT,
        ),
    ),
    CredentialRule(
        "secret",
        RegexMatcher(
            "opaque",
            r"(?<![\w+/.%-])(?<![?&]\w{1,12}=)[A-Za-z0-9][\w+/-]{19,}+={0,2}",
            "text RLIKE '[0-9]'",
            "regexp_count(hit.value, '[A-Z]+|[a-z]+|[0-9]+') >= 0.4 * length(hit.value) AND hit.value RLIKE '[0-9]'"
            " AND hit.value RLIKE '[A-Z]' AND hit.value RLIKE '[a-z]'",
        ),
    ),
    CredentialRule(
        "endpoint",
        RegexMatcher(
            "url_host", rf"(?<=://|@){_HOST}*+(?::[0-9]{{2,5}}+)?+(?![:@\w])", _HAS_URL
        ),
    ),
    CredentialRule(
        "endpoint",
        RegexMatcher(
            "host",
            rf"(?i){_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_HOST}*+(?!:/)"
            rf"|(?<![\w./@-]){_HOST}++:[0-9]{{2,5}}\b",
            _HAS_ASSIGNMENT,
        ),
    ),
)

KINDS = tuple(rule.finder.kind for rule in STRONG_RULES + WEAK_RULES)

# A scope ends at a blank line, a config section header or a document separator.
_SCOPE_END = RegexMatcher("scope_end", r"\n(?=[ \t\r]*+\n|\[[^\[\]\n]++\]|---)")


def _credential_spans_expr() -> str:
    """Build a SQL expression that extracts credential parts and their scope numbers from the non-null `text`.

    Weak matches contained in other matches are dropped.
    """
    roles = ", ".join(
        f"{literal(rule.finder.kind)}, {literal(rule.role)}"
        for rule in STRONG_RULES + WEAK_RULES
    )
    part_expr = f"""struct(
        mark.start AS start, mark.end AS end, mark.kind AS kind, map({roles})[mark.kind] AS role,
        {is_in("mark.kind", KINDS[: len(STRONG_RULES)])} AS strong, scopes[nth] AS scope)"""
    scoped_parts_expr = bind_variables(
        f"filter(transform(marks, (mark, nth) -> {part_expr}), part -> part.role IS NOT NULL)",
        marks=f"sort_array(concat(strong, {drop_contained_spans('weak', 'strong')}, {_SCOPE_END.hits()}))",
        breaks="transform(marks, mark -> int(mark.kind = 'scope_end'))",
        scopes=prefix_scan("breaks", "{} + {}"),
    )
    return bind_variables(
        f"if(size(strong) + size(weak) > 0, {scoped_parts_expr}, array())",
        strong=find_all_matches(rule.finder for rule in STRONG_RULES),
        weak=find_all_matches(rule.finder for rule in WEAK_RULES),
    )


def _linked(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return weak parts that have a non-overlapping complementary part within `reach` characters in the same scope.

    The interval join bins each part's start and end offsets into bins of width `reach`. The width bounds the number of
    parts per bin, which avoids join skew even when a text consists entirely of credentials.
    """
    weak_df = parts_df.filter("NOT part.strong").selectExpr(
        "row",
        "part",
        f"explode(array_distinct(array(part.start DIV {reach}, part.end DIV {reach}))) AS bin",
    )
    bins = ", ".join(
        f"part.{bound} DIV {reach} + {offset}"
        for bound in ("start", "end")
        for offset in (-1, 0, 1)
    )
    other_df = parts_df.selectExpr(
        "row AS other_row",
        "part AS other",
        f"explode(array_distinct(array({bins}))) AS near",
    )
    join_condition = f"""
        row = other_row AND part.scope = other.scope AND bin = near
        AND (part.role = 'secret') != (other.role = 'secret')
        AND greatest(other.start - part.end, part.start - other.end) BETWEEN 0 AND {reach}"""
    return weak_df.join(other_df, F.expr(join_condition), "left_semi")


def find_secrets(
    docs: DataFrame, reach: int = 300, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Scan each text in full, returning one row per input row with `key` and `secrets`, the parts ordered by position.

    Each part has `start`, `end`, `kind`, `role`, `strong` and `scope`. Strong parts are always reported. A weak secret
    requires an identifier or endpoint within `reach` characters, and a weak identifier or endpoint requires a secret.

    Null and empty texts yield no secrets. Parts are never linked across rows, even with duplicate or null keys. Other
    columns are ignored. Texts are scanned once, and neither texts nor secret values are persisted or shuffled.
    """
    parts_expr = bind_variables(_credential_spans_expr(), text=sanitize_text(text))
    scanned_df = stored(
        project(
            docs, key=quoted(key), row="monotonically_increasing_id()", parts=parts_expr
        )
    )
    parts_df = project(scanned_df, "row", part="explode(parts)")
    linked_df = aggregate(_linked(parts_df, reach), ["row"], weak="collect_set(part)")
    secrets_expr = "sort_array(concat(filter(parts, part -> part.strong), coalesce(weak, array())))"
    return project(
        scanned_df.join(linked_df, "row", "left"), **{key: "key"}, secrets=secrets_expr
    )
