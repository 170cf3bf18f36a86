"""Main text extraction from web pages using tag path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Article paragraphs share a tag path with high text and punctuation density per block and per container. Menus have
low density per block, and reader comments have low density per container. For each page:

1. Aggregate text length, punctuation count and block count by path.
2. Combine their ratios into one weight per path. Paths under boilerplate markup have a weight of 0.
3. Smooth the weights over the path tree: upward to find the article container, then downward so that short
   headings, lists and table cells inherit its score.
4. Keep the paths whose score meets the threshold.

Pages are processed independently, so extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tag_paths import HEADINGS, Block, PageParser, Path
from marketlake.llm.words import limit_arrow_batch_size, sanitize_text

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category|overflow)[-_]\S+")

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog footer header hidden masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})
_LEAD_WORDS = frozenset({"abstract", "intro", "lead", "lede", "standfirst", "summary"})

# Generic containers whose tag gives no signal about the text directly inside them.
_WRAPPER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)
_EMBEDDED_CONTENT_TAGS = frozenset({"blockquote", "figure", "pre", "table"})

_LONG_BLOCK = 60
_PARENT_SCORE_SHARE = 0.5
_BOXED_TEXT_SHARE = 0.3
_HINT_FACTOR = 3


def _words(names: str) -> set[str]:
    return (
        {word.lower() for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))}
        if names
        else set()
    )


def _is_furniture(tag: str, names: str) -> bool:
    words = _words(names) - {"header"} if tag in HEADINGS else _words(names)
    return (
        tag in _BOILERPLATE_TAGS
        or tag not in ("body", "main")
        and not _BOILERPLATE_WORDS.isdisjoint(words)
    )


def _is_named_content(path: Path) -> bool:
    return path.tag == "main" or not _CONTENT_WORDS.isdisjoint(_words(path.names))


def _is_header(path: Path) -> bool:
    return _BOILERPLATE_TAGS & {path.tag} | _BOILERPLATE_WORDS & _words(path.names) == {
        "header"
    }


@dataclass
class _Totals:
    blocks: int = 0
    length: int = 0
    linked: int = 0
    marks: int = 0

    @property
    def unlinked_share(self) -> float:
        return 1 - self.linked / self.length

    def fused(self, num_containers: int) -> float:
        """Return the non-link text length per container, penalizing short or unpunctuated blocks."""
        length_ratio = (self.length - self.linked) / self.blocks
        punct_ratio = self.marks / self.blocks
        prose_score = (
            length_ratio
            / (length_ratio + _LONG_BLOCK)
            * (punct_ratio + 0.5)
            / (punct_ratio + 2)
        )
        return (self.length - self.linked) / num_containers * math.sqrt(prose_score)


def _totals(blocks: list[Block]) -> dict[Path, _Totals]:
    totals = defaultdict(_Totals)
    for block in blocks:
        stats = totals[block.element.path]
        stats.blocks += 1
        stats.length += len(block.text)
        stats.linked += block.linked
        stats.marks += len(_PUNCTUATION.findall(block.text))
    return dict(totals)


def _propagate_to_ancestors(
    paths: list[Path], values: dict[Path, float], decay: float = 1.0
) -> Counter:
    sums = Counter(values)
    for path in paths[:0:-1]:
        sums[path.parent] += decay * sums[path]
    return sums


def _find_descendants(paths: list[Path], roots: set[Path]) -> set[Path]:
    descendants = set(roots)
    descendants.update(path for path in paths if path.parent in descendants)
    return descendants


def _find_ancestors(paths: list[Path], predicate: Callable[[Path], bool]) -> set[Path]:
    ancestors = set()
    ancestors.update(
        path.parent for path in reversed(paths) if path in ancestors or predicate(path)
    )
    return ancestors


def _find_boilerplate(paths: list[Path], totals: dict[Path, _Totals]) -> set[Path]:
    """Return paths with boilerplate markup. Articles nested in the headline's article are treated as comments.

    Excludes wrappers around the page's main element, or around most of the page including its headline or content.
    """
    lengths = _propagate_to_ancestors(
        paths, {path: stats.length for path, stats in totals.items()}
    )
    flagged = {path for path in paths if _is_furniture(path.tag, path.names)}
    half_length = lengths[paths[0]] / 2
    large = {
        path for path in flagged if path.tag != "header" and lengths[path] > half_length
    }
    wrappers = {path for path in large if path.holds_headline} | _find_ancestors(
        paths, lambda path: path.tag == "main"
    )
    if forms := {path for path in large if path.tag == "form"}:
        wrappers |= forms & _find_ancestors(
            paths, lambda path: path.tag == "article" or _is_named_content(path)
        )
    article_paths = _find_descendants(
        paths, {path for path in paths if path.tag == "article" and path.holds_headline}
    )
    return flagged - wrappers | {
        path
        for path in article_paths
        if path.tag == "article" and not path.holds_headline
    }


def _container(path: Path) -> Path:
    return path if path.tag in _WRAPPER_TAGS and path.elements == 1 else path.parent


def _ancestor_chain(path: Path | None) -> list[Path]:
    chain = []
    while path:
        chain.append(path)
        path = path.parent
    return chain


def _find_article(paths: list[Path], weights: dict[Path, float]) -> Path:
    """Return the top container by smoothed weight and markup hints, or its enclosing article if it has one."""
    container_weights = Counter()
    for path, weight in weights.items():
        container_weights[_container(path)] += weight
    smoothed = _propagate_to_ancestors(paths, container_weights, _PARENT_SCORE_SHARE)
    article_paths = _find_descendants(
        paths, {path for path in paths if path.tag == "article" and path.elements == 1}
    )
    content_paths = set(filter(_is_named_content, paths))
    h1_parents = {path.parent for path in weights if path.tag == "h1"} - {paths[0]}
    hints = {
        path: 3 * (path in article_paths)
        + 2 * (path in h1_parents)
        + (path in content_paths)
        for path in paths
    }
    best_path = max(
        paths, key=lambda path: smoothed[path] * _HINT_FACTOR ** hints[path]
    )
    return next(
        (path for path in _ancestor_chain(best_path) if path.tag == "article"),
        best_path,
    )


def _find_boxed_paths(paths: list[Path], article: Path, main_path: Path) -> set[Path]:
    """Return paths under a `div` that does not contain the main text, such as unlabelled ads or comment threads.

    Leads, tables, code listings, quotations and figures are often wrapped this way, so they are excluded.
    """
    ancestors = {*_ancestor_chain(main_path), *_ancestor_chain(article)}
    divs = {
        path
        for path in paths
        if path.tag == "div" and _LEAD_WORDS.isdisjoint(_words(path.names))
    } - ancestors
    embeds = {
        path
        for path in paths
        if path.tag in _EMBEDDED_CONTENT_TAGS and path.parent.parent in ancestors
    } - ancestors
    return _find_descendants(paths, divs) - _find_descendants(paths, embeds)


def _score_paths(paths: list[Path], totals: dict[Path, _Totals]) -> dict[Path, float]:
    """Score paths containing text from 0 to 1 by how likely they are to belong to the article."""
    boilerplate_roots = _find_boilerplate(paths, totals)
    boilerplate = _find_descendants(paths, boilerplate_roots)
    weights = {
        path: stats.fused(_container(path).elements)
        for path, stats in totals.items()
        if path not in boilerplate
    }
    article = _find_article(paths, weights)
    subtree = _find_descendants(paths, {article})
    candidates = [path for path in weights if path in subtree]
    main_path = max(candidates, key=weights.get, default=article)
    boxed_paths = _find_boxed_paths(paths, article, main_path)
    scores = {}
    for path in candidates:
        inherited_score = (_BOXED_TEXT_SHARE if path in boxed_paths else 1) * min(
            1, 2 * totals[path].unlinked_share
        )
        scores[path] = min(
            1, weights[path] / (weights[main_path] or 1) + inherited_score
        )

    # Also keep a headline just outside the container, and headings inside article or section headers.
    nearby_paths = {
        article,
        *(path for path in _ancestor_chain(article)[1:3] if path.tag != "body"),
    }
    headings = {
        path for path in weights if path.tag == "h1" and path.parent in nearby_paths
    }
    if article.tag != "body" and (
        flagged := {path for path in subtree & boilerplate if path.tag in HEADINGS}
    ):
        headings |= flagged - _find_descendants(
            paths, {path for path in boilerplate_roots if not _is_header(path)}
        )
        headings |= {
            path
            for path in flagged
            if path.tag == "h1" and path.parent.parent is article
        }
    return scores | dict.fromkeys(headings, 1.0)


def main_text(page: str, threshold: float = 0.5) -> str:
    """Return the content blocks of a page in document order, one per line."""
    parser = PageParser(page, _is_furniture)
    scores = _score_paths(parser.paths, _totals(parser.blocks))
    return "\n".join(
        block.text
        for block in parser.blocks
        if scores.get(block.element.path, 0) >= threshold
    )


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add or replace the `output` column with the article of each full HTML page as plain text.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks and `<br>` lines
    are separated by newlines. Null, empty and boilerplate-only pages produce an empty string. If two containers tie,
    the first is used. All rows are preserved, including duplicates and nulls; empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), threshold) for page in html_batch], pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    # The UDF is deterministic. The flag only stops Spark from inlining the call into every expression that uses it.
    return pages.withColumn(
        output, extract.asNondeterministic()(F.expr(sanitize_text(html)))
    )
