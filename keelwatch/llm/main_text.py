"""Main text extraction from web pages using the line-block distribution (Chen 2009).

Stripping the markup turns a page into a sequence of lines, with blank lines for menus, ads and other boilerplate and
at the boundaries between layout containers. Summing text lengths over a sliding window of lines gives a density curve
that rises sharply (a *surge*) where body text begins and drops to zero where it ends. The span between those points is
kept, including any short lines.

A page may have several spans. The highest-scoring one is the article, and a headline or article markup boosts a span's
score. Other spans are kept if they belong to the same article, for example when an ad splits it. Without article
markup, other containers are also kept based on unweighted length, so a headline's container cannot displace the body.

Edge cases: null or empty html and boilerplate-only pages give empty text. Malformed markup is parsed on a best-effort
basis, and invalid UTF-8 becomes U+FFFD. Every row gets a result. Pages are never truncated or shuffled. Empty input
gives empty output, and extra columns are ignored.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.markup import HEADING_TAGS, LAYOUT_TAGS, Element, Line, strip_markup
from keelwatch.llm.texts import apply_text_kernel

WINDOW = 3
# Minimum text length in a window to count as a surge, capped at the peak density of the article span.
SURGE_THRESHOLD = 80

# A line with a smaller fraction of non-link characters is treated as a menu entry, and its length is ignored.
_MIN_OWN_SHARE = 0.3
_HEADLINE_FACTOR = 10
# A span in a separate container is still kept if it reaches this fraction of the article span's weight.
_COMPANION_SHARE = 0.75
# CSS class keywords that identify the containers an article is split across.
_CONTENT_KEYWORDS = (
    "article",
    "body",
    "chapter",
    "content",
    "entry",
    "para",
    "part",
    "post",
    "section",
    "story",
    "text",
)


@dataclass(frozen=True)
class _LayoutContext:
    """An element's enclosing multi-line container (``box``), and whether it is in a single-line inset within it."""

    box: Element
    is_inset: bool = False
    is_furniture: bool = False
    is_article_header: bool = False
    is_article: bool = False
    is_main: bool = False


@dataclass(frozen=True)
class _Row:
    """A text line or blank separator in the page's line sequence."""

    text: str = ""
    length: int = 0
    setting: _LayoutContext | None = None
    is_headline: bool = False


def extract_main_text(
    pages: DataFrame, *, window: int = WINDOW, surge_threshold: int = SURGE_THRESHOLD
) -> DataFrame:
    """Apply :func:`main_text` to ``pages`` (page_id, url, html) and return page_id, url, ``text`` and n_chars."""
    if window < 1:
        raise ValueError("A window has at least one line")

    def extract_batch(batch: list[bytes]) -> list[str]:
        return [
            main_text(page.decode("utf-8-sig", "replace"), window, surge_threshold)
            for page in batch
        ]

    texts = pages.select(
        "page_id",
        "url",
        apply_text_kernel(extract_batch, "string", "html").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(
    page: str, window: int = WINDOW, surge_threshold: int = SURGE_THRESHOLD
) -> str:
    """Return the article's text blocks joined by blank lines, with HTML entities decoded and whitespace collapsed."""
    rows = _build_rows(*strip_markup(page), window)
    lengths = [row.length for row in rows]
    density = [sum(lengths[start : start + window]) for start in range(len(rows))]
    nonzero_runs = (
        list(indices)
        for is_nonzero, indices in groupby(range(len(rows)), lambda i: density[i] > 0)
        if is_nonzero
    )
    spans = [
        (
            max(density[i] for i in indices),
            _trim_span(rows, indices[0] + window - 1, indices[-1] + 1, window),
        )
        for indices in nonzero_runs
    ]
    if not spans:
        return ""

    article_peak, article = max(spans, key=lambda span: _score_span(span[1]))
    container = article[0].setting.box
    body_containers = _find_body_containers(
        [span for _, span in spans], article[0].setting
    )

    def is_main_content(peak: int, span: list[_Row]) -> bool:
        has_surge = peak >= min(surge_threshold, article_peak)
        if _is_same_container(span[0].setting.box, container):
            return has_surge or container.parent is not None
        return has_surge and (
            span[0].setting.box in body_containers or _is_competing_span(span, article)
        )

    return "\n\n".join(
        row.text
        for peak, span in spans
        if is_main_content(peak, span)
        for row in span
        if row.text
    )


def _build_rows(lines: list[Line], elements: list[Element], window: int) -> list[_Row]:
    """Build rows from non-boilerplate lines, padded with ``window`` blank rows at both ends and between containers."""
    contexts = _settings(elements)
    rows, container = [], None
    for line in lines:
        context, is_heading = contexts[line.element], line.element.tag in HEADING_TAGS
        if context.is_furniture or (context.is_article_header and not is_heading):
            continue
        if context.box is not container:
            # Attach a standalone headline to the container that follows it.
            headline = (
                [rows.pop()]
                if len(rows) > 1 and rows[-1].is_headline and not rows[-2].length
                else []
            )
            rows += [_Row()] * window + [
                _Row(row.text, row.length, context, True) for row in headline
            ]
            container = context.box
        is_headline = line.element.tag == "h1" and (
            line.own_chars > 0 or context.is_article
        )
        if is_headline or line.own_chars >= _MIN_OWN_SHARE * len(line.text):
            rows.append(_Row(line.text, max(line.own_chars, 1), context, is_headline))
        else:
            rows.append(
                _Row(
                    (
                        line.text
                        if line.n_links < window or line.own_chars >= SURGE_THRESHOLD
                        else ""
                    ),
                    0,
                    context,
                )
            )
    return rows + [_Row()] * window


def _settings(elements: list[Element]) -> dict[Element, _LayoutContext]:
    root = elements[0]
    contexts = {root: _LayoutContext(root)}
    for element in elements[1:]:
        parent_context = contexts[element.parent]
        if not (element.is_furniture or element.is_main or element.tag in LAYOUT_TAGS):
            contexts[element] = parent_context
            continue
        # Boilerplate that contains the headline and most of the text is an unclosed tag or a form wrapping the page.
        is_wrapper = (
            element.holds_landmark
            and 2 * element.n_chars > root.n_chars
            and not element.is_header
        )
        is_article_header = element.is_header and (
            parent_context.is_article or parent_context.is_main or element.is_article
        )
        is_article = element.is_article and not element.holds_article
        is_container = not parent_context.is_article and (
            is_article or (element.tag in LAYOUT_TAGS and element.n_lines > 1)
        )
        contexts[element] = _LayoutContext(
            box=element if is_container else parent_context.box,
            is_inset=not is_container,
            is_furniture=parent_context.is_furniture
            or (element.is_furniture and not is_wrapper and not is_article_header),
            is_article_header=parent_context.is_article_header or is_article_header,
            is_article=parent_context.is_article or is_article,
            is_main=parent_context.is_main or element.is_main,
        )
    return contexts


def _is_same_container(left: Element, right: Element) -> bool:
    """Whether two boxes are one, or are siblings of one class, as the parts of a divided article are."""
    is_matching_sibling = left.tag == "div" and (left.parent, left.classes) == (
        right.parent,
        right.classes,
    )
    return left is right or (
        is_matching_sibling
        and any(word in left.classes.lower() for word in _CONTENT_KEYWORDS)
    )


def _trim_span(rows: list[_Row], start: int, stop: int, window: int) -> list[_Row]:
    """Return the rows from ``start`` to ``stop``, adjusting both boundaries.

    Within article markup, leading and trailing links are kept if there are too few to be a menu. Elsewhere, leading
    and trailing insets are dropped as notices, unless insets make up much of the text.
    """
    if rows[start].setting.is_article:
        before = rows[start - window : start]
        after = rows[stop : stop + window]
        start -= sum(row.setting is not None for row in before) % window
        return rows[
            start : stop + sum(row.setting is not None for row in after) % window
        ]
    span = rows[start:stop]
    body_indices = [
        i
        for i, row in enumerate(span)
        if row.length and (row.is_headline or not row.setting.is_inset)
    ]
    is_mostly_body = 2 * sum(span[i].length for i in body_indices) > sum(
        row.length for row in span
    )
    return (
        span[body_indices[0] : body_indices[-1] + 1]
        if is_mostly_body and not span[body_indices[-1]].is_headline
        else span
    )


def _weight(span: list[_Row]) -> int:
    return sum(row.length for row in span) * (
        _HEADLINE_FACTOR if any(row.is_headline for row in span) else 1
    )


def _score_span(span: list[_Row]) -> tuple[bool, bool, int]:
    """Return a span's ranking key: (is in the main region, has article markup and a headline, weight)."""
    context = span[0].setting
    is_titled_article = context.is_article and any(row.is_headline for row in span)
    return (
        context.is_main,
        is_titled_article,
        _weight(span) * (_HEADLINE_FACTOR if context.is_article else 1),
    )


def _find_body_containers(
    spans: list[list[_Row]], anchor: _LayoutContext
) -> set[Element]:
    """Find the body containers of an article that has no article markup, using unweighted text length.

    Siblings of the anchor's container are compared with that container, and all others with the longest one.
    """
    if anchor.is_article:
        return set()
    lengths = Counter()
    for span in spans:
        if span[0].setting.is_main == anchor.is_main:
            lengths[span[0].setting.box] += sum(row.length for row in span)
    anchor_length = sum(
        length
        for container, length in lengths.items()
        if _is_same_container(container, anchor.box)
    )
    max_length = max(anchor_length, *lengths.values())
    return {
        container
        for container, length in lengths.items()
        if length
        >= _COMPANION_SHARE
        * (anchor_length if container.parent is anchor.box.parent else max_length)
    }


def _is_competing_span(span: list[_Row], article: list[_Row]) -> bool:
    """Return whether a span in another container scores nearly as high as the article."""
    *flags, weight = _score_span(article)
    return _score_span(span) >= (*flags, _COMPANION_SHARE * weight)
