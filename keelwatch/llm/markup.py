"""Single-pass, linear-time HTML stripping that tolerates malformed markup.

Produces one :class:`Line` per text block and discards scripts, styles, comments and form controls. Each line references
its element, and each element has flags derived from its tag and attributes.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for page layout rather than text structure.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main nav td".split()
)

_BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre "
        "section summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Tags, roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "related replies reply respond share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
# A class with one of these prefixes, like "has-sidebar", is a modifier and does not identify the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|[!?][^>]*+>?"  # a declaration
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",  # a tag
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element. Its counts include its descendants, and its flags take its ancestors into account."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    is_main: bool = False
    is_link: bool = False
    is_muted: bool = False
    n_lines: int = 0
    n_chars: int = 0
    holds_landmark: bool = False
    holds_article: bool = False


@dataclass
class Line:
    """A text block with its non-link character count, link count and enclosing block element."""

    text: str
    own_chars: int
    n_links: int
    element: Element


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements, both in document order, with parents before children."""
    parser = _PageParser()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            parser.add_text(text)
        if tag == "br":
            parser.add_break()
        elif is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_line()
    for element in reversed(parser.blocks[1:]):
        element.parent.n_lines += element.n_lines
        element.parent.n_chars += element.n_chars
        element.parent.holds_landmark |= element.holds_landmark
        element.parent.holds_article |= element.holds_article or (
            element.tag == "article" and element.holds_landmark
        )
    return parser.lines, parser.blocks


class _PageParser:
    """Tracks the stack of open elements and buffers the text of the current line."""

    def __init__(self) -> None:
        root = Element("", None)
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._links = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.is_muted:
            text = html.unescape(
                _OVERLONG_CHAR_REF.sub(r"&#\1", raw_text)
                if "&#" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += len(" ".join(text.split())) if element.is_link else 0
            self._after_break &= text.isspace()

    def add_break(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self.end_line()
        self._parts.append(" ")
        self._after_break = True

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open_blocks[-1]
            self.lines.append(
                Line(text, max(len(text) - self._link_chars, 0), self._links, element)
            )
            element.n_lines += 1
            element.n_chars += self.lines[-1].own_chars
        self._parts, self._link_chars, self._links, self._after_break = [], 0, 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while self._open_blocks[-1].tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self.close(self._open_blocks[-1].tag)
        elif self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(tag)
        if tag in _VOID_TAGS or f" {attributes}".endswith(('"/', "'/", " /")):
            return
        element = _build_element(tag, attributes, self._open_blocks[-1], self._open[-1])
        self._open.append(element)
        self._open_tags[tag] += 1
        self._links += tag == "a"
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its unclosed descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()
            if element.tag == tag:
                break


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each tag. The name is empty for comments."""
    pos = 0
    while match := _TAG.search(page, pos):
        slash, name, attributes = match.groups("")
        text = page[pos : match.start()]
        name = name.lower()
        pos = match.end()
        if name in _RAW_TEXT_END_PATTERNS and not slash:
            end_match = (
                match
                if attributes.endswith("/") and name != "script"
                else _RAW_TEXT_END_PATTERNS[name].search(page, pos)
            )
            name = ""
            pos = max(pos, end_match.start()) if end_match else len(page)
        yield text, bool(slash), name, attributes
    yield page[pos:], False, "", ""


def _build_element(
    tag: str, raw_attributes: str, parent_block: Element, parent: Element
) -> Element:
    """Build the element for a start tag inside ``parent``, whose nearest enclosing block is ``parent_block``."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    tokenized_names = [
        _NAME_WORD.findall(name)
        for key in ("class", "id")
        for name in attributes.get(key, "").split()
    ]
    keywords = {
        word.lower()
        for tokens in tokenized_names
        if tokens and tokens[0].lower() not in _QUALIFIERS
        for word in tokens
    }
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    # A heading's id repeats its text, and classes on inline elements are mostly for styling.
    has_boilerplate_keyword = tag not in HEADING_TAGS and not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS if tag in _BLOCK_TAGS else _AD_KEYWORDS
    )
    is_boilerplate = (
        is_hidden
        or has_boilerplate_keyword
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    )
    is_main = "main" in (tag, role)
    return Element(
        tag,
        parent_block,
        classes=attributes.get("class", ""),
        is_furniture=is_boilerplate,
        is_header=not is_hidden
        and (tag == "header" or keywords & _BOILERPLATE_KEYWORDS == {"header"}),
        is_article=tag in LAYOUT_TAGS
        and ("article" in (tag, role) or not keywords.isdisjoint(_ARTICLE_KEYWORDS)),
        is_main=is_main,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_muted=parent.is_muted or (is_boilerplate and tag not in _BLOCK_TAGS),
        holds_landmark=is_main or tag == "h1",
    )
