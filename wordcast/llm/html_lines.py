"""Parse an HTML page into one line per block of visible text.

No visible text is dropped at this stage. Each line keeps structural hints from the markup, such as
whether it is inside a footer or an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import takewhile

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_CONTAINER_TAGS = frozenset("article div main section table".split())
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "reply replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A container labelled only with these keywords holds the main content.
_CONTENT_KEYWORDS = frozenset("article content main".split())
# Tokens after these words describe what an element has or lacks, not what it is ("has-sidebar").
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

# Text weights for a label that consists only of boilerplate keywords ("comments"), ends with one
# ("user-comments"), or merely contains one ("comments-open").
_PLAIN_NAME = 0.02
_LIKELY_NAME = 0.15
_DOUBTFUL_NAME = 0.35

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?![^\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ContentHint(IntEnum):
    """How strongly an element's tag, class, id or role indicates main content."""

    NONE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False, slots=True)
class BoilerplateHint:
    """The text `weight` of a likely boilerplate element, linked to the enclosing `outer` hint."""

    weight: float
    outer: BoilerplateHint | None


@dataclass(eq=False, slots=True)
class Container:
    """A layout element. Within `main` or `article`, only a nested `article` starts a new one."""

    parent: Container | None
    name: str
    classes: str


@dataclass(frozen=True, slots=True)
class Line:
    """A block of text with the length of each of its links and its structural context.

    `prose` is the enclosing paragraph, heading or list tag, or empty if there is none. `box` is
    the enclosing container, `mark` the content hint and `furniture` the boilerplate hint.
    """

    text: str
    link_chars: list[int]
    prose: str
    box: Container
    mark: ContentHint
    furniture: BoilerplateHint | None

    @property
    def is_heading(self) -> bool:
        """Whether the line is a heading of any level."""
        return self.prose in _HEADING_TAGS


@dataclass(slots=True)
class _Element:
    name: str
    box: Container
    parent: _Element | None = None
    furniture: BoilerplateHint | None = None
    mark: ContentHint = ContentHint.NONE
    prose: str = ""
    in_link: bool = False
    hidden: bool = False


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, tolerating unclosed and unmatched tags."""
    parser, offset = _PageParser(), 0
    for tag in _MARKUP_RE.finditer(html):
        parser.add_text(html[offset : tag.start()])
        offset = tag.end()
        if tag["name"] and tag["end"]:
            parser.close(tag["name"].lower())
        elif tag["name"]:
            parser.open(tag["name"].lower(), tag["attributes"])
    parser.add_text(html[offset:])
    return [line for block in parser.blocks for line in _lines(block)]


class _PageParser:
    """Track the stack of open elements and collect text fragments with their parent elements."""

    def __init__(self) -> None:
        self.blocks: list[list[tuple[str, _Element]]] = [[]]
        self._current = _Element("", Container(None, "", ""))
        self._n_open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text))
        if text and not self._current.hidden:
            self.blocks[-1].append((text, self._current))

    def open(self, name: str, attributes: str) -> None:
        self._break_at(name)
        if name in _BLOCK_TAGS and name != "br":
            self._pop("p")
        if name in _SIBLING_CLOSED_TAGS and self._current.name == name:
            self._pop(name)
        if name not in _VOID_TAGS and not f" {attributes}".endswith(('"/', "'/", " /")):
            self._current = _create_child_element(self._current, name, attributes)
            self._n_open[name] += 1

    def close(self, name: str) -> None:
        self._break_at(name)
        self._pop(name)

    def _break_at(self, name: str) -> None:
        if name in _BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])

    def _pop(self, name: str) -> None:
        target_count = self._n_open[name] - 1
        while 0 <= target_count < self._n_open[name]:
            self._n_open[self._current.name] -= 1
            self._current = self._current.parent


def _create_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    weight, content_hint, classes, hidden = _extract_element_hints(
        name, attributes, parent.mark > ContentHint.NONE
    )
    boilerplate_hint = None if name == "main" else parent.furniture
    if weight < 1 and parent.prose != "pre":
        boilerplate_hint = BoilerplateHint(weight, boilerplate_hint)
    starts_container = (
        name in _CONTAINER_TAGS
        and parent.box.name not in ("article", "main")
        or name == "article"
    )
    return _Element(
        name,
        Container(parent.box, name, classes) if starts_container else parent.box,
        parent,
        boilerplate_hint,
        mark=max(parent.mark, content_hint),
        prose=name if name in _PROSE_TAGS else parent.prose,
        in_link=parent.in_link or name == "a" and "href" in attributes.lower(),
        hidden=parent.hidden and name != "main" or hidden or name in _CONTROL_TAGS,
    )


@lru_cache(maxsize=256)
def _extract_element_hints(
    name: str, attributes: str, in_content: bool
) -> tuple[float, ContentHint, str, bool]:
    """Return an element's text weight, content hint, classes and whether it is hidden."""
    if name in ("html", "body"):
        return 1.0, ContentHint.NONE, "", False
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }
    labels = [
        (key, _tokenize_label(label))
        for key in ("class", "id", "role")
        for label in attrs.get(key, "").split()
    ]
    weights = [_compute_label_weight(name, *label, in_content) for label in labels]
    if name in _BOILERPLATE_TAGS or name == "header" and not in_content:
        weights.append(_PLAIN_NAME)
    elif name == "form":
        weights.append(_LIKELY_NAME)

    tokens = {token for _, label in labels for token in label}
    has_main_label = (
        name in _CONTAINER_TAGS
        and tokens & {"article", "main"}
        and tokens <= _CONTENT_KEYWORDS
    )
    content_hint = (
        ContentHint.MAIN if name == "main" or has_main_label else ContentHint.NONE
    )
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return (
        min(weights, default=1.0),
        ContentHint.ARTICLE if name == "article" else content_hint,
        attrs.get("class", ""),
        hidden or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", ""))),
    )


def _tokenize_label(label: str) -> list[str]:
    tokens = map(str.lower, _NAME_WORD_RE.findall(label))
    return list(takewhile(lambda token: token not in _QUALIFIER_WORDS, tokens))


def _compute_label_weight(
    name: str, attr_name: str, tokens: list[str], in_content: bool
) -> float:
    """Weigh one class, id or role. Headings and the ids of sections are named for their topic."""
    hits = [
        t in _BOILERPLATE_KEYWORDS or t == "header" and not in_content
        for t in tokens
        if t != name
    ]
    if hits and all(hits):
        return _PLAIN_NAME
    if not any(hits) or name in _HEADING_TAGS or name not in _BLOCK_TAGS:
        return 1.0
    if hits[-1]:
        return _LIKELY_NAME
    return 1.0 if (name, attr_name) == ("section", "id") else _DOUBTFUL_NAME


def _lines(block: list[tuple[str, _Element]]) -> Iterator[Line]:
    """Yield a block as one line, and each piece of inline furniture in it as a line of its own."""
    fragments_by_hint: dict[BoilerplateHint | None, list[tuple[str, _Element]]] = {}
    for fragment in block:
        fragments_by_hint.setdefault(fragment[1].furniture, []).append(fragment)
    for boilerplate_hint, fragments in fragments_by_hint.items():
        if first := next(
            (element for text, element in fragments if not text.isspace()), None
        ):
            words = "".join(text for text, _ in fragments).split()
            link_chars = [
                len(text.strip()) for text, element in fragments if element.in_link
            ]
            yield Line(
                " ".join(words),
                link_chars,
                first.prose,
                first.box,
                first.mark,
                boilerplate_hint,
            )
