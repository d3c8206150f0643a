"""Tokenize a web page into tags and text runs, each with the feature used to score it.

A feature combines a token's kind (a tag name, ``words`` or ``linked words``) with one of five
zones. The parser makes a single pass, tolerates unclosed and unmatched tags, and runs in linear
time on any input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

WORDS, LINKED_WORDS = "words", "linked words"

# Zones derived from markup: boilerplate, the article, and everything outside the article.
FURNITURE = "furniture"
ARTICLE = "article"
OUTSIDE = "outside"
# Fallback zones for pages that declare no article: the element with the most prose is dense.
DENSE, SPARSE = "dense", "sparse"

# HTML tags grouped by how the parser treats them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
CONTAINER_TAGS = frozenset(
    "article body div figure header main section table td th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


class Token(NamedTuple):
    """A tag or a text run. Character references in ``text`` are not yet decoded."""

    kind: str
    within: "_Element"
    text: str = ""
    words: int = 0


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    is_furniture: bool = False
    is_linked: bool = False
    in_article: bool = False
    # Main-content priority: 2 for <article>, 1 for <main> or role="main".
    claim: int = 0
    words: int = 0
    prose: int = 0
    has_headline: bool = False
    zone: str = SPARSE


class Page:
    """An HTML page parsed into ``tokens``. Comments, scripts and styles are skipped."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self._elements = [_Element("", None)]
        self._current = self._elements[0]
        self._open: Counter[str] = Counter()
        leading_text, *parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(leading_text)
        for is_end_tag, name, attributes, text in zip(
            *(parts[i::5] for i in range(1, 5))
        ):
            if is_end_tag:
                self._end(name.lower())
            elif name:
                self._begin(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._settle_furniture()
        self._claim = max(
            e.claim * (e.words > 0 and not e.is_furniture) for e in self._elements
        )

    @property
    def declares_article(self) -> bool:
        """Whether the markup explicitly identifies the main content."""
        return self._claim > 0

    def zones(self, trust_markup: bool = True) -> list[str]:
        """Return each token's zone, ignoring any declared article if ``trust_markup`` is false."""
        if trust_markup and self.declares_article:
            inner, outer = ARTICLE, OUTSIDE
            content_roots = {
                element for element in self._elements if element.claim == self._claim
            }
        else:
            inner = DENSE
            outer = SPARSE
            content_roots = {max(self._elements, key=_text_density)}
        for element in self._elements:
            is_inner = (
                element in content_roots
                or element.parent
                and element.parent.zone == inner
            )
            element.zone = (
                FURNITURE if element.is_furniture else inner if is_inner else outer
            )
        return [token.within.zone for token in self.tokens]

    def blocks(self, selected: list[bool]) -> list[tuple[str, list[int]]]:
        """Return each block's text, built from its ``selected`` runs, and their token indices."""
        blocks, indices = [], []
        for index, token in enumerate([*self.tokens, Token("div", self._current)]):
            if token.text and selected[index]:
                indices.append(index)
            elif indices and not token.text and token.kind not in INLINE_TAGS:
                if text := " ".join(
                    "".join(
                        _decode_entities(self.tokens[i].text) for i in indices
                    ).split()
                ):
                    blocks.append((text, indices))
                indices = []
        return blocks

    def _add_text(self, text: str) -> None:
        parent, n_words = self._current, len(text.split())
        parent.words += n_words
        parent.prose += 0 if parent.is_linked else n_words
        self.tokens.append(
            Token(LINKED_WORDS if parent.is_linked else WORDS, parent, text, n_words)
        )

    def _begin(self, name: str, attributes: str) -> None:
        if (
            name not in INLINE_TAGS
            and name not in _VOID_TAGS
            and name not in ("button", "label", "select")
        ):
            self._close("p")
        if (
            name == "a"
            or name == self._current.name
            and name in ("li", "dd", "dt", "td", "tr")
        ):
            self._close(name)
        parent = self._current
        self._add_tag(name)
        if name in _VOID_TAGS or name not in INLINE_TAGS and attributes.endswith("/"):
            return
        element = _Element(
            name, parent, name in _BOILERPLATE_TAGS, parent.is_linked or name == "a"
        )
        _apply_attribute_hints(element, attributes)
        self._elements.append(element)
        self._current = element
        self._open[name] += 1

    def _end(self, name: str) -> None:
        self._close(name)
        self._add_tag(name)

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        while self._open.get(name):
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            if closed.name == name:
                break

    def _add_tag(self, name: str) -> None:
        is_known = (
            name in INLINE_TAGS or name in TEXT_BLOCK_TAGS or name in CONTAINER_TAGS
        )
        self.tokens.append(Token(name if is_known else "other", self._current))

    def _settle_furniture(self) -> None:
        """Roll up word counts and propagate boilerplate flags to descendants.

        An element that contains the headline and most of the words is a page wrapper, even if its
        class or id suggests boilerplate.
        """
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.words += element.words
            element.parent.has_headline |= element.has_headline
            if not element.is_furniture and (
                element.name in TEXT_BLOCK_TAGS or element.name in INLINE_TAGS
            ):
                element.parent.prose += element.prose
        for element in descendants:
            wraps_page = element.has_headline and (
                element.claim or 2 * element.words > root.words
            )
            if (
                element.is_furniture
                and wraps_page
                and element.name not in ("header", "nav")
            ):
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture


def _apply_attribute_hints(element: _Element, attributes: str) -> None:
    name = element.name
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    # Ignore a heading's id: it repeats the heading text and says nothing about its role.
    keys = (
        ("class", "role")
        if name in TEXT_BLOCK_TAGS and name[0] == "h"
        else ("class", "id", "role")
    )
    hint_text = " ".join(attrs.get(key, "") for key in keys) if attrs else ""
    hints = _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_WORD.findall(hint_text))
    )
    is_main = name == "main" or attrs.get("role", "").strip("\"'") == "main"
    element.claim = 2 if name == "article" else int(is_main)
    element.in_article = element.parent.in_article or element.claim > 0
    element.has_headline = name == "h1" or is_main
    if element.parent.in_article:
        # A header inside an article contains the headline, so it is not boilerplate.
        hints, element.is_furniture = (
            hints - {"header"},
            element.is_furniture and name != "header",
        )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    element.is_furniture |= bool(hints or is_hidden) and name not in (
        "html",
        "body",
        "main",
    )


def _text_density(element: _Element) -> int:
    """Score an element by the word count of its own paragraphs, boosted near the headline."""
    headline_boost = element.has_headline + bool(
        element.parent and element.parent.has_headline
    )
    return 0 if element.is_furniture else element.prose * 2**headline_boost


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits; they are not code points anyway.
    return (
        unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
