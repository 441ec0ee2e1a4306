"""Tokenize an HTML page into tags and text runs, each classified by kind so that it can be weighted."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from reelyard.functions.markup import unescape


class TokenKind(IntEnum):
    WORD = 0
    LINK_WORD = 1
    TITLE_WORD = 2
    # A word before the title, or outside the title's scope.
    WORD_APART_FROM_TITLE = 3
    INLINE_TAG = 4
    LINK_TAG = 5
    TEXT_BLOCK_TAG = 6
    # A box is a leaf container holding only text. A wrapper is a container with nested blocks.
    BOX_TAG = 7
    TAG_BETWEEN_LIKE_BOXES = 8
    WRAPPER_TAG = 9
    # Boilerplate: an entire element that the markup identifies as a menu, ad, comment or similar.
    FURNITURE = 10


class Zone(IntEnum):
    """The page region that a token belongs to, according to the markup."""

    UNMARKED = 0
    IN_ARTICLE = 1
    OUTSIDE = 2


# Standard HTML element names, grouped by their role in text extraction.
_NON_TEXT_ELEMENTS = (
    "script|style|textarea|title|noscript|template|iframe|noframes|noembed"
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary ul".split()
)
_TABLE_PARTS = frozenset("table tbody td tfoot th thead tr".split())
_CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main menu nav section".split()
)
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BLOCKS = _TEXT_BLOCKS | _TABLE_PARTS | _CONTAINERS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}

# Keywords commonly found in an element's class, id or role attribute.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar widget""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())

# Values of _Element.purpose. _FURNITURE denotes boilerplate.
_PLAIN, _ARTICLE, _MAIN, _NAMED_ARTICLE, _HEADER, _FURNITURE = range(6)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_NON_TEXT_ELEMENTS})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MIN_MENU_LINKS = 3


@dataclass(frozen=True)
class TokenizedPage:
    """Token ``i`` has text ``texts[i]`` and ``counts[i]`` occurrences of feature ``zone * len(TokenKind) + kind``."""

    texts: list[str]
    features: np.ndarray
    counts: np.ndarray

    def text(self, start: int, end: int) -> str:
        """Return the text of a token range, with words and blocks separated by single spaces."""
        return " ".join("".join(self.texts[start:end]).split())


@dataclass(slots=True)
class _Element:
    name: str
    attributes: str
    purpose: int
    start: int
    end: int = 0
    holds_blocks: bool = False


def tokenize_page(markup: str, use_hints: bool = True) -> TokenizedPage:
    """Tokenize a page, tolerating malformed HTML. If ``use_hints`` is false, all containers are treated as generic."""
    tokenizer = _PageTokenizer(use_hints)
    position = 0
    for match in _MARKUP.finditer(markup):
        tokenizer.add_text(markup[position : match.start()])
        position = match.end()
        if name := match[3]:
            if match[2]:
                tokenizer.close(name.lower())
            else:
                tokenizer.open(name.lower(), match[4])
    tokenizer.add_text(markup[position:])
    return tokenizer.finish()


def _classify_element(name: str, attributes: str) -> int:
    if name in ("html", "body"):
        return _PLAIN
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    )
    keywords = {part.lower() for part in _NAME_PART.findall(hint_text)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    # Ignore keywords on headings: their id is usually a slug of the text and does not indicate their purpose.
    if (
        is_hidden
        or name in _BOILERPLATE_ELEMENTS
        or (keywords & _BOILERPLATE_WORDS and not re.fullmatch(r"h\d", name))
    ):
        return _FURNITURE
    if name not in _CONTAINERS and name != "td":
        return _PLAIN
    if name == "header" or keywords & _HEADER_WORDS:
        return _HEADER
    if name == "article":
        return _ARTICLE
    if name == "main" or attrs.get("role") == "main":
        return _MAIN
    return _NAMED_ARTICLE if keywords & _ARTICLE_WORDS else _PLAIN


class _PageTokenizer:
    """Collects a page's tokens and element spans, then uses the spans to classify the tokens."""

    def __init__(self, use_hints: bool):
        self._use_hints = use_hints
        self._tokens: list[tuple[str, int, int]] = []
        self._open: list[_Element] = []
        self._closed: list[_Element] = []
        self._depths = Counter()

    def add_text(self, text: str) -> None:
        if text:
            text = unescape(text)
            kind = (
                TokenKind.TITLE_WORD
                if self._depths["h1"]
                else TokenKind.LINK_WORD if self._depths["a"] else TokenKind.WORD
            )
            self._tokens.append((text, kind, len(text.split())))

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCKS and name != "br"
        if is_block and self._depths["p"]:
            self._end("p")
        if self._open and self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._end(self._open[-1].name)
        if is_block and self._open:
            self._open[-1].holds_blocks = True
        has_hint = attributes or name in _CONTAINERS or name in _BOILERPLATE_ELEMENTS
        purpose = (
            _classify_element(name, attributes)
            if has_hint and self._use_hints
            else _PLAIN
        )
        is_self_closing = name in _VOID_ELEMENTS or (
            name == "svg" and attributes.endswith("/")
        )
        if not is_self_closing and (is_block or purpose or name == "a"):
            self._open.append(_Element(name, attributes, purpose, len(self._tokens)))
            self._depths[name] += 1
        self._add_tag(name)

    def close(self, name: str) -> None:
        if self._depths[name]:
            self._end(name)
        else:
            self._add_tag(name)

    def _add_tag(self, name: str) -> None:
        if name in _BLOCKS:
            self._tokens.append((" ", TokenKind.TEXT_BLOCK_TAG, 1))
        else:
            self._tokens.append(
                ("", TokenKind.LINK_TAG if name == "a" else TokenKind.INLINE_TAG, 1)
            )

    def _end(self, name: str) -> _Element:
        """Close the innermost open ``name`` element and its unclosed descendants, emitting an end tag for each."""
        while True:
            element = self._open.pop()
            self._add_tag(element.name)
            element.end = len(self._tokens)
            self._depths[element.name] -= 1
            self._closed.append(element)
            if element.name == name:
                return element

    def finish(self) -> TokenizedPage:
        while self._open:
            self._end(self._open[-1].name)
        texts, kinds, counts = zip(*self._tokens, ("", TokenKind.WORD, 0))
        texts = list(texts)
        kinds = np.array(kinds)
        counts = np.array(counts)
        _mark_containers(self._closed, kinds)
        for element in _find_boilerplate(self._closed, kinds, counts):
            start, end = element.start, element.end
            texts[start + 1 : end] = [""] * (end - start - 1)
            kinds[start:end], counts[start + 1 : end] = TokenKind.FURNITURE, 0
        zones = _assign_zones(self._closed, kinds, counts)
        _mark_outside_title_scope(self._closed, kinds, counts)
        return TokenizedPage(texts, zones * len(TokenKind) + kinds, counts)


def _running(kinds: np.ndarray, counts: np.ndarray, kind: TokenKind) -> list[int]:
    """Return prefix sums of the counts for ``kind``, where entry ``i`` is the total before token ``i``."""
    return [0, *np.cumsum(counts * (kinds == kind.value)).tolist()]


def _mark_containers(elements: list[_Element], kinds: np.ndarray) -> None:
    previous_box = None
    for element in elements:
        if element.name in _CONTAINERS or (
            element.name == "td" and element.holds_blocks
        ):
            kinds[element.start] = kinds[element.end - 1] = (
                TokenKind.WRAPPER_TAG if element.holds_blocks else TokenKind.BOX_TAG
            )
            if not element.holds_blocks:
                is_same_tag = previous_box and (
                    previous_box.name,
                    previous_box.attributes,
                ) == (element.name, element.attributes)
                if is_same_tag and element.start - previous_box.end <= 1:
                    kinds[[previous_box.end - 1, element.start]] = (
                        TokenKind.TAG_BETWEEN_LIKE_BOXES
                    )
                previous_box = element


def _find_boilerplate(
    elements: list[_Element], kinds: np.ndarray, counts: np.ndarray
) -> list[_Element]:
    """Return the outermost boilerplate elements: those identified by markup hints, and link-only blocks."""
    cum_words, cum_titles, cum_links = (
        _running(kinds, counts, kind)
        for kind in (TokenKind.WORD, TokenKind.TITLE_WORD, TokenKind.LINK_TAG)
    )
    main_start = next(
        (element.start for element in elements if element.purpose == _MAIN), -1
    )
    boilerplate = []
    boilerplate_end = 0
    article_end = 0
    for element in sorted(elements, key=lambda element: element.start):
        start, end = element.start, element.end
        if start < boilerplate_end:
            continue
        word_count = cum_words[end] - cum_words[start]
        has_title = cum_titles[end] > cum_titles[start]
        if element.purpose == _HEADER:
            is_boilerplate = not (has_title and start < article_end)
        elif element.purpose == _FURNITURE:
            # A form or a misnamed wrapper may contain the whole page.
            is_boilerplate = not (has_title and 2 * word_count > cum_words[-1])
        else:
            is_menu = (
                not word_count
                and not has_title
                and cum_links[end] - cum_links[start] >= 2 * _MIN_MENU_LINKS
            )
            is_boilerplate = is_menu and element.name != "p"
            article_end = max(article_end, end if element.purpose else 0)
        if is_boilerplate and not start < main_start < end:
            boilerplate.append(element)
            boilerplate_end = end
    return boilerplate


def _mark_outside_title_scope(
    elements: list[_Element], kinds: np.ndarray, counts: np.ndarray
) -> None:
    """Mark words outside the title's scope.

    The scope runs from the title to the end of the nearest ancestor that gives it at least 20% of the page's words.
    """
    title_indices = np.flatnonzero((kinds == TokenKind.TITLE_WORD) & (counts > 0))
    if not len(title_indices):
        return
    cum_words = _running(kinds, counts, TokenKind.WORD)
    first = title_indices[0]
    last = title_indices[-1]
    ancestors = (
        element for element in elements if element.start < first and last < element.end
    )
    end = next(
        (
            element.end
            for element in ancestors
            if 5 * (cum_words[element.end] - cum_words[first]) >= cum_words[-1]
        ),
        len(kinds),
    )
    for out_of_scope in (kinds[:first], kinds[end:]):
        out_of_scope[out_of_scope == TokenKind.WORD] = TokenKind.WORD_APART_FROM_TITLE


def _assign_zones(
    elements: list[_Element], kinds: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Assign token zones from the largest element of each purpose, unless it is small enough to be a teaser."""
    cum_words = _running(kinds, counts, TokenKind.WORD)
    cum_titles = _running(kinds, counts, TokenKind.TITLE_WORD)
    zones = np.full(len(kinds), Zone.UNMARKED.value)
    for purpose in (_MAIN, _NAMED_ARTICLE, _ARTICLE):
        candidates = [
            element
            for element in elements
            if element.purpose == purpose
            and kinds[element.start] != TokenKind.FURNITURE
        ]
        if not candidates:
            continue
        largest = max(
            candidates,
            key=lambda element: (
                cum_words[element.end] - cum_words[element.start],
                -element.start,
            ),
        )
        start, end = largest.start, largest.end
        if 3 * (cum_words[end] - cum_words[start]) >= cum_words[-1] or (
            purpose != _NAMED_ARTICLE and cum_titles[end] > cum_titles[start]
        ):
            if purpose != _NAMED_ARTICLE:
                zones[:] = Zone.OUTSIDE
            zones[start:end] = Zone.UNMARKED if purpose == _MAIN else Zone.IN_ARTICLE
    return zones
