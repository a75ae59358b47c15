"""Tokenize HTML into a flat sequence of tags and word runs, tolerating malformed markup.

Each token's feature combines its kind with a zone determined by its enclosing elements. A *wrapper*
is an element whose name or attributes only hint at boilerplate: its words are retained, but in a
separate zone.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape


class Zone(IntEnum):
    """The page region that contains a token."""

    UNMARKED = 0  # on a page without article markup
    OUTSIDE = 1  # outside a marked article
    ARTICLE = 2
    DOUBTFUL_ARTICLE = (
        3  # in an article that is a wrapper itself, or has words only in wrappers
    )
    WRAPPED = 4  # in a wrapper, on a page without article markup
    BURIED = 5  # like WRAPPED, but in nested wrappers or one that suggests comments or teasers
    WRAPPED_OUTSIDE = 6  # in a wrapper outside a marked article
    WRAPPED_INSIDE = 7  # in a wrapper within an article
    FURNITURE = 8  # in boilerplate: navigation, a control or a hidden element
    INSERT = 9  # in boilerplate within the article


class TokenKind(IntEnum):
    """The token type. The first two are words and the rest are tags."""

    WORD = 0
    LINK_WORD = 1
    INLINE = 2
    LINK = 3
    PARAGRAPH = 4
    ITEM = 5
    BOX = 6


# HTML elements grouped by role.
_INLINE_TAGS = """abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
_PARAGRAPH_TAGS = "blockquote figcaption figure h1 h2 h3 h4 h5 h6 hr p pre".split()
_ITEM_TAGS = "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = "iframe noscript script style svg template textarea title".split()
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Boilerplate by HTML semantics. Text is dropped only from these and hidden or ignored elements.
_BOILERPLATE_TAGS = set("aside button dialog footer menu nav select".split())
_ARTICLE_ZONES = (Zone.ARTICLE, Zone.DOUBTFUL_ARTICLE, Zone.WRAPPED_INSIDE, Zone.INSERT)

# Tag names and class, id or role keywords that mark a wrapper. An article under a strong hint may
# be a teaser or a comment; under a weak hint it is a real article in a loosely named wrapper.
_STRONG_BOILERPLATE_HINTS = set(
    "aside comment comments footer nav related replies".split()
)
_WEAK_BOILERPLATE_HINTS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs button complementary consent
    contentinfo cookie cookies dialog form hidden menu modal navbar navigation newsletter notice
    popup promo select share sidebar social sponsor sponsored subscribe""".split()
)
_BOILERPLATE_HINTS_OUTSIDE_ARTICLES = {"header", "masthead"}

_KIND_BY_TAG = {
    "a": TokenKind.LINK,
    **dict.fromkeys(_INLINE_TAGS, TokenKind.INLINE),
    **dict.fromkeys(_PARAGRAPH_TAGS, TokenKind.PARAGRAPH),
    **dict.fromkeys(_ITEM_TAGS, TokenKind.ITEM),
}

# Every alternative also accepts end of input, which avoids backtracking and keeps the scan linear.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unseen>{"|".join(_IGNORED_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
    |<(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_QUALIFIED_NAME = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_ARTICLE_TAG = re.compile(r"<article[\s>]", re.IGNORECASE)


def feature(zone: Zone, kind: TokenKind) -> int:
    """Return the zero-based feature index of a (zone, kind) pair."""
    return zone * len(TokenKind) + kind


@dataclass
class TokenizedPage:
    """A page's text blocks and each token's feature, amount, block id and wrapper id.

    The amount is the word count, or 1 for a tag. Each block is a list of (wrapper id, text)
    fragments. Each wrapper is a (parent wrapper id, hints) pair; id 0 means no wrapper.
    """

    features: list[int] = field(default_factory=list)
    amounts: list[int] = field(default_factory=list)
    block_of: list[int] = field(default_factory=list)
    wrapper_of: list[int] = field(default_factory=list)
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])
    wrappers: list[tuple[int | None, frozenset[str]]] = field(
        default_factory=lambda: [(None, frozenset())]
    )

    def kin(self, wrapper_id: int) -> set[int]:
        """Return the ids of this wrapper, its siblings with the same hints, and its ancestors."""
        wrapper = self.wrappers[wrapper_id]
        related_ids = {i for i, other in enumerate(self.wrappers) if other == wrapper}
        while (wrapper_id := self.wrappers[wrapper_id][0]) is not None:
            related_ids.add(wrapper_id)
        return related_ids

    def block_text(self, block_id: int, wrapper_ids: Container[int] = (0,)) -> str:
        """Return a block's text in the given wrappers, with whitespace trimmed and collapsed."""
        return " ".join(
            "".join(
                text
                for wrapper_id, text in self.blocks[block_id]
                if wrapper_id in wrapper_ids
            ).split()
        )

    def text(self, start: int, end: int, wrapper_ids: Container[int] = (0,)) -> str:
        """Return the whole blocks that overlap a token range, separated by blank lines."""
        block_ids = (
            range(self.block_of[start], self.block_of[end - 1] + 1)
            if start < end
            else ()
        )
        return "\n\n".join(
            filter(
                None, (self.block_text(block_id, wrapper_ids) for block_id in block_ids)
            )
        )


def tokenize_page(html: str) -> TokenizedPage:
    """Tokenize a page, discarding comments, scripts, styles and titles."""
    parser = _PageParser(article_tag="article" if _ARTICLE_TAG.search(html) else "main")
    pos = 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        if match["slash"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["rest"])
    parser.add_text(html[pos:])

    page, zone_map = parser.page, {}
    if feature(Zone.ARTICLE, TokenKind.WORD) in page.features:
        zone_map = dict.fromkeys((Zone.WRAPPED, Zone.BURIED), Zone.WRAPPED_OUTSIDE)
        zone_map[Zone.UNMARKED] = Zone.OUTSIDE
    elif feature(Zone.DOUBTFUL_ARTICLE, TokenKind.WORD) not in page.features:
        zone_map = {Zone.WRAPPED_INSIDE: Zone.DOUBTFUL_ARTICLE}
    feature_map = {
        feature(old, kind): feature(new, kind)
        for old, new in zone_map.items()
        for kind in TokenKind
    }
    page.features = [
        feature_map.get(feature_id, feature_id) for feature_id in page.features
    ]
    return page


class _PageParser:
    """Parser that tracks open elements on a stack of (name, zone, allows article, wrapper id)."""

    def __init__(self, article_tag: str):
        self.page = TokenizedPage()
        self._article_tag = article_tag
        self._open = [("", Zone.UNMARKED, True, 0)]
        self._times_open: Counter[str] = Counter()

    def add_text(self, raw: str) -> None:
        if not raw:
            return
        # Replace numeric references too long for a code point, since they can make unescape raise.
        text = unescape(re.sub(r"&#\d{12,};?", "\ufffd", raw)) if "&" in raw else raw
        if n_words := len(text.split()):
            self._add(
                TokenKind.LINK_WORD if self._times_open["a"] else TokenKind.WORD,
                n_words,
            )
        if self._open[-1][1] < Zone.FURNITURE:
            self.page.blocks[-1].append((self._open[-1][3], text))

    def open(self, name: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(name, TokenKind.BOX)
        if kind >= TokenKind.PARAGRAPH:
            self._leave("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == name:
            self._leave(name)
        self._add(kind)
        if name == "br":
            self.page.blocks[-1].append((self._open[-1][3], " "))
        if name not in _VOID_TAGS:
            self._open.append((name, *self._enter(name, attributes)))
            self._times_open[name] += 1

    def close(self, name: str) -> None:
        self._leave(name)
        self._add(_KIND_BY_TAG.get(name, TokenKind.BOX))

    def _add(self, kind: TokenKind, amount: int = 1) -> None:
        page = self.page
        if kind >= TokenKind.PARAGRAPH and page.blocks[-1]:
            page.blocks.append([])
        page.features.append(feature(self._open[-1][1], kind))
        page.amounts.append(amount)
        page.block_of.append(len(page.blocks) - 1)
        page.wrapper_of.append(self._open[-1][3])

    def _leave(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        open_count = self._times_open[name]
        while open_count and self._times_open[name] == open_count:
            self._times_open[self._open.pop()[0]] -= 1

    def _enter(self, name: str, attributes: str) -> tuple[Zone, bool, int]:
        _, zone, allows_article, wrapper_id = self._open[-1]
        if name in ("html", "body"):
            return zone, allows_article, wrapper_id
        hints, is_hidden = _extract_element_hints(name, attributes)
        has_strong_hint = not hints.isdisjoint(_STRONG_BOILERPLATE_HINTS)
        if name == self._article_tag and allows_article:
            if has_strong_hint:
                return Zone.DOUBTFUL_ARTICLE, False, self._wrap(None, hints)
            return Zone.ARTICLE, False, 0
        in_article = zone in _ARTICLE_ZONES
        allows_article = allows_article and not has_strong_hint
        if name in _BOILERPLATE_TAGS or is_hidden or zone >= Zone.FURNITURE:
            return (
                Zone.INSERT if in_article else Zone.FURNITURE,
                allows_article,
                wrapper_id,
            )
        is_header = not in_article and not hints.isdisjoint(
            _BOILERPLATE_HINTS_OUTSIDE_ARTICLES
        )
        if (
            has_strong_hint
            or is_header
            or not hints.isdisjoint(_WEAK_BOILERPLATE_HINTS)
        ):
            outside_zone = (
                Zone.WRAPPED
                if zone == Zone.UNMARKED and not has_strong_hint
                else Zone.BURIED
            )
            zone = Zone.WRAPPED_INSIDE if in_article else outside_zone
            wrapper_id = self._wrap(wrapper_id, hints)
        return zone, allows_article, wrapper_id

    def _wrap(self, parent_id: int | None, hints: frozenset[str]) -> int:
        self.page.wrappers.append((parent_id, hints))
        return len(self.page.wrappers) - 1


@lru_cache(maxsize=1024)
def _extract_element_hints(name: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's hints (tag name and class/id/role keywords) and whether it is hidden."""
    hints, is_hidden = {name}, False
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key in ("class", "id", "role"):
            hints.update(re.findall("[a-z]+", _QUALIFIED_NAME.sub("", value)))
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    return frozenset(hints), is_hidden
