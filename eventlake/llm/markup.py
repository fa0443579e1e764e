"""Split HTML into blocks of visible text, each annotated with features of its enclosing markup.

Pages are rarely well-formed, so the parser makes one lenient pass over the tags and builds no DOM.
"""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

# Page zones inferred from the enclosing markup: boilerplate, unmarked, main content, article body.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

BLOCK_SCHEMA = "struct<text: string, element: long, zone: int, link_share: double>"

# Tags, roles and class name keywords, grouped by how they affect parsing and zone classification.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</(?P=raw)[^>]*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?
    | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Skip class names such as "has-sidebar" and "tag-social", which describe the page as a whole.
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")
# Python rejects integers with thousands of digits, and no valid code point needs that many.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Attributes can embed entire files, so long tags bypass the cache to bound its memory use.
_MAX_CACHED_TAG_LENGTH = 200
_MAX_CACHED_TAGS = 16_384


class Block(NamedTuple):
    """Text between two block-level tags. ``element`` is a checksum of its enclosing tag path."""

    text: str
    element: int
    zone: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    zone: int


def _classify_zone(tag: str, attribute_text: str, outer: int) -> int:
    matches = _ATTRIBUTE.findall(attribute_text.lower())
    attributes = {name: "".join(value) for name, *value in matches}
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = set(_NAME_WORD.findall(names)) if tag not in ("html", "body") else set()
    if tag == "main":
        return max(outer, MAIN)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    is_site_header = (
        outer == UNMARKED
        and "header" in {tag, *words}
        and not words & _CONTENT_KEYWORDS
    )
    has_boilerplate_marker = tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS
    if outer == FURNITURE or is_hidden or is_site_header or has_boilerplate_marker:
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return max(outer, MAIN) if words & _CONTENT_KEYWORDS else outer


def _make_child_element(outer: _Element, tag: str, attribute_text: str) -> _Element:
    path = outer.path if tag in _INLINE_TAGS else zlib.crc32(tag.encode(), outer.path)
    return _Element(tag, path, _classify_zone(tag, attribute_text, outer.zone))


class _OpenElements:
    """Stack of open elements at the current parse position, outermost first."""

    def __init__(self, cached_child: Callable[..., _Element]) -> None:
        self.cached_child = cached_child
        self.stack = [_Element("", 0, UNMARKED)]
        self.counts: defaultdict[str, int] = defaultdict(int)

    def open(self, tag: str, attribute_text: str) -> None:
        if self.counts["p"] and tag not in _INLINE_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.close(tag)
        outer = self.stack[-1]
        # Ignore attributes inside code, where syntax highlighters use classes such as "comment".
        attribute_text = (
            "" if self.counts["pre"] or self.counts["code"] else attribute_text
        )
        is_cacheable = (
            len(outer.tag) + len(tag) + len(attribute_text) <= _MAX_CACHED_TAG_LENGTH
        )
        self.stack.append(
            (self.cached_child if is_cacheable else _make_child_element)(
                outer, tag, attribute_text
            )
        )
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self.counts[tag]:
            closed_tag = self.stack.pop().tag
            self.counts[closed_tag] -= 1


def extract_text_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty blocks in page order, with HTML entities decoded and whitespace collapsed."""
    return make_block_extractor()(page)


def make_block_extractor() -> Callable[[str], Iterator[Block]]:
    """Return a version of ``extract_text_blocks`` that caches tag classification across pages."""
    return partial(_iter_text_blocks, lru_cache(_MAX_CACHED_TAGS)(_make_child_element))


def _iter_text_blocks(
    cached_child: Callable[..., _Element], page: str
) -> Iterator[Block]:
    elements = _OpenElements(cached_child)
    stack, counts = elements.stack, elements.counts
    fragments: list[str] = []
    container, link_chars = stack[-1], 0
    for _, end_slash, tag, attribute_text, text in map(
        re.Match.groups, _TOKEN.finditer(page)
    ):
        tag = tag and tag.lower()
        if fragments and (
            stack[-1].zone != container.zone
            if text
            else tag and tag not in _INLINE_TAGS
        ):
            yield from _build_block(fragments, container, link_chars)
            fragments, link_chars = [], 0
        if text:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
            if counts["a"]:
                link_chars += len(text.strip())
            fragments.append(text)
            container = stack[-1]
        elif end_slash:
            elements.close(tag)
        elif (
            tag and tag not in _VOID_TAGS and not attribute_text.endswith(('"/', " /"))
        ):
            elements.open(tag, attribute_text)
    yield from _build_block(fragments, container, link_chars)


def _build_block(
    fragments: list[str], container: _Element, link_chars: int
) -> list[Block]:
    text = "".join(fragments).strip()
    # The ASCII space is the only printable whitespace, so isprintable() detects all other kinds.
    if not text.isprintable() or "  " in text:
        text = " ".join(text.split())
    return (
        [Block(text, container.path, container.zone, link_chars / len(text))]
        if text
        else []
    )
