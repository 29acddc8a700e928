"""Tokenize a web page into words and block tags, tolerating malformed HTML."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# HTML element names and ARIA roles, grouped by layout behavior or purpose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CITING_TAGS = frozenset("blockquote figure h1 pre th".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class and ID keywords that identify the boilerplate around an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# These are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Zone(IntEnum):
    """Page region indicated by the markup, ordered from least to most likely to be the article."""

    CHROME = 0
    ARTICLE_HEADER = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Paragraph(NamedTuple):
    """The token range ``[start, end)`` of a paragraph, and the ID of the element containing it and its siblings.

    ``setting`` is a hash of its markup context: the enclosing block tags and the class of the innermost. ``cited``
    is true if one of those tags marks content that articles may legitimately share, such as a title, a quotation
    or a code listing.
    """

    start: int
    end: int
    zone: int
    container: int
    mostly_links: bool
    setting: int
    cited: bool


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block_tag: str
    container: int
    path: int = 0
    setting: int = 0
    cited: bool = False


@lru_cache(maxsize=4096)
def _hash_path_and_context(tag: str, attributes: str, around: int) -> tuple[int, int]:
    # Ignore digits in class names, as in "post-17", since they vary between pages of the same template.
    class_names = re.findall(
        "[a-z]+", dict(_ATTRIBUTE_PATTERN.findall(attributes.lower())).get("class", "")
    )
    path_hash = crc32(f"<{tag}>".encode(), around)
    return path_hash, crc32(" ".join(class_names).encode(), path_hash) >> 1


@lru_cache(maxsize=4096)
def _classify_zone(tag: str, attributes: str, around: Zone) -> Zone:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # A class such as "has-sidebar" describes the layout, not the element.
    labels = re.sub(
        r"\b(?:has|with|no)[-_]\S+",
        " ",
        f"{attrs.get('class', '')} {attrs.get('id', '')}",
    )
    keywords = set(re.findall("[a-z]+", labels))
    role = attrs.get("role")
    if tag in ("html", "body"):
        return around
    if tag == "main" or role == "main":
        return max(around, Zone.MAIN)
    if (
        around == Zone.CHROME
        or "hidden" in attrs
        or re.search(r"display:\s*none", attrs.get("style", ""))
    ):
        return Zone.CHROME
    if tag == "article" or attrs.get("itemprop") == "articlebody":
        return Zone.CHROME if "comment" in keywords else Zone.ARTICLE
    if (
        around >= Zone.MAIN
        and (tag == "header" or "header" in keywords)
        and tag not in HEADING_TAGS
    ):
        return Zone.ARTICLE_HEADER
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or keywords & BOILERPLATE_NAMES
    ):
        return Zone.CHROME
    return around


class Page:
    """A page parsed into ``tokens`` and ``paragraphs`` (the runs of words between two block tags)."""

    def __init__(self, html: str):
        self.tokens: list[str] = []
        self.paragraphs: list[Paragraph] = []
        self._stack = [_Element("", Zone.UNMARKED, "", 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._stack[0]
        self._linked = 0
        parts = _MARKUP_PATTERN.split(
            _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
        )
        for text, closing, tag, attributes in zip(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag:
                self._add_tag(tag.lower(), closing, attributes)
        self._add_text(parts[-1])
        self._end_paragraph()

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.zone >= Zone.UNMARKED:
            if not self._pieces:
                self._holder = element
            self._pieces.append(unescape(text))
            self._linked += len(text.strip()) if self._open["a"] else 0

    def _add_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_paragraph()
            self.tokens.append(f"<{closing}{tag}>")
        if closing:
            self._close(tag)
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        while is_block and (
            (open_tag := self._stack[-1].block_tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(open_tag)
        _, parent_zone, block_tag, container, path_hash, context_hash, cited = (
            self._stack[-1]
        )
        if parent_zone == Zone.ARTICLE_HEADER and tag in HEADING_TAGS:
            parent_zone = Zone.ARTICLE if self._open["article"] else Zone.MAIN
        if tag in ("body", "div", "main", "section", "table"):
            container = len(self.tokens)
        if is_block:
            block_tag = tag
            cited = cited or tag in CITING_TAGS
            path_hash, context_hash = _hash_path_and_context(tag, attributes, path_hash)
        self._stack.append(
            _Element(
                tag,
                _classify_zone(tag, attributes, parent_zone),
                block_tag,
                container,
                path_hash,
                context_hash,
                cited,
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._stack.pop().tag] -= 1

    def _end_paragraph(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces).strip()
        if text:
            start = len(self.tokens)
            self.tokens += text.split()
            parent = self._holder
            end = len(self.tokens)
            mostly_links = 2 * self._linked > len(text)
            self.paragraphs.append(
                Paragraph(
                    start,
                    end,
                    parent.zone,
                    parent.container,
                    mostly_links,
                    parent.setting,
                    parent.cited,
                )
            )
        self._pieces, self._linked = [], 0
