"""Tokenize HTML into tags and text runs, each annotated with the context of its open elements.

Parsing is as lenient as a browser's: end tags may be missing or unmatched, and the input may be
truncated anywhere. Runtime is linear in the length of the page.
"""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>])[^>]*+(?<!/)>"
    r".*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
_UNSPACED_WORD_LENGTH = 2

# Tags grouped by layout role. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote br p pre".split())
_ITEM_TAGS = frozenset("dd dt li option td th tr".split())
_STRUCTURE_TAGS = frozenset(
    "caption dl figcaption figure hr ol table tbody tfoot thead ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup html"
    " main menu nav section summary".split()
)
_BLOCK_TAGS = HEADING_TAGS | PROSE_TAGS | _ITEM_TAGS | _STRUCTURE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Boilerplate is detected by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright foot footer menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies reply share sharing side sidebar social"
    " sponsor sponsored subscribe widget".split()
)
_MENU_WORDS = frozenset("menu nav navbar navigation".split())
_HEADER_WORDS = frozenset("head header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Prefixes of classes that describe page state or an article's topic, not the element's purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Content marker levels. A higher value is a stronger signal that an element is main content.
MAIN, ARTICLE = 1, 2


class Context(NamedTuple):
    """Parser state derived from the open elements at a position. Articles are numbered from 1."""

    block: str = "div"
    in_link: bool = False
    mark: int = 0
    article: int = 0
    furniture: bool = False
    suspect: bool = False
    in_form: bool = False
    in_menu: bool = False

    @property
    def is_furniture(self) -> bool:
        return self.furniture or self.suspect or self.in_form


class Token(NamedTuple):
    """A tag of type ``tag``, or a text run if ``tag`` is empty. Block tags have a space as text.

    ``depth`` is the number of open elements after the token.
    """

    tag: str
    text: str
    words: int
    context: Context
    depth: int

    @property
    def ends_block(self) -> bool:
        return bool(self.tag and self.text)


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, dropping comments, scripts and styles and decoding character references."""
    tokens = []
    open_elements = _OpenElements()
    position = 0

    def add_text(raw_text: str) -> None:
        if raw_text:
            text = _decode_entities(raw_text)
            tokens.append(
                Token(
                    "",
                    text,
                    _count_words(text),
                    open_elements.context,
                    open_elements.depth,
                )
            )

    for match in _MARKUP_PATTERN.finditer(html):
        add_text(html[position : match.start()])
        position = match.end()
        if tag := (match["name"] or "").lower():
            closing_slash = match["end"]
            previous_mark = open_elements.context.mark
            context = (
                open_elements.close(tag)
                if closing_slash
                else open_elements.open(tag, match["attributes"])
            )
            if previous_mark != open_elements.context.mark:
                # The tags that enclose an article are not part of it.
                context = context._replace(
                    mark=min(previous_mark, open_elements.context.mark)
                )
            separator = " " * (tag in _BLOCK_TAGS)
            tokens.append(
                Token(
                    closing_slash + _classify_tag(tag),
                    separator,
                    0,
                    context,
                    open_elements.depth,
                )
            )
    add_text(html[position:])
    return tokens


class _OpenElements:
    def __init__(self) -> None:
        self._stack = [("", Context())]
        self._counts: Counter[str] = Counter()
        self._articles = count(1)

    @property
    def depth(self) -> int:
        return len(self._stack) - 1

    @property
    def context(self) -> Context:
        return self._stack[-1][1]

    def open(self, tag: str, attributes: str) -> Context:
        """Open an element and return the context inside it."""
        if tag in _BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag == "a" or (tag in _ITEM_TAGS and tag == self.context.block):
            self.close(tag)
        if tag in ("main", "h1") and not self.context.furniture:
            self._take_as_frame("suspect")
            self._take_as_frame("in_form")
        context = _build_child_context(self.context, tag, attributes)
        if context.in_form and (tag == "article" or context.in_menu):
            self._take_as_frame("in_form")
            context = context._replace(in_form=False)
        if tag == "article":
            context = context._replace(article=next(self._articles))
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._stack.append((tag, context))
            self._counts[tag] += 1
        return context

    def close(self, tag: str) -> Context:
        """Close an element and its open descendants, and return the element's context."""
        context = self.context
        while self._counts[tag]:
            closed_tag, context = self._stack.pop()
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                break
        return context

    def _take_as_frame(self, flag: str) -> None:
        """Clear ``flag`` on the enclosing elements, treating them as page wrappers.

        A form around a menu, or an element with a boilerplate-like class or id around the headline,
        wraps the whole page and is not boilerplate.
        """
        depth = self.depth
        while getattr((entry := self._stack[depth])[1], flag):
            self._stack[depth] = entry[0], entry[1]._replace(**{flag: False})
            depth -= 1


def _build_child_context(parent: Context, tag: str, attributes: str) -> Context:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "body"):
        attrs = {}
    role = attrs.get("role", "").lower()
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    semantic_names = (
        name for name in class_and_id.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    words = {
        part.lower()
        for name in semantic_names
        for part in _NAME_PARTS_PATTERN.findall(name)
    }
    is_article = (
        tag == "article" or role == "article" or attrs.get("itemprop") == "articleBody"
    )
    content_level = max(
        parent.mark, ARTICLE * is_article, MAIN * ("main" in (tag, role))
    )
    is_header = tag == "header" or not words.isdisjoint(_HEADER_WORDS)
    is_site_header = (
        is_header and not content_level and words.isdisjoint(_ARTICLE_WORDS)
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    return Context(
        block=tag if tag in _BLOCK_TAGS else parent.block,
        in_link=parent.in_link or tag == "a",
        mark=content_level,
        article=parent.article,
        furniture=parent.furniture or is_boilerplate or is_site_header or is_hidden,
        suspect=parent.suspect or not words.isdisjoint(_BOILERPLATE_WORDS),
        in_form=parent.in_form or tag == "form",
        in_menu=parent.in_menu or tag == "nav" or not words.isdisjoint(_MENU_WORDS),
    )


def _classify_tag(tag: str) -> str:
    """Return the tag's type. Containers share one, so weights transfer to ``div``-only pages."""
    if tag in _CONTAINER_TAGS:
        return "div"
    return tag if tag in _BLOCK_TAGS or tag == "a" else "inline"


def _count_words(text: str) -> int:
    unspaced_chars = (
        0 if text.isascii() else sum(map(len, _UNSPACED_SCRIPT_PATTERN.findall(text)))
    )
    return len(text.split()) + unspaced_chars // _UNSPACED_WORD_LENGTH


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references.

    Numeric references too long to parse are truncated first. They are outside the Unicode range
    either way and decode to U+FFFD.
    """
    if "&" not in raw_text:
        return raw_text
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))
