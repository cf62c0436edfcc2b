"""Parse HTML into a tree of block elements, with text runs as leaf nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Element names from the HTML standard, grouped by parsing behavior.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Tags and class, ID or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav search select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class, ID or role keywords that distinguish an article header from a page header.
_ARTICLE_KEYWORDS = frozenset("article content entry post section story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(
    r"[A-Z]?[a-z]+(?![a-z0-9])|[A-Z]+(?![A-Za-z0-9])|[A-Za-z0-9]+"
)
# Qualifiers such as "has-comments" or "tag-social" describe associated content, not the element's own role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None = None
    text: str = ""
    classes: str = ""
    is_article: bool = False
    in_article: bool = False
    has_headline: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, starting with the body. Unclosed elements are closed with their parent."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, raw_attrs in _tokenize_html(html):
        if text:
            builder.add_text(
                unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
        if tag in _LINE_BREAK_TAGS:
            builder.end_run()
        elif is_end_tag:
            builder.close(tag)
        elif tag and tag not in _NO_CONTENT_TAGS:
            builder.open(tag, raw_attrs)
    builder.end_run()
    _resolve_boilerplate(builder.nodes)
    return builder.nodes


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts and the end of input have an empty tag name."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        raw_attrs = match[3] or ""
        if tag in _NON_RENDERED_END_PATTERNS:
            if not is_end_tag and not raw_attrs.endswith("/"):
                position = (
                    _NON_RENDERED_END_PATTERNS[tag].search(html, position).start()
                )
            tag = ""
        yield text, is_end_tag, tag, raw_attrs
    yield html[position:], False, "", ""


class _TreeBuilder:
    def __init__(self):
        self.block = Node("body")
        self.nodes = [self.block]
        self.open_blocks = Counter()
        self.run: list[str] = []
        self.run_links = self.run_link_chars = 0
        # Track the open link's enclosing block, and the hidden inline element's tag, nesting depth and enclosing block.
        self.link: Node | None = None
        self.hidden_tag, self.hidden_depth, self.hidden_in = "", 0, self.block

    def add_text(self, text: str) -> None:
        if not self.hidden_depth:
            self.run.append(text)
            self.run_link_chars += len(text.strip()) if self.link else 0

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            counts = {
                "chars": len(text),
                "link_chars": min(self.run_link_chars, len(text)),
            }
            self.nodes.append(
                Node(
                    "#text",
                    self.block,
                    text,
                    tags=self.run_links,
                    links=self.run_links,
                    **counts,
                )
            )
        self.run, self.run_links, self.run_link_chars = [], 0, 0

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        name_tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
        }
        is_hidden = "hidden" in attrs or bool(
            "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or is_hidden
        is_boilerplate_candidate = tag == "form" or not name_tokens.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )

        if tag in _BLOCK_TAGS:
            self.end_run()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.block.tag, ()):
                self.close(self.block.tag)
            is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
            is_header = tag == "header" or "header" in name_tokens
            is_page_header = (
                is_header
                and not self.block.in_article
                and name_tokens.isdisjoint(_ARTICLE_KEYWORDS)
            )
            self.block = Node(
                tag,
                self.block,
                classes=attrs.get("class", ""),
                is_article=is_article,
                in_article=is_article or self.block.in_article,
                is_furniture=is_boilerplate,
                is_suspect=is_boilerplate_candidate or is_page_header,
            )
            self.nodes.append(self.block)
            self.open_blocks[tag] += 1
        elif raw_attrs.endswith("/") and tag != "a":
            return
        elif self.hidden_depth:
            self.hidden_depth += tag == self.hidden_tag
        elif is_boilerplate or is_boilerplate_candidate and not self.open_blocks["pre"]:
            self.hidden_tag, self.hidden_depth, self.hidden_in = tag, 1, self.block
        elif tag == "a" and "href" in attrs:
            self.link = self.block
            self.run_links += 1

    def close(self, tag: str) -> None:
        if self.hidden_depth and tag == self.hidden_tag:
            self.hidden_depth -= 1
        elif tag == "a":
            self.link = None
        elif tag in _BLOCK_TAGS:
            self.end_run()
            target_depth = self.open_blocks[tag] - 1
            while self.open_blocks[tag] > max(target_depth, 0):
                self.link = None if self.link is self.block else self.link
                self.hidden_depth = (
                    0 if self.hidden_in is self.block else self.hidden_depth
                )
                self.open_blocks[self.block.tag] -= 1
                self.block = self.block.parent


def _resolve_boilerplate(nodes: list[Node]) -> None:
    """Mark candidate subtrees as boilerplate, unless they wrap the page, as ``<div class="sidebar-layout">`` or a form can."""
    non_link_chars = Counter()
    main_containers = {node for node in nodes if node.tag in ("main", "h1")}
    for node in reversed(nodes[1:]):
        if not node.is_furniture:
            non_link_chars[node.parent] += (
                non_link_chars[node] + node.chars - node.link_chars
            )
            if node in main_containers:
                main_containers.add(node.parent)
    for node in nodes[1:]:
        wraps_page = (
            node in main_containers
            and 2 * non_link_chars[node] > non_link_chars[nodes[0]]
        )
        node.is_furniture |= (
            node.parent.is_furniture or node.is_suspect and not wraps_page
        )
