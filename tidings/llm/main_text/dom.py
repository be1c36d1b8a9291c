"""Parse HTML pages into trees with block elements as internal nodes and text blocks as leaves.

Inline markup does not split text. Elements without text are dropped, as are plain containers that wrap a
single element. Any input is parsed in linear time: unclosed tags are closed much as a browser closes them,
and unmatched end tags are ignored.
"""

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Semantic roles of an element, with the tags and attribute keywords that indicate each one.
SEMANTIC_ROLES = {
    "article": (
        "article main",
        "article main content post entry story body text prose",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip toc",
    ),
    "header": ("header", "header masthead topbar logo brand"),
    "footer": ("footer address", "footer foot contentinfo copyright legal colophon"),
    "sidebar": (
        "aside",
        "aside side sidebar complementary widget rail related recommended popular trending",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal dialog overlay paywall",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    ),
    "form": ("form fieldset", "form search login signup newsletter subscribe"),
    "comments": (
        "",
        "comment comments reply replies respond responses discussion disqus",
    ),
    "extras": ("", "share sharing social tags byline meta author"),
}

# Block-level tags by category. All other tags are inline, except custom elements outside running text.
TAG_CATEGORIES = {
    "container": "div section center details article main nav header footer aside dialog form fieldset",
    "paragraph": "p address",
    "quotation": "blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
}

# Elements that contribute no page text. If unclosed, the first two extend to the end of the page.
_SKIPPED_TAGS = (
    "script style title textarea noscript template iframe object svg canvas audio video select button"
).split()
_NESTABLE_TAGS = frozenset(("template", "object", "svg"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that a start tag implicitly closes, innermost first, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Attributes searched for role keywords, along with the tag name of a custom element.
_ROLE_ATTRIBUTES = ("class", "id", "role", "itemprop", "data-testid", "data-component")

_CATEGORY_BY_TAG = {
    tag: i for i, tags in enumerate(TAG_CATEGORIES.values()) for tag in tags.split()
}
_PROSE_TAGS = frozenset(
    tag
    for category in ("paragraph", "title", "heading")
    for tag in TAG_CATEGORIES[category].split()
)
_ROLE_MASK_BY_TAG = {
    tag: 1 << i
    for i, (tags, _) in enumerate(SEMANTIC_ROLES.values())
    for tag in tags.split()
}
_ROLE_MASK_BY_WORD = {
    word: 1 << i
    for i, (_, words) in enumerate(SEMANTIC_ROLES.values())
    for word in words.split()
}

# Initial mask for the roles shared by all text in a block: every bit is set until text is added.
_NO_TEXT = -1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
# Names like "no-ads" and "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"(?<![A-Za-z])(?:no|has|with|without|tag|category)[-_]\S*+")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|(?<!-)visibility\s*+:\s*+hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


class Node(NamedTuple):
    """An element, or a text block if ``text`` is set. Roles are bitmasks in ``SEMANTIC_ROLES`` order.

    A text block takes the tag category (``shape``) of its parent element and the roles of the inline
    elements that cover all of its text.
    """

    parent: int
    depth: int
    shape: int
    by_tag: int
    by_name: int
    text: str = ""
    n_linked: int = 0


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order. The first node is the root and is its own parent."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            builder.write(
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        if tag and is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()
    return _collapse_wrappers(builder.nodes)


def _collapse_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove plain containers that only wrap one element, since sites can nest these to any depth."""
    n_children = Counter(node.parent for node in nodes)
    collapsed, new_indices = nodes[:1], [0]
    for i, node in enumerate(nodes[1:], 1):
        parent = new_indices[node.parent]
        if n_children[i] == 1 and not (
            node.shape or node.by_tag or node.by_name or nodes[i + 1].text
        ):
            new_indices.append(parent)
        else:
            new_indices.append(len(collapsed))
            collapsed.append(Node(parent, collapsed[parent].depth + 1, *node[2:]))
    return collapsed


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the lowercased tag after it."""
    pos, unclosed_tags = 0, set()
    while markup := _MARKUP.search(page, pos):
        is_end_tag = bool(markup[1])
        tag = (markup[2] or "").lower()
        yield page[pos : markup.start()], is_end_tag, (
            "" if tag in _SKIPPED_TAGS else tag
        ), markup[3]
        pos = markup.end()
        if tag in _SKIPPED_TAGS and not (
            is_end_tag or tag in unclosed_tags or markup[3].endswith("/")
        ):
            if end := _find_element_end(tag, page, pos):
                pos = end
            elif tag in _SKIPPED_TAGS[:2]:
                return
            else:
                unclosed_tags.add(tag)
    yield page[pos:], False, "", ""


def _find_element_end(tag: str, page: str, start: int) -> int | None:
    """Return the end tag offset of the skipped element whose content begins at ``start``, or None."""
    depth = 1
    for match in re.compile(rf"<(/?){tag}(?=[\s>])([^<>]*+)", re.IGNORECASE).finditer(
        page, start
    ):
        depth += (
            -1 if match[1] else tag in _NESTABLE_TAGS and not match[2].endswith("/")
        )
        if depth == 0:
            return match.start()
    return None


@functools.lru_cache(4096)
def _get_roles_and_hidden_flag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's keyword-based role mask and whether its attributes hide it."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        [
            tag if "-" in tag else "",
            *(values.get(name, "") for name in _ROLE_ATTRIBUTES),
        ]
    )
    words = _NAME_PART.findall(_QUALIFIER.sub("", names))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return sum({_ROLE_MASK_BY_WORD.get(word.lower(), 0) for word in words}), is_hidden


def _as_inline(tag: str) -> str:
    return tag.replace("-", " ")


class _OpenElement(NamedTuple):
    """An open element and the state its text inherits. ``n_blocks`` counts the open block elements."""

    tag: str
    n_blocks: int
    by_name: int
    is_link: bool
    is_hidden: bool


class _TreeBuilder:
    """Incremental tree builder. An open block element becomes a node only once it contains text."""

    def __init__(self) -> None:
        self.nodes = [Node(0, 0, 0, 0, 0)]
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._n_open = Counter()
        self._blocks: list[tuple[str, int]] = []
        self._path = [0]
        self._pieces: list[str] = []
        self._n_linked, self._by_name = 0, _NO_TEXT

    def write(self, text: str) -> None:
        if not (current := self._open[-1]).is_hidden:
            self._pieces.append(text)
            if not text.isspace():
                self._n_linked += len(text.strip()) if current.is_link else 0
                self._by_name &= current.by_name

    def open(self, tag: str, attributes: str) -> None:
        if "-" in tag and self._is_in_prose():
            tag = _as_inline(tag)
        is_block = tag in _CATEGORY_BY_TAG or "-" in tag
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        for implied in (
            ("p", *_IMPLIED_END_TAGS.get(tag, "").split()) if is_block else ()
        ):
            if self._blocks and self._blocks[-1][0] == implied:
                self.close(implied)
        parent, (name_roles, is_hidden) = self._open[-1], _get_roles_and_hidden_flag(
            tag, attributes
        )
        if is_block:
            self._blocks.append((tag, name_roles))
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        inline_roles = 0 if is_block else parent.by_name | name_roles
        self._open.append(
            _OpenElement(
                tag,
                len(self._blocks),
                inline_roles,
                is_link,
                parent.is_hidden or is_hidden,
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if "-" in tag and self._n_open[_as_inline(tag)]:
            tag = _as_inline(tag)
        if tag in _CATEGORY_BY_TAG or "-" in tag:
            self.end_block()
            while self._n_open[tag] and self._pop() != tag:
                continue
        elif self._n_open[tag]:
            # An inline end tag never closes a block element.
            while (
                self._open[-1].n_blocks == self._open[-2].n_blocks
                and self._pop() != tag
            ):
                continue

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            for tag, name_roles in self._blocks[len(self._path) - 1 :]:
                self._add(
                    _CATEGORY_BY_TAG.get(tag, 0),
                    _ROLE_MASK_BY_TAG.get(tag, 0),
                    name_roles,
                )
                self._path.append(len(self.nodes) - 1)
            self._add(
                self.nodes[self._path[-1]].shape,
                0,
                self._by_name,
                text,
                min(self._n_linked, len(text)),
            )
        self._pieces, self._n_linked, self._by_name = [], 0, _NO_TEXT

    def _is_in_prose(self) -> bool:
        return (
            self._by_name != _NO_TEXT
            or bool(self._blocks)
            and self._blocks[-1][0] in _PROSE_TAGS
        )

    def _add(self, *fields: int | str) -> None:
        self.nodes.append(Node(self._path[-1], len(self._path), *fields))

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        n_blocks = self._open[-1].n_blocks
        del self._blocks[n_blocks:], self._path[n_blocks + 1 :]
        return tag
