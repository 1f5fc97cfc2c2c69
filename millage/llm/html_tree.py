"""Parse the visible content of an HTML page into a flat tree. Handles any input in linear time, without recursion."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

TEXT = "#text"

# HTML elements by layout role: CONTAINERS group blocks, and BLOCKS includes every element that delimits a block.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section td".split()
)
LISTS = frozenset("dl menu ol table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = (
    CONTAINERS
    | LISTS
    | HEADINGS
    | frozenset(
        """address blockquote caption dd dt figcaption figure hgroup hr legend li p pre summary tbody tfoot th thead
    tr""".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# These elements contain raw text that is neither parsed as markup nor rendered as page content.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if they were opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed the maximum code point, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Node(NamedTuple):
    """An element or text node. ``parent`` is an index into the node list; the body is its own parent."""

    tag: str
    parent: int
    attributes: dict[str, str]
    text: str = ""


def is_link(node: Node) -> bool:
    """Return whether the node is a hyperlink. Named anchors without an ``href`` do not count."""
    return node.tag == "a" and "href" in node.attributes


def parse_page(page: str) -> list[Node]:
    """Return the body and its descendants in document order, inferring missing end tags and ignoring unmatched ones."""
    nodes = [Node("body", 0, {})]
    # Track open elements as (node index, depth of the nearest block at or above it), and each tag's open depths.
    stack: list[tuple[int, int]] = [(0, 0)]
    depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def close_elements(depth: int) -> None:
        while 0 < depth < len(stack):
            depths[nodes[stack.pop()[0]].tag].pop()

    for tag, is_end_tag, content in _tokenize_html(page):
        if tag == TEXT:
            nodes.append(
                Node(
                    TEXT,
                    stack[-1][0],
                    {},
                    html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", content)),
                )
            )
        elif is_end_tag:
            # A misnested inline end tag, such as </b>, must not close blocks opened inside that element.
            if tag in BLOCKS or tag == "a" or depths[tag][-1] > stack[-1][1]:
                close_elements(depths[tag][-1])
        else:
            if tag in BLOCKS:
                close_elements(depths["p"][-1])
            if tag in _IMPLIED_END_TAGS:
                close_depth, scope_depth = (
                    max((depths[name][-1] for name in names), default=0)
                    for names in _IMPLIED_END_TAGS[tag]
                )
                close_elements(close_depth if close_depth > scope_depth else 0)
            attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(content))
            }
            nodes.append(Node(tag, stack[-1][0], attributes))
            if tag not in _VOID_TAGS and (
                tag in BLOCKS or tag == "a" or not content.endswith("/")
            ):
                depths[tag].append(len(stack))
                stack.append(
                    (len(nodes) - 1, len(stack) if tag in BLOCKS else stack[-1][1])
                )
    return nodes


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(name, is_end_tag, attributes)`` for each tag and ``(TEXT, False, text)`` for each run of text."""
    position = int(page.startswith("\ufeff"))
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            yield TEXT, False, page[position : markup.start()]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _HIDDEN_TAG_END_PATTERNS:
            if not markup["end"] and not markup["attributes"].endswith("/"):
                position = _HIDDEN_TAG_END_PATTERNS[tag].search(page, position).start()
        elif tag and tag not in _DOCUMENT_TAGS:
            yield tag, bool(markup["end"]), markup["attributes"]
    if position < len(page):
        yield TEXT, False, page[position:]
