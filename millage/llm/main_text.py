"""Extract the main content of a web page using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (2011). Each node's density is
its characters per tag, penalized by its link ratio. The element with the highest sum of child densities is the
core of the article. The minimum density on the path from the body to the core serves as a threshold, and the
search for additional content only follows paths that meet it.

Density cannot distinguish user comments or legal notices from article text. Nodes identified as boilerplate by
their markup or layout still count toward the densities, but are excluded from the density sums and the output.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.llm.comment_threads import find_comments
from millage.llm.corpus import limit_arrow_batches
from millage.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    LISTS,
    TEXT,
    Node,
    is_link,
    parse_page,
)
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# Minimum density sum for an additional content node, as a fraction of the core's density sum.
MIN_PART_RATIO = 1 / 3
# A container or list whose link text ratio exceeds this is treated as a menu.
MAX_LINK_RATIO = 2 / 3
# An element with more than this fraction of the page's text may be a page wrapper, regardless of its name.
MIN_WRAPPER_RATIO = 2 / 3

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar""".split()
)
# A keyword may have a position prefix and a layout suffix, as in "topnav" or "commentlist".
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:bottom|global|left|main|page|right|side|site|sub|top)?"
    f"(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|container|list|section|slot|wrap|wrapper)?"
)
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's role.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
_GROUPING_TAGS = CONTAINERS | LISTS
_FLOW_TAGS = BLOCKS - CONTAINERS
_SUBHEADINGS = HEADINGS - {"h1"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class NodeMetrics:
    """A node's subtree counts, composite ``density``, and sum of child densities excluding boilerplate (``aside``)."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    aside: bool = False


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. A single ``<br>`` counts as whitespace; two in a row end a block.

    Null or empty pages and pages without an article produce an empty string. Pages are parsed in full regardless
    of length, nesting depth or malformed markup. Ties for the core node go to the first candidate. All rows are
    returned, including duplicates, other columns are ignored, and empty input gives empty output. Does not shuffle.
    """

    @F.arrow_udf("string")
    def extract_articles(batch: pa.Array) -> pa.Array:
        return pa.array([extract_article(page.as_py()) for page in batch], pa.string())

    limit_arrow_batches(pages.sparkSession)
    extracted = pages.select(
        "page_id",
        "url",
        extract_articles(F.make_valid_utf8(F.coalesce("html", F.lit("")))).alias(
            "text"
        ),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse_page(html)
    metrics = measure(nodes)
    selected = select_content_nodes(nodes, metrics)
    blocks: list[list[str]] = []
    included = [0 in selected]
    block_ids = [0]
    current_block = None
    after_break = False
    for idx, node in enumerate(nodes[1:], 1):
        included.append(
            (included[node.parent] or idx in selected) and not metrics[idx].aside
        )
        block_ids.append(idx if node.tag in BLOCKS else block_ids[node.parent])
        if node.tag in BLOCKS or node.tag == "br" and after_break:
            current_block = None
        elif included[idx] and node.tag in (TEXT, "br"):
            if block_ids[idx] != current_block:
                blocks.append([])
            blocks[-1].append(node.text if node.tag == TEXT else " ")
            current_block = block_ids[idx]
            after_break = node.tag == "br" or after_break and node.text.isspace()
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def measure(nodes: list[Node]) -> list[NodeMetrics]:
    """Compute the metrics for every node."""
    metrics, in_link = [], [False] * len(nodes)
    for idx, node in enumerate(nodes):
        in_link[idx] = in_link[node.parent] or is_link(node)
        chars = len(" ".join(node.text.split()))
        metrics.append(NodeMetrics(chars, chars * in_link[idx]))
    bottom_up = [(nodes[idx], metrics[idx]) for idx in range(len(nodes) - 1, 0, -1)]
    for node, node_metrics in bottom_up:
        parent_metrics = metrics[node.parent]
        parent_metrics.chars += node_metrics.chars
        parent_metrics.link_chars += node_metrics.link_chars
        parent_metrics.tags += node_metrics.tags + (node.tag != TEXT)
        parent_metrics.link_tags += node_metrics.link_tags + is_link(node)
    _mark_boilerplate(nodes, metrics)
    for node_metrics in metrics:
        node_metrics.density = composite_density(node_metrics, metrics[0])
    for node, node_metrics in bottom_up:
        metrics[node.parent].density_sum += (
            0.0 if node_metrics.aside else node_metrics.density
        )
    return metrics


def composite_density(subtree: NodeMetrics, body: NodeMetrics) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and zero for link-only text."""
    if not subtree.chars:
        return 0.0
    tags = subtree.tags or 1
    link_tags = subtree.link_tags or 1
    link_chars = subtree.link_chars or 1
    link_penalty = (
        subtree.chars / (subtree.chars - subtree.link_chars or 1) * link_chars
        + body.link_chars / body.chars * subtree.chars
    )
    return (
        subtree.chars
        / tags
        * math.log(
            subtree.chars / link_chars * tags / link_tags,
            math.log(link_penalty + math.e),
        )
    )


def select_content_nodes(nodes: list[Node], metrics: list[NodeMetrics]) -> set[int]:
    """Return the root indices of the subtrees that make up the article.

    Only containers are candidates, so a long paragraph is never separated from its short siblings. A container is
    scored by the highest density sum among itself and its child lists, since an article may be mostly a list.
    """
    containers = (
        idx
        for idx, node in enumerate(nodes)
        if node.tag in CONTAINERS and not metrics[idx].aside
    )
    scores = {idx: metrics[idx].density_sum for idx in containers}
    for node, node_metrics in zip(nodes, metrics, strict=True):
        if node.tag in LISTS and node.parent in scores:
            scores[node.parent] = max(scores[node.parent], node_metrics.density_sum)
    path = [core := max(scores, key=scores.get)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(metrics[idx].density for idx in path)
    is_dense = [True] * len(nodes)
    for idx, node in enumerate(nodes):
        is_dense[idx] = is_dense[node.parent] and metrics[idx].density >= threshold

    selected = {
        idx
        for idx in scores
        if is_dense[idx] and scores[idx] >= MIN_PART_RATIO * scores[core]
    } - set(path[1:])
    selected |= _find_adjacent_content(nodes, metrics, path, is_dense, selected)
    # Include the enclosing article's headline, lead and short sections, however low their density.
    articles = [idx for idx in path if nodes[idx].tag == "article"]
    articles += [
        parent
        for idx, parent in pairwise(path)
        if nodes[idx].tag == "section" and _is_main(nodes[parent])
    ]
    return selected | set(articles[:1])


def _find_adjacent_content(
    nodes: list[Node],
    metrics: list[NodeMetrics],
    path: list[int],
    is_dense: list[bool],
    selected: set[int],
) -> set[int]:
    """Find the core's sibling headline, paragraphs and continuations, plus subheadings, lists and code between them.

    The search moves up the path while the ancestor only wraps the core, or the core is a section under a subheading.
    """
    leading_heading = [""] * len(nodes)
    children = defaultdict(list)
    for idx in range(len(nodes) - 1, 0, -1):
        if metrics[idx].chars and not metrics[idx].aside:
            node = nodes[idx]
            leading_heading[node.parent] = leading_heading[idx] = (
                node.tag if node.tag in HEADINGS else leading_heading[idx]
            )
            children[node.parent].append(idx)

    def is_content(idx: int, path_idx: int) -> bool:
        tag = nodes[idx].tag
        if _is_continuation(nodes[idx], nodes[path_idx]):
            # Above the core, matching markup may just be a layout grid, so also require matching heading levels.
            return (
                path_idx == path[0]
                or leading_heading[idx] == leading_heading[path_idx] in _SUBHEADINGS
            )
        if tag in HEADINGS:
            return tag == "h1" or tag < leading_heading[path_idx] and idx < path_idx
        return tag == "p" and is_dense[idx]

    adjacent: set[int] = set()
    for path_idx, parent in pairwise(path):
        matches = [
            idx
            for idx in children[parent]
            if idx == path_idx or idx in selected or is_content(idx, path_idx)
        ]
        between = (
            idx
            for idx in children[parent]
            if matches
            and matches[-1] < idx < matches[0]
            and nodes[idx].tag in _FLOW_TAGS
        )
        adjacent |= {*matches, *between} - {path_idx}
        if (
            metrics[parent].chars > metrics[path[0]].chars
            and not {leading_heading[path_idx], leading_heading[parent]} <= _SUBHEADINGS
        ):
            break
    return adjacent


def _mark_boilerplate(nodes: list[Node], metrics: list[NodeMetrics]) -> None:
    """Set ``aside`` on boilerplate nodes, nodes whose remaining text is mostly links, and their descendants."""
    in_article = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        in_article[idx] = (
            in_article[node.parent] or node.tag == "article" or _is_main(node)
        )
    has_main = list(map(_is_main, nodes))
    has_headline = [node.tag == "h1" for node in nodes]
    chars = [0] * len(nodes)
    link_chars = [0] * len(nodes)
    comments = find_comments(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        node, node_metrics = nodes[idx], metrics[idx]
        if idx in comments and not (has_main[idx] or has_headline[idx]):
            node_metrics.aside = True
        elif node.tag == TEXT:
            chars[idx], link_chars[idx] = node_metrics.chars, node_metrics.link_chars
        else:
            fills_page = node_metrics.chars > MIN_WRAPPER_RATIO * metrics[0].chars
            is_wrapper = (
                has_main[idx]
                or fills_page
                and (has_headline[idx] or node.tag == "form")
            )
            may_be_menu = node.tag in _GROUPING_TAGS and (
                node.tag != "td" or node_metrics.link_tags > 1
            )
            is_menu = may_be_menu and link_chars[idx] > MAX_LINK_RATIO * chars[idx]
            node_metrics.aside = not (
                is_wrapper or in_article[idx] and has_headline[idx]
            ) and (is_menu or _is_boilerplate(node))
        has_main[node.parent] |= has_main[idx]
        has_headline[node.parent] |= has_headline[idx]
        if not node_metrics.aside:
            chars[node.parent] += chars[idx]
            link_chars[node.parent] += link_chars[idx]
    for node, node_metrics in zip(nodes, metrics, strict=True):
        node_metrics.aside |= metrics[node.parent].aside


def _is_main(node: Node) -> bool:
    return "main" in (node.tag, node.attributes.get("role"))


def _is_boilerplate(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS or not (attributes := node.attributes):
        return node.tag in _BOILERPLATE_TAGS
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
        return True
    # Heading and section ids are often slugs of their text, and syntax highlighters use span classes like "comment".
    names = attributes.get("class", "").split() if node.tag in BLOCKS else []
    names += [attributes.get("id", "")] if node.tag in _GROUPING_TAGS else []
    return (
        any(map(_is_boilerplate_name, names))
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    )


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return (
        any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, words))
        and not words & _QUALIFIER_WORDS
    )


def _is_continuation(node: Node, core: Node) -> bool:
    """Check whether a sibling has the same markup as the core, as when an ad splits an article."""
    class_name = node.attributes.get("class")
    return (
        node.tag == core.tag
        and class_name == core.attributes.get("class")
        and (bool(class_name) or node.tag == "section")
    )
