"""Detect user comments on pages whose tags and classes do not identify them.

Comments are prose, and a long thread can have higher text density than a short article. Threads are instead
detected by their section heading or by the repeated structure of their posts.
"""

from __future__ import annotations

import re
from collections import defaultdict

from millage.llm.html_tree import BLOCKS, CONTAINERS, HEADINGS, Node, is_link
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# A bare "Comments" heading is excluded, since a programming article may have a section with that title.
_COMMENT_HEADING_PATTERN = re.compile(
    r"""(?: [0-9]+\ (?:comments?|replies|responses)
    | (?:comments|replies|responses)\ \([0-9]+\)
    | (?:reader|user)s?['’]?\ comments
    | (?:leave|post)\ a\ (?:comment|reply) ):?""",
    re.IGNORECASE | re.VERBOSE,
)
_POST_TAGS = CONTAINERS | {"li"}


def find_comments(nodes: list[Node]) -> set[int]:
    """Return the root indices of subtrees that contain user comments."""
    return _find_comment_sections(nodes) | _find_comment_posts(nodes)


def _find_comment_sections(nodes: list[Node]) -> set[int]:
    """Find headings such as "3 comments" and their following siblings, up to the next heading of equal or higher rank.

    Headings before the first paragraph under the title are ignored: they only show a comment count above the article.
    """
    heading_indices = [0] * len(nodes)
    heading_texts = defaultdict(list)
    seen_paragraph = False
    for idx, node in enumerate(nodes):
        seen_paragraph = node.tag == "p" or seen_paragraph and node.tag != "h1"
        heading_indices[idx] = (
            idx
            if node.tag in HEADINGS and seen_paragraph
            else heading_indices[node.parent]
        )
        if heading_indices[idx]:
            heading_texts[heading_indices[idx]].append(node.text)
    matches = {
        idx
        for idx, texts in heading_texts.items()
        if _COMMENT_HEADING_PATTERN.fullmatch(" ".join("".join(texts).split()))
    }

    open_section_tags: dict[int, str] = {}
    for idx in range(min(matches, default=len(nodes)), len(nodes)):
        tag, parent = nodes[idx].tag, nodes[idx].parent
        if idx in matches:
            open_section_tags[parent] = min(tag, open_section_tags.get(parent, tag))
        elif tag in HEADINGS and tag <= open_section_tags.get(parent, ""):
            del open_section_tags[parent]
        elif parent in open_section_tags:
            matches.add(idx)
    return matches


def _find_comment_posts(nodes: list[Node]) -> set[int]:
    """Find siblings without headings that start with an author link and end with the same action link, e.g. "Reply".

    The action link must be in a different block from the preceding plain text, which excludes inline links such
    as "source" at the end of list items.
    """
    in_link = [False] * len(nodes)
    block_indices = [0] * len(nodes)
    last_plain_block = None
    # For each subtree with text: whether it starts with a link, and the text of its trailing link, if any.
    boundary_links: dict[int, tuple[bool, str]] = {}
    for idx, node in enumerate(nodes):
        in_link[idx] = in_link[node.parent] or is_link(node)
        block_indices[idx] = idx if node.tag in BLOCKS else block_indices[node.parent]
        if text := node.text.strip():
            last_plain_block = last_plain_block if in_link[idx] else block_indices[idx]
            boundary_links[idx] = in_link[idx], (
                text if block_indices[idx] != last_plain_block else ""
            )

    heading_ancestors = set()
    candidate_groups = defaultdict(list)
    for idx in range(len(nodes) - 1, 0, -1):
        if idx in boundary_links:
            node, (starts_with_link, action_text) = nodes[idx], boundary_links[idx]
            boundary_links[node.parent] = (
                starts_with_link,
                boundary_links.get(node.parent, boundary_links[idx])[1],
            )
            if node.tag in HEADINGS or idx in heading_ancestors:
                heading_ancestors.add(node.parent)
            elif starts_with_link and action_text and node.tag in _POST_TAGS:
                candidate_groups[node.parent, node.tag, action_text].append(idx)
    return {
        idx
        for indices in candidate_groups.values()
        if len(indices) > 1
        for idx in indices
    }
