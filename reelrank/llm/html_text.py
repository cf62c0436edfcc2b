"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each element gets a density that combines both signals, and
a *density sum* over its children. The element with the highest sum is the top candidate for the article. The
minimum density on the path from it to the body is the threshold for including other parts of the page.

Boilerplate elements, such as those marked as menus, ads or comments, are counted as links and excluded from
the output, since a cookie notice is as dense as prose.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from reelrank.llm.html_tree import Node, parse_page
from reelrank.llm.words import slice_text_batches

# These tags are article content, never article containers, so their density sums roll up to the parent.
_PROSE_TAGS = frozenset(
    "#text p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption".split()
)
# Density sum multiplier within an element that is marked as an article or is the headline's container.
_ARTICLE_WEIGHT = 6
# Minimum fraction of the top score that an unrelated element needs to be included in the article.
_COMPETING_SCORE_RATIO = 0.5


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with
    newlines in document order. Pages that are null, empty or have no article produce empty text. Malformed HTML
    is parsed on a best-effort basis, with no length or depth limit. Rows are processed independently without a
    shuffle, so null IDs and duplicates pass through. Other columns are ignored, and empty input produces no rows.
    """
    html_df = pages_df.select("page_id", "url", col("html").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = [main_text(html or "") for html in batch["text"].to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    return html_df.mapInArrow(extract, html_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    nodes = parse_page(html)
    _compute_densities(nodes)
    _mark_article_nodes(nodes)
    top_candidate = max(reversed(nodes), key=_score_candidate)
    if not top_candidate.density_sum:
        return ""

    path = [top_candidate]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    if article := next((node for node in path if node.is_article), None):
        content_nodes = {article}
    else:
        content_nodes = {top_candidate}
        path_child_by_parent = {node.parent: node for node in path[:-1]}
        for node in nodes:
            sibling = path_child_by_parent.get(node.parent, node)
            if (
                sibling is not node
                and node.density >= threshold
                and _is_article_continuation(node, sibling, top_candidate)
            ):
                content_nodes.add(node)
            elif (
                sibling is not node
                and node.has_headline
                and (node.in_article or node.tag in _PROSE_TAGS)
            ):
                content_nodes.add(node)

    for node in nodes:
        is_link_list = (
            node.links > 1
            and 2 * node.link_chars > node.chars
            and node.tag not in ("p", "#text")
        )
        if node.parent in content_nodes and not (
            is_link_list and node.density < max(threshold, top_candidate.density)
        ):
            content_nodes.add(node)
    return "\n".join(
        node.text
        for node in nodes
        if node.text and node in content_nodes and not node.is_furniture
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag times the log of the content-to-link ratio, using a base that grows with link text."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_penalty = node.chars / (node.chars - node.link_chars) * node.link_chars
    base = math.log(
        link_penalty + max(body.link_chars, 1) / body.chars * node.chars + math.e
    )
    # Adding one keeps the density of a single character above that of a link.
    content_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.links, 1) + 1
    )
    return node.chars / tags * math.log(content_to_link_ratio) / math.log(max(base, 2))


def _compute_densities(nodes: list[Node]) -> None:
    """Aggregate counts bottom-up, then set each node's density and density sum."""
    for node in reversed(nodes[1:]):
        if node.is_furniture:
            node.link_chars, node.links = node.chars, node.tags
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag != "#text")
        parent.links += node.links

    for node in reversed(nodes):
        node.density = composite_density(node, nodes[0])
        if node.tag == "#text":
            node.density_sum = node.density
        if node.parent:
            node.parent.density_sum += (
                node.density_sum if node.tag in _PROSE_TAGS else node.density
            )


def _mark_article_nodes(nodes: list[Node]) -> None:
    """Mark the longest ``h1`` as the headline, and its nearest container with over twice its non-link text as the article."""
    node = headline = max(
        (node for node in nodes if node.tag == "h1" and node.density),
        key=_count_non_link_chars,
        default=None,
    )
    while node and node.parent:
        node.has_headline = True
        if node.tag not in _PROSE_TAGS and _count_non_link_chars(
            node
        ) > 2 * _count_non_link_chars(headline):
            node.in_article = True
            break
        node = node.parent
    for node in nodes[1:]:
        node.in_article |= node.parent.in_article


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _score_candidate(node: Node) -> float:
    return (
        0.0
        if node.tag in _PROSE_TAGS
        else node.density_sum * (_ARTICLE_WEIGHT if node.in_article else 1)
    )


def _is_article_continuation(node: Node, sibling: Node, top_candidate: Node) -> bool:
    """Return whether a dense sibling of the top candidate or an ancestor is content rather than unmarked boilerplate."""
    if node.tag in _PROSE_TAGS:
        return node.parent.parent is not None
    matches_sibling = (node.tag, node.classes) == (sibling.tag, sibling.classes) and (
        node.classes or node.tag == "section"
    )
    return bool(matches_sibling) or _score_candidate(
        node
    ) >= _COMPETING_SCORE_RATIO * _score_candidate(top_candidate)
