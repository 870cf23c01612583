"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

Pages from the same host are merged node by node. Template content has the same structure and text
on every page, while article content varies. A node's *presentation importance* is the entropy of
its child sequences, and its *content importance* is one minus the entropy of its phrases across
pages. Branches with a low composite of the two scores are pruned from each page.

Repetition can't detect rotating ads, reader comments, or any boilerplate on a single-page host,
so nodes that the markup identifies as boilerplate are also treated as unimportant.

The merge is an aggregation over hashes with a map-side combine, so no single task holds the whole
tree of a large host. Pages are parsed twice rather than persisted between passes, and their text
is shuffled only if the pruning results are too large to broadcast.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bookwatch.llm.batches import map_text_batches
from bookwatch.llm.corpus import normalize_text
from bookwatch.llm.dom import ARTICLE, FURNITURE, Page, name_hash, parse_page
from bookwatch.operators.skew import lookup_join
from bookwatch.sources.scratch import checkpoint_to_parquet

ATTENUATION = 0.9
"""For a node with s styles, children have weight `ATTENUATION ** s` in its composite importance."""

_PHRASE = re.compile(r"\w[^.!?;:|\N{MIDDLE DOT}\N{IDEOGRAPHIC FULL STOP}]*")
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)"
_OUTLINE_SCHEMA = """layout bigint, nodes array<struct<node: bigint, parent: bigint, role: string,
    has_text: boolean, has_title: boolean, style: bigint, phrases: array<bigint>, links: int>>"""
_BLOCKS_SCHEMA = "layout bigint, blocks array<struct<node: bigint, text: string>>"
_NODE_KEY = ["host", "node"]
_OUTSIDE = "outside"


class ExtractionConfig(NamedTuple):
    """Settings for main text extraction.

    A branch is pruned if its importance is below `threshold` times that of the page's main node.
    Nodes on fewer than `min_pages` pages have no meaningful entropy and are treated as important.
    If `trust_markup` is False, tag and class name hints are ignored and only entropy is used.
    """

    threshold: float = 0.5
    min_pages: int = 3
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Add a `text` column to `pages(url, html)`, replacing any existing column of that name.

    The text contains the retained blocks in page order, one per line, with entities decoded and
    whitespace collapsed. It is empty if no blocks remain or `html` is null. Pages without a
    parseable host are grouped as one site, and duplicate rows count as separate pages.
    """
    outlines = checkpoint_to_parquet(outline_pages(pages, config))
    content_nodes = _select_content_nodes(
        outlines, build_site_style_trees(outlines, config), config
    )

    def extract_blocks(page: Page) -> tuple:
        return _layout_hash(_describe_nodes(page, config)), [
            (block.node.id, block.text) for block in page.blocks
        ]

    row = struct("*").alias("row")
    row_hash = xxhash64("url", "html").alias("lot")
    parsed = pages.drop("text").select(
        row, row_hash, _host(), _map_pages(extract_blocks, _BLOCKS_SCHEMA)
    )
    keyed = parsed.select("row", "lot", "host", "page.*")
    joined = lookup_join(
        keyed, content_nodes, ["host", "layout"], "left", outlines.where("place = 0")
    )
    text_expr = "array_join(filter(blocks, block -> array_contains(kept, block.node)).text, '\\n')"
    return joined.select("row.*", expr(text_expr).alias("text"))


def outline_pages(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return one row per page and node, with hashes of the node's style and phrases."""

    def build_outline(page: Page) -> tuple:
        phrase_hashes = defaultdict(set)
        link_counts = Counter()
        for node, text, is_link in page.blocks:
            if is_link and not node.in_article:
                link_counts[node.id] += 1
            else:
                phrase_hashes[node.id].update(
                    map(name_hash, _PHRASE.findall(text) or [text])
                )
        descriptors = _describe_nodes(page, config)
        return _layout_hash(descriptors), [
            (
                *descriptor,
                name_hash(" ".join(node.style)),
                list(phrase_hashes[node.id]),
                link_counts[node.id],
            )
            for descriptor, node in zip(descriptors, page.nodes)
        ]

    parsed = pages.select(_host(), _map_pages(build_outline, _OUTLINE_SCHEMA))
    nodes = parsed.select(
        "host", "page.layout", posexplode("page.nodes").alias("place", "entry")
    )
    return nodes.select("host", "layout", "place", "entry.*")


def build_site_style_trees(
    outlines: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Compute `pages`, `styles`, both importance scores and phrase `weight` per host and node.

    Entropies use the node's page count as the log base, so they range from 0 to 1. A link block
    outside an article is treated as a phrase that appears on every page.
    """
    sum_n_log_n = F.sum(col("count") * ln("count"))
    style_stats = (
        outlines.groupBy(*_NODE_KEY, "style")
        .agg(count("*").alias("count"), F.sum("links").alias("links"))
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("count").alias("pages"),
            count("*").alias("styles"),
            F.sum("links").alias("links"),
            sum_n_log_n.alias("alike"),
        )
    )
    phrase_stats = (
        outlines.select(*_NODE_KEY, explode("phrases").alias("phrase"))
        .groupBy(*_NODE_KEY, "phrase")
        .count()
        .groupBy(*_NODE_KEY)
        .agg(F.sum("count").alias("uses"), sum_n_log_n.alias("repeated"))
    )
    scale_expr = f"if(pages < {max(config.min_pages, 2)}, 0, 1 / ln(pages))"
    return (
        style_stats.join(phrase_stats, _NODE_KEY, "left")
        .fillna(0, ["uses", "repeated"])
        .selectExpr(
            *_NODE_KEY,
            "pages",
            "styles",
            f"1 - alike * {scale_expr} / pages as presentation",
            f"greatest(0, 1 - try_divide(repeated * {scale_expr} + links, uses + links)) as content",
            "(uses + links) / pages as weight",
        )
    )


def _host() -> Column:
    return normalize_text(regexp_extract(lower("url"), _HOST, 1)).alias("host")


def _map_pages(page_fn: Callable[[Page], tuple], schema: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [page_fn(parse_page(html)) for html in pages.to_pylist()], arrow_type
        )

    return map_text_batches(parse_batch, schema, "html").alias("page")


def _describe_nodes(page: Page, config: ExtractionConfig) -> list[tuple]:
    """Return `(id, parent_id, role, has_text, has_title)` for each node of the page.

    Descendants of a boilerplate node inherit its `FURNITURE` role. If the page declares an article
    with text, the remaining non-article nodes are `_OUTSIDE`: they may wrap the article, but their
    own text is excluded.
    """
    roles = {}
    text_nodes = {block.node for block in page.blocks}
    for node in page.nodes if config.trust_markup else ():
        roles[node] = FURNITURE if roles.get(node.parent) == FURNITURE else node.role
    candidates = [node for node, role in roles.items() if role != FURNITURE]
    if any(node.in_article for node in text_nodes.intersection(candidates)):
        roles.update((node, _OUTSIDE) for node in candidates if not node.in_article)
    return [
        (node.id, node.parent_id, roles.get(node), node in text_nodes, node.has_title)
        for node in page.nodes
    ]


def _layout_hash(descriptors: list[tuple]) -> int:
    return name_hash(str(descriptors))


def _select_content_nodes(
    outlines: DataFrame, style_trees: DataFrame, config: ExtractionConfig
) -> DataFrame:
    """Select the nodes whose text is retained, once per distinct host and layout."""

    def prune_batch(layouts: pa.Array) -> pa.Array:
        trees = ([_ScoredNode(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            (_prune(nodes, config.threshold) for nodes in trees), pa.list_(pa.int64())
        )

    layouts = outlines.drop("style", "phrases", "links").distinct()
    scored = lookup_join(layouts, style_trees, _NODE_KEY, "inner")
    nodes = sort_array(collect_list(struct(*_ScoredNode._fields))).alias("nodes")
    retained_ids = arrow_udf(prune_batch, "array<bigint>")("nodes").alias("kept")
    return (
        scored.groupBy("host", "layout")
        .agg(nodes)
        .select("host", "layout", retained_ids)
    )


class _ScoredNode(NamedTuple):
    """A layout node with its scores from the site style tree."""

    place: int
    node: int
    parent: int | None
    role: str | None
    has_text: bool
    has_title: bool
    styles: int
    presentation: float
    content: float
    weight: float

    @property
    def is_excluded(self) -> bool:
        return self.role in (FURNITURE, _OUTSIDE)

    @property
    def importance(self) -> float:
        """Importance of the node's own text, rounded so that summation order can't perturb a 0."""
        return 1.0 if self.role == ARTICLE else round(self.content, 9)


def _prune(nodes: list[_ScoredNode], threshold: float) -> list[int]:
    """Prune a layout's low-importance branches and return the ids of the retained text nodes.

    The main node has the highest weighted importance, and the path to it is never pruned. The
    smallest subtree containing both it and an important title is treated as the article and
    becomes the root.
    """
    eligible = [node for node in nodes if node.weight and not node.is_excluded]
    if not eligible:
        return []
    main_node = max(
        eligible, key=lambda node: (node.importance * node.weight, node.weight)
    )
    cutoff = threshold * main_node.importance
    branch_scores = _branch_importance(nodes)
    title_path_ids = set()
    for node in reversed(nodes):
        is_title = (
            node.has_title
            and node.role != FURNITURE
            and branch_scores[node.node] >= cutoff
        )
        if is_title or node.node in title_path_ids:
            title_path_ids.update((node.node, node.parent))

    parents = {
        node.node: node.parent for node in nodes if node.node not in title_path_ids
    }
    retained_ids, node_id = set(), main_node.node
    while node_id is not None:
        retained_ids.add(node_id)
        node_id = parents.get(node_id)
    for node in nodes:
        if node.parent in retained_ids and branch_scores[node.node] >= cutoff:
            retained_ids.add(node.node)
    return [
        node.node
        for node in eligible
        if node.node in retained_ids and node.importance >= cutoff
    ]


def _branch_importance(nodes: list[_ScoredNode]) -> dict[int, float]:
    """Compute composite importance bottom-up, weighting children and own text by phrase count.

    Low presentation importance never pulls a branch below its content score, since all articles
    may share the same structure.
    """
    composite = {}
    totals = Counter()
    weights = Counter()
    for node in reversed(nodes):
        node_id = node.node
        attenuation = ATTENUATION ** node.styles if weights[node_id] else 1.0
        if node.has_text and not node.is_excluded:
            totals[node_id] += node.importance * node.weight
            weights[node_id] += node.weight
        content_score = totals[node_id] / weights[node_id] if weights[node_id] else 0.0
        composite[node_id] = max(
            content_score,
            (1 - attenuation) * node.presentation + attenuation * content_score,
        )
        totals[node.parent] += composite[node_id] * weights[node_id]
        weights[node.parent] += weights[node_id]
    return composite
