"""Main-text extraction using site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data
Mining").

The pages of a host are merged into one tree, where elements at the same path map to the same node. A node is
important if it varies across pages. Its *presentation* importance is the entropy of its child arrangements. Its
*content* importance is one minus the entropy of its text blocks across pages, with link text given zero weight.
Boilerplate such as notices and menus scores near 0.

Pages with the same set of nodes share a *layout*. For each layout, the article branch is selected by its amount of
important text. All other branches are pruned, as are sub-branches with low importance relative to the article.

The tree is a table with one row per node, built by aggregation, so a host with most of the pages does not cause skew.
Pages are joined only to the short list of nodes for their layout.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from grantmill.llm.page_tree import Node, parse_page
from grantmill.llm.runtime import low_disk_usage, text_udf
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize

_NODE = pa.struct(
    {
        "node": pa.int64(),
        "above": pa.list_(pa.int64()),
        "tag": pa.string(),
        "is_article": pa.bool_(),
    }
)
_FEATURE = pa.struct(
    {
        "node": pa.int64(),
        "value": pa.int64(),
        "chars": pa.int32(),
        "plain_chars": pa.int32(),
    }
)
_OUTLINE = pa.struct(
    {"layout": pa.int64(), "nodes": pa.list_(_NODE), "features": pa.list_(_FEATURE)}
)
_CONTENT = pa.struct(
    {
        "layout": pa.int64(),
        "blocks": pa.list_(pa.struct({"node": pa.int64(), "text": pa.string()})),
    }
)

# Tags that can be the root of an article branch.
_BRANCH_TAGS = ("article", "body", "div", "main", "td")
# Within an article, these tags can legitimately repeat text from other articles, e.g. table cells.
_CONTENT_TAGS = ("dl", "ol", "table", "td", "tr", "ul")
# Weight of content importance relative to presentation importance.
_ATTENUATION = 0.9
# A branch without article markup needs a node with at least this content importance to qualify as the article.
_MIN_PEAK = 0.1


def main_texts(pages: DataFrame, min_importance: float = 0.4) -> DataFrame:
    """Extract the main text of each row's full `html`, returning `page_id`, `url`, `text` and `n_chars` (code points).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    one space in document order. Within the article, a branch is pruned if its importance is below `min_importance`
    times the article's. Scripts, forms and elements marked up as navigation, adverts, comments and so on are always
    removed. For a single-page host, markup, links and size are the only available signals.

    Null or empty `html`, or a page with no main text, yields an empty string. Pages whose `url` is null or has no
    host are grouped as one site. Duplicate rows are preserved, but identical pages of a host count once in its tree.
    No other columns are read.
    """
    spark = pages.sparkSession
    content = text_udf(
        spark, _extract_contents, from_arrow_type(_CONTENT).simpleString()
    )("html", _host())
    with low_disk_usage(spark):
        outlines = page_outlines(pages)
        tree = materialize(site_style_trees(outlines))
        content_nodes = materialize(
            _select_content_nodes(outlines, tree, min_importance)
        )
    blocks = pages.select("page_id", "url", content.alias("content")).select(
        "page_id", "url", "content.*"
    )
    joined = salted_join(blocks, content_nodes, ["layout"], "left", heavy=outlines)
    content_blocks = F.filter(
        "blocks", lambda block: F.array_contains("kept", block["node"])
    )
    texts = joined.select(
        "page_id", "url", F.array_join(content_blocks["text"], " ").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_outlines(pages: DataFrame) -> DataFrame:
    """Materialize each page's `site`, `version`, `layout`, `nodes` and hashed `features`, without its text."""
    outline = text_udf(
        pages.sparkSession, _extract_outlines, from_arrow_type(_OUTLINE).simpleString()
    )("html", _host())
    keys = [F.xxhash64(_host()).alias("site"), F.xxhash64("html").alias("version")]
    return materialize(
        pages.select(*keys, outline.alias("outline")).select(
            "site", "version", "outline.*"
        )
    )


def site_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute each `node`'s page count (`pages`) and `style_entropy`, plus per-page averages of its own `chars`,
    non-link `plain_chars`, and `text_entropy` summed over the non-link characters. Entropies are in nats.
    """
    distinct_pages = outlines.select("site", "version", "features").dropDuplicates(
        ["site", "version"]
    )
    features = (
        distinct_pages.select(F.inline("features"))
        .groupBy("node", "value")
        .agg(
            F.count("*").alias("uses"),
            F.sum("chars").alias("chars"),
            F.sum("plain_chars").alias("plain_chars"),
        )
    )
    style_count = F.when(F.col("chars").isNull(), F.col("uses"))
    page_count = F.sum(style_count)
    metrics = {
        "chars": "chars",
        "plain_chars": "plain_chars",
        "text_entropy": F.col("plain_chars") * F.log("uses"),
    }
    return features.groupBy("node").agg(
        page_count.alias("pages"),
        (F.log(page_count) - F.sum(style_count * F.log("uses")) / page_count).alias(
            "style_entropy"
        ),
        *[
            F.coalesce(F.sum(value) / page_count, F.lit(0.0)).alias(name)
            for name, value in metrics.items()
        ],
    )


def _score_branches(outlines: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute `importance` and `mass` (informative character count) for each `branch` of each `layout`.

    Entropies use the node's page count plus one as the log base, so a single page gives no evidence of boilerplate.
    Rare nodes use the layout's median page count instead; otherwise two copies of an article would mark it as noise.
    """
    layout_nodes = salted_join(
        outlines.select("layout", F.inline("nodes")).distinct(), tree, ["node"]
    )
    median_pages = F.median(F.when(F.col("tag") != "body", F.col("pages"))).over(
        Window.partitionBy("layout")
    )
    log_base = F.log1p(F.greatest("pages", median_pages))
    scored_nodes = layout_nodes.withColumns(
        {
            "presentation": F.least(F.col("style_entropy") / log_base, F.lit(1)),
            "informative": F.col("plain_chars") - F.col("text_entropy") / log_base,
        }
    )
    is_root = F.col("node") == F.col("branch")
    content_score = F.try_divide("informative", "chars")
    branch_nodes = scored_nodes.withColumn(
        "branch", F.explode(F.array_append("above", F.col("node")))
    )
    branches = branch_nodes.groupBy("layout", "branch").agg(
        F.max(
            F.when(
                is_root,
                F.struct("above", "tag", "is_article", "presentation", "informative"),
            )
        ).alias("own"),
        F.sum("informative").alias("mass"),
        F.sum("chars").alias("chars"),
        F.sum("plain_chars").alias("plain_chars"),
        F.max(content_score).alias("peak"),
        (F.count_if((F.col("tag") == "h1") & (content_score > 1 / 2)) > 0).alias(
            "has_headline"
        ),
    )
    importance = _ATTENUATION * F.try_divide("mass", "chars") + (
        1 - _ATTENUATION
    ) * F.col("own.presentation")
    return branches.withColumn("importance", importance)


def _select_content_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each `layout` with the ids of its main-content nodes in `kept`."""
    layout_window = Window.partitionBy("layout")
    tag = F.col("own.tag")
    branches = _score_branches(outlines, tree).withColumns(
        {
            "share": F.try_divide("mass", F.max("mass").over(layout_window)),
            "plain_share": F.try_divide(
                "plain_chars", F.max("plain_chars").over(layout_window)
            ),
            "any_headline": F.max("has_headline").over(layout_window),
        }
    )
    candidate = F.struct(
        _article_priority().alias("claim"),
        "branch",
        "importance",
        "has_headline",
        tag.alias("tag"),
    )
    annotated = branches.withColumn(
        "article", F.max(candidate).over(layout_window)
    ).where("article.claim IS NOT NULL")
    path = F.array_append("own.above", F.col("branch"))
    is_external_headline = (
        (tag == "h1") & F.col("has_headline") & ~F.col("article.has_headline")
    )
    article_branches = annotated.where(
        F.array_contains(path, F.col("article.branch")) | is_external_headline
    )

    may_repeat = tag.isin(*_CONTENT_TAGS) & (F.col("article.tag") != "body")
    importance = F.when(may_repeat, F.try_divide("plain_chars", "chars")).otherwise(
        F.col("importance")
    )
    is_noise = (tag != "h1") & (
        importance < min_importance * F.col("article.importance")
    )
    layout_paths = article_branches.groupBy("layout").agg(
        F.collect_list(F.when(is_noise, F.col("branch"))).alias("noise"),
        F.collect_list(path).alias("paths"),
    )
    clean_paths = F.filter("paths", lambda nodes: ~F.arrays_overlap(nodes, "noise"))
    return layout_paths.select(
        "layout",
        F.transform(clean_paths, lambda nodes: F.element_at(nodes, -1)).alias("kept"),
    )


def _article_priority() -> Column:
    """Return a branch's priority as the article candidate (higher is better), or null if it is ineligible.

    A branch marked up as an article ranks first, provided it contains the headline or enough of the page's text.
    The fallback is the deepest branch that contains the headline and either most of the important text or over a
    quarter of it in its own paragraphs. If the layout has no headline, the fallback requires over two thirds.
    """
    share = F.col("share")
    has_headline = F.col("has_headline")
    any_headline = F.col("any_headline")
    own_share = share * F.try_divide("own.informative", "mass")
    by_markup = (
        has_headline
        | (share > 1 / 2)
        | (~any_headline & ((share > 1 / 4) | (F.col("plain_share") > 1 / 2)))
    )
    by_text = F.when(
        any_headline, has_headline & ((share > 1 / 2) | (own_share > 1 / 4))
    ).otherwise(share > 2 / 3)
    is_container = F.col("own.tag").isin(*_BRANCH_TAGS) | (
        has_headline & (F.col("own.tag") == "section")
    )
    markup_priority = F.when(
        F.col("own.is_article") & by_markup,
        F.array(2 + has_headline.cast("int"), share),
    )
    return markup_priority.when(
        is_container & by_text & (F.col("peak") >= _MIN_PEAK),
        F.array(F.lit(1), F.size("own.above")),
    )


def _host() -> Column:
    return F.lower(
        F.regexp_extract(
            F.coalesce("url", F.lit("")), r"^(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#]*)", 1
        )
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def _compute_node_and_layout_ids(
    host: str, nodes: Sequence[Node]
) -> tuple[list[int], int]:
    """Return the site-tree ids of a page's nodes, and the page's layout id."""
    node_ids = [_hash(f"{host} {node.path}") for node in nodes]
    return node_ids, _hash(str(sorted(set(node_ids))))


def _extract_outlines(pages: pa.Array, hosts: pa.Array) -> pa.Array:
    """Extract each page's style tree features: its hashed node styles and text blocks.

    A layout's nodes are emitted only for the first page in the batch with that layout.
    """
    outlines, seen_layouts = [], set()
    for page, host in zip(pages.to_pylist(), hosts.to_pylist()):
        nodes, blocks = parse_page(page or "")
        ids, layout_id = _compute_node_and_layout_ids(host, nodes)
        features = {
            (node_id, _hash(f"<{node.style}")): (None, None)
            for node_id, node in zip(ids, nodes)
        }
        for block in blocks:
            features[ids[block.node], _hash(f">{block.text}")] = (
                len(block.text),
                len(block.text) - block.link_chars,
            )
        layout_nodes = []
        if layout_id not in seen_layouts:
            seen_layouts.add(layout_id)
            for node_id, node in zip(ids, nodes):
                ancestors = (
                    [*layout_nodes[node.parent][1], ids[node.parent]]
                    if layout_nodes
                    else []
                )
                layout_nodes.append((node_id, ancestors, node.tag, node.is_article))
        outlines.append(
            (
                layout_id,
                layout_nodes,
                [(*key, *sizes) for key, sizes in features.items()],
            )
        )
    return pa.array(outlines, _OUTLINE)


def _extract_contents(pages: pa.Array, hosts: pa.Array) -> pa.Array:
    """Extract each page's layout id and its text blocks with their node ids."""
    contents = []
    for page, host in zip(pages.to_pylist(), hosts.to_pylist()):
        nodes, blocks = parse_page(page or "")
        ids, layout_id = _compute_node_and_layout_ids(host, nodes)
        contents.append(
            (layout_id, [(ids[block.node], block.text) for block in blocks])
        )
    return pa.array(contents, _CONTENT)
