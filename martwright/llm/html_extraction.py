"""Extract the main text of web pages by inferring each site's template and removing boilerplate.

Pages are grouped by host, and large hosts are hash-partitioned into groups of bounded size. Each
group infers a template from all of its pages (see ``html_template``). Static template text is
dropped, as are slots with high link density and those marked up as menus, adverts, forms, comments
or similar. The article consists of its title and the remaining slots inside the template element
that contains most of the body text across pages.
"""

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    floor,
    least,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from martwright.llm.html_blocks import CONTAINERS, HEADINGS, Node, parse_page
from martwright.llm.html_template import Page, Template, infer_template
from martwright.operators.joins import join_dimension
from martwright.scratch import materialize
from martwright.session import apply_defaults

GROUP_BYTES = 4 * 2**20
# Approximate memory overhead of a parsed page, on top of its raw HTML.
_BYTES_PER_PAGE = 12 * 2**10
# Approximate minimum group size regardless of page size, so a template can still be inferred.
_MIN_PAGES_PER_GROUP = 24

_ARTICLE_TAGS = ("article", "main")
# Score multiplier for text inside an article tag.
_ARTICLE_WEIGHT = 8
_DOMINANT_SHARE = 2 / 3
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)(reader )?(comments|responses|replies|leave a reply|commentaires|kommentare|comentarios)"
)


def extract_main_text(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML gives an empty string. Pages without a host
    are grouped together. Duplicate pages each get a row, but count once for template inference.
    """
    apply_defaults(pages.sparkSession)
    host = lower(regexp_extract(nvl("url", lit("")), r"://([^/?#]*)", 1))
    df = pages.select(
        "page_id",
        "url",
        nvl("html", lit("")).alias("html"),
        xxhash64(host).alias("site"),
    )
    site_bytes = F.sum(octet_length("html") + _BYTES_PER_PAGE)
    n_groups = least(
        ceil(site_bytes / group_bytes), floor(count("*") / _MIN_PAGES_PER_GROUP)
    )
    sites = df.groupBy("site").agg(n_groups.alias("groups"))
    large_sites = materialize(sites.filter("groups > 1"))
    salt = pmod(xxhash64("page_id", "url", "html"), nvl("groups", lit(1)))
    return (
        join_dimension(df, large_sites, "site", "left")
        .select(*df.columns, salt.alias("group"))
        .groupBy("site", "group")
        .applyInArrow(
            _extract_group, df.selectExpr("page_id", "url", "html AS text").schema
        )
    )


def extract_site_texts(html_docs: Sequence[str]) -> list[str]:
    """Extract the main text of each page in a batch from a single site."""
    distinct_docs = sorted(set(html_docs))
    pages = [parse_page(html) for html in distinct_docs]
    for page in pages:
        _propagate_boilerplate(page)
    template = infer_template(pages)
    for page in pages:
        _mark_comments(page, template)
    articles = _extract_article_blocks(pages, template)
    char_counts = Counter()
    for article in articles:
        for block in article:
            char_counts[block in template.slots] += len(block.text)
    if char_counts[False] > char_counts[True]:
        # The pages are versions of one article, so their shared text is content, not template.
        template = infer_template(pages, with_text=False)
        articles = _extract_article_blocks(pages, template)
    text_by_html = {
        html: "\n".join(block.text for block in article if block in template.slots)
        for html, article in zip(distinct_docs, articles)
    }
    return [text_by_html[html] for html in html_docs]


def _extract_group(group: pa.Table) -> pa.Table:
    html_docs = [
        html.decode(errors="replace")
        for html in group["html"].cast(pa.binary()).to_pylist()
    ]
    texts = pa.array(extract_site_texts(html_docs), pa.string())
    return group.select(["page_id", "url"]).append_column("text", texts)


def _propagate_boilerplate(page: Page) -> None:
    """Propagate the boilerplate flag from each node to its descendants.

    Wrappers that contain the title and most of the text are exempt, as are headings in an article's
    own header.
    """
    char_counts = _sum_subtrees(page, {node: len(node.text) for node in page})
    title_counts = _sum_subtrees(
        page, {node: 1 for node in page if node.tag in ("h1", "main")}
    )
    for node in page[1:]:
        contains_article = (
            title_counts[node]
            and char_counts[node] > _DOMINANT_SHARE * char_counts[page[0]]
        )
        is_wrapper = contains_article or node.tag in ("html", "body")
        ancestor = node.parent
        if (
            node.tag in HEADINGS
            and ancestor.tag == "header"
            and ancestor.parent.tag == "article"
        ):
            ancestor = ancestor.parent
        node.is_furniture = ancestor.is_furniture or (
            node.is_furniture and not is_wrapper
        )


def _mark_comments(page: Page, template: Template) -> None:
    """Flag comment sections as boilerplate if their heading is part of the template."""
    headings = {
        node.parent
        for node in page
        if _COMMENTS_HEADING.fullmatch(node.text)
        if node.parent.tag in HEADINGS and node not in template.slots
    }
    sections = set()
    for node in page[1:] if headings else ():
        if node in headings:
            sections.add(node.parent)
        if node.parent in sections:
            sections.add(node)
            node.is_furniture = True


def _sum_subtrees(page: Page, node_values: dict[Node, int]) -> Counter:
    """Return the sum of the values in each node's subtree."""
    totals = Counter(node_values)
    for node in reversed(page[1:]):
        totals[node.parent] += totals[node]
    return totals


def _get_subtree_nodes(page: Page, roots: set[Node]) -> set[Node]:
    for node in page:
        if node.parent in roots:
            roots.add(node)
    return roots


def _extract_article_blocks(
    pages: Sequence[Page], template: Template
) -> list[list[Node]]:
    """Return the text blocks of each page's main element, excluding boilerplate and link lists."""
    excess_link_chars = Counter()
    for block, slot in template.slots.items():
        excess_link_chars[slot] += block.link_chars - _DOMINANT_SHARE * len(block.text)

    candidates, scores = [], Counter()
    for page in pages:
        article_nodes = _get_subtree_nodes(
            page, {node for node in page if node.tag in _ARTICLE_TAGS}
        )
        blocks = [
            node
            for node in page
            if node.text and not node.is_furniture
            if node in article_nodes
            or node.parent.tag == "h1"
            or excess_link_chars[template.slots.get(node)] <= 0
        ]
        weights = {
            block: len(block.text) * (_ARTICLE_WEIGHT if block in article_nodes else 1)
            for block in blocks
            if block in template.slots
        }
        candidates.append(blocks)
        scores.update(_sum_subtrees(page, weights))

    # Score template elements across all pages so that short articles are still found.
    shares = {}
    for nodes in template.roles:
        share = sum(scores[n] for n in nodes) / max(
            1, sum(scores[n.parent] for n in nodes)
        )
        shares.update(dict.fromkeys(nodes, share))

    regions = (
        _get_main_nodes_with_title(page, _find_main_element(page, scores, shares))
        for page in pages
    )
    return [
        [b for b in blocks if b in region]
        for blocks, region in zip(candidates, regions)
    ]


def _get_main_nodes_with_title(page: Page, main: Node) -> set[Node]:
    """Return the main element's subtree, adding the previous sibling's title if it has none."""
    region = _get_subtree_nodes(page, {main})
    if (
        not main.parent
        or main.parent.tag in ("html", "body")
        or any(n.tag == "h1" for n in region)
    ):
        return region
    main_idx = main.parent.children.index(main)
    sibling_subtree = _get_subtree_nodes(
        page, set(main.parent.children[:main_idx][-1:])
    )
    return region | _get_subtree_nodes(
        page, {node for node in sibling_subtree if node.tag == "h1"}
    )


def _find_main_element(page: Page, scores: Counter, shares: dict[Node, float]) -> Node:
    """Find the element that contains the page's main content.

    Descends while one child container has most of the content and no sibling paragraph or heading.
    """
    article_counts = _sum_subtrees(
        page, {n: 1 for n in page if n.tag in _ARTICLE_TAGS and not n.is_furniture}
    )
    element = page[0]

    def get_share(child: Node) -> float:
        return shares.get(child, scores[child] / max(1, scores[element]))

    while element.tag != "article":
        best = max(
            (c for c in element.children if c.tag in CONTAINERS),
            key=get_share,
            default=None,
        )
        if best is None:
            break
        has_all_articles = (
            0
            < article_counts[best]
            == sum(article_counts[child] for child in element.children)
        )
        has_sibling_text = any(
            scores[c] for c in element.children if c.tag == "p" or c.tag in HEADINGS
        )
        if get_share(best) < (
            1 - _DOMINANT_SHARE if has_all_articles else _DOMINANT_SHARE
        ) or (has_sibling_text and not article_counts[best]):
            break
        element = best
    return element
