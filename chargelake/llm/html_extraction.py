"""Extract the main text of web pages using per-host wrapper induction.

Each distinct page is aligned with its host's exemplar tree, which assigns every text block to a slot.
Spark counts text frequencies per slot across the pages that populate it. Recurring slots and texts form
the host's template; variable slots are content. Ads and reader comments also vary, so content is kept
only if it is not marked up as boilerplate and is associated with the headline.

Tasks never load a whole host: they need only one page, the exemplar and the template for that page's slots.
"""

import json
from collections import Counter
from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    length,
    make_valid_utf8,
    when,
)

from chargelake.llm.batches import apply_arrow_udf
from chargelake.llm.columns import carried, null_to_empty, unpack_results
from chargelake.llm.dom import Block, Element, Shape, parse, align_slot_paths
from chargelake.llm.url_filter import url_host
from chargelake.operators.hot_keys import look_up, look_up_with_staging
from chargelake.operators.reduce import first_per_key
from chargelake.operators.staging import stage_with_metrics, stage_table

_OUTLINE_TYPE = """content bigint, shape string, shape_key bigint, labels int,
    blocks array<struct<place: int, text_hash: bigint>>"""

_SHAPE = ["host", "shape_key"]
_SLOT = ["host", "slot"]


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, constant_share: float = 0.9
) -> DataFrame:
    """Replace `html` with `text` (the article's blocks separated by blank lines) and its length, `n_chars`.

    Wrapper induction requires `min_pages` distinct pages per host; with fewer, all slots are treated as
    variable. Each slot is evaluated over the pages that populate it, regardless of their share of the host.
    A slot is part of the template if at least `min_pages` pages populate it and at least `constant_share` of
    its texts recur on other pages. Within a variable slot, a text is part of the template if it appears there
    on at least `constant_share` of those pages and at least `2 * min_pages` pages. Duplicate pages count once.

    Null or empty HTML yields empty text. Malformed markup is parsed on a best-effort basis, and pages are
    never truncated. No wrapper is applied when `url` is null or has no host. Each input row produces one
    output row, so null ids and duplicate rows need no special handling. Other columns pass through unless
    an output column has the same name. Empty input returns an empty DataFrame.
    """
    html = make_valid_utf8(null_to_empty("html")).alias("html")
    with_host = pages.select(
        carried(pages.drop("html")), url_host().alias("host"), html
    )
    wrappers = stage_with_metrics(
        _detect_templates(with_host, min_pages, constant_share)
    )
    with_shape_key = with_host.withColumn(
        "shape_key", apply_arrow_udf(_shape_key, "bigint", "html")
    )
    with_wrapper = look_up_with_staging(with_shape_key, wrappers, _SHAPE, "left")
    text = apply_arrow_udf(
        _extract_main_text,
        "string",
        "html",
        "slots",
        "template_slots",
        "template_texts",
    )
    extracted = with_wrapper.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return unpack_results(extracted, "text", "n_chars")


def _detect_templates(
    pages: DataFrame, min_pages: int, constant_share: float
) -> DataFrame:
    """Compute `slots`, `template_slots` and `template_texts` per (`host`, `shape_key`) from (`host`, `html`) rows.

    Each row holds only the template for its shape, so its size does not grow with the host's other layouts.
    The exemplar is the shape with the most distinct labels. Ties go to the shortest, then the first in sort order.
    """
    outlines = pages.filter("host != ''").select(
        "host",
        apply_arrow_udf(_extract_outline, _OUTLINE_TYPE, "html").alias("outline"),
    )
    outlines = stage_table(outlines.select("host", "outline.*"))
    deduplicated = stage_table(
        first_per_key(outlines, ["host", "content"], ["shape", "blocks"])
    )
    hosts = deduplicated.groupBy("host").agg(
        expr("min(struct(-labels, length(shape), shape)).shape AS exemplar"),
        count("*").alias("host_pages"),
    )

    # Duplicate pages can differ in their boilerplate, so align the shapes of all pages.
    shapes = outlines.select(*_SHAPE, "shape").distinct()
    shapes = look_up(
        shapes, hosts.filter(col("host_pages") >= min_pages), ["host"], "inner"
    )
    slots = apply_arrow_udf(_compute_slot_hashes, "array<bigint>", "shape", "exemplar")
    shapes = stage_with_metrics(shapes.select(*_SHAPE, slots.alias("slots")))

    templates = _templates(
        look_up(deduplicated, shapes, _SHAPE, "inner"), min_pages, constant_share
    )
    shape_slots = shapes.rows.select(
        *_SHAPE, explode(array_distinct("slots")).alias("slot")
    )
    wrappers = look_up(shape_slots, templates, _SLOT, "inner").groupBy(*_SHAPE)
    wrappers = wrappers.agg(
        expr("collect_list(slot) FILTER (WHERE is_template) AS template_slots"),
        flatten(collect_list("constants")).alias("template_texts"),
    )
    return wrappers.join(shapes.for_join(), _SHAPE)


def _templates(
    aligned_pages: DataFrame, min_pages: int, constant_share: float
) -> DataFrame:
    """Return each (`host`, `slot`) that is a template slot (`is_template`) or has template texts (`constants`)."""
    slot_texts_expr = "transform(blocks, block -> struct(slots[block.place] AS slot, block.text_hash))"
    page_texts = aligned_pages.selectExpr(
        "host", f"array_distinct({slot_texts_expr}) AS texts"
    )
    slot_counts = page_texts.select(
        "host", explode(array_distinct("texts.slot")).alias("slot")
    )
    slot_counts = slot_counts.groupBy(*_SLOT).agg(count("*").alias("slot_pages"))
    text_counts = (
        page_texts.select("host", inline("texts"))
        .groupBy(*_SLOT, "text_hash")
        .agg(count("*").alias("pages"))
    )

    text_pages = col("pages")
    slot_pages = col("slot_pages")
    is_constant = (text_pages >= constant_share * slot_pages) & (
        text_pages >= 2 * min_pages
    )
    slots = look_up(
        text_counts, slot_counts.filter(slot_pages >= min_pages), _SLOT, "inner"
    ).groupBy(*_SLOT)
    slots = slots.agg(
        (
            F.sum(when(text_pages > 1, text_pages))
            >= constant_share * F.sum(text_pages)
        ).alias("is_template"),
        collect_list(when(is_constant, col("slot").bitwiseXOR(col("text_hash")))).alias(
            "constants"
        ),
    )
    return slots.filter("is_template OR size(constants) > 0")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _extract_outline(html: str) -> tuple:
    """Extract the page features needed for wrapper induction, deduplicating blocks by position and text hash."""
    shape, blocks = parse(html)
    block_keys = {(block.element.place, _hash(block.text)) for block in blocks}
    labels = {
        ancestor.label
        for element in {block.element for block in blocks}
        for ancestor in element.lineage()
    }
    content_hash = _hash("\n".join(block.text for block in _remove_boilerplate(blocks)))
    shape_json = json.dumps(shape)
    return content_hash, shape_json, _hash(shape_json), len(labels), sorted(block_keys)


def _shape_key(html: str) -> int:
    return _hash(json.dumps(parse(html)[0]))


def _as_shape(nested: list) -> Shape:
    return nested[0], tuple(map(_as_shape, nested[1]))


def _compute_slot_hashes(shape: str, exemplar: str) -> list[int]:
    return list(
        map(
            _hash,
            align_slot_paths(
                _as_shape(json.loads(shape)), _as_shape(json.loads(exemplar))
            ),
        )
    )


def _extract_main_text(
    html: str,
    slots: list | None,
    template_slots: list | None,
    template_texts: list | None,
) -> str:
    blocks = _remove_boilerplate(parse(html)[1])
    if slots is not None:
        blocks = (
            _remove_template_blocks(
                blocks, slots, set(template_slots), set(template_texts)
            )
            or blocks
        )
    return "\n\n".join(block.text for block in _select_article_blocks(blocks))


def _remove_template_blocks(
    blocks: list[Block], slots: Sequence[int], template_slots: set, template_texts: set
) -> list[Block]:
    """Filter out blocks that belong to the host's template.

    Near-duplicate pages make real article text recur. Within an `article` element or a variable slot, recurring
    text is therefore removed only if it is at most half of the characters. Article headlines are always kept.
    """
    classified_blocks = []
    net_content_chars = Counter()
    for block in blocks:
        slot = slots[block.element.place]
        article = _find_enclosing_element(block.element, "article")
        is_template = (
            slot in template_slots
            or bool(template_texts)
            and slot ^ _hash(block.text) in template_texts
        )
        is_template = is_template and not (article and block.element.tag == "h1")
        scope = article or (None if slot in template_slots else slot)
        net_content_chars[scope] += -len(block.text) if is_template else len(block.text)
        classified_blocks.append((block, is_template, scope))
    return [
        block
        for block, is_template, scope in classified_blocks
        if not is_template or scope is not None and net_content_chars[scope] < 0
    ]


def _find_enclosing_element(element: Element, role: str) -> Element | None:
    while element and element.role != role:
        element = element.parent
    return element


def _count_chars_by_element(blocks: Sequence[Block]) -> Counter:
    """Count the text characters in each element's subtree."""
    char_counts = Counter()
    for block in blocks:
        for element in block.element.lineage():
            char_counts[element] += len(block.text)
    return char_counts


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks in boilerplate elements. Elements containing `main`, or a headline and most text, are exempt."""
    char_counts = _count_chars_by_element(blocks)
    half_total = sum(len(block.text) for block in blocks) / 2
    boilerplate = {element for element in char_counts if element.is_furniture}
    for landmark in (
        element for element in char_counts if element.role in ("h1", "main")
    ):
        boilerplate -= {
            element
            for element in landmark.lineage()
            if landmark.role == "main" or char_counts[element] > half_total
        }
    return [
        block for block in blocks if boilerplate.isdisjoint(block.element.lineage())
    ]


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select the blocks in the article container. Link-only blocks outside an `article` are treated as navigation."""
    headlines = _find_headlines(blocks)
    articles = {
        _find_enclosing_element(block.element, "article") for block in headlines
    } - {None}
    if articles:
        return [
            block
            for block in blocks
            if _find_enclosing_element(block.element, "article") in articles
        ]

    body = [
        block for block in blocks if block.element.tag != "h1" and not block.is_link
    ]
    char_counts = _count_chars_by_element(body)
    half_total = sum(len(block.text) for block in body) / 2
    containers = [
        element
        for element, size in char_counts.items()
        if size > half_total and _is_standalone(element)
    ]
    headline_ancestors = {
        element for block in headlines[:1] for element in block.element.lineage()
    }
    candidates = [
        element
        for element in containers
        if element.role in ("article", "main") or element in headline_ancestors
    ]
    article_root = min(candidates, key=char_counts.get, default=None)

    def is_article_block(block: Block) -> bool:
        is_inside = article_root is None or article_root in block.element.lineage()
        return is_inside and not (
            block.is_link and _find_enclosing_element(block.element, "article") is None
        )

    return [
        block for block in blocks if block in headlines[:1] or is_article_block(block)
    ]


def _find_headlines(blocks: list[Block]) -> list[Block]:
    """Return the `h1` blocks. If another heading exists, skip link-only ones outside an article as the site name."""
    h1_blocks = [block for block in blocks if block.element.tag == "h1"]
    headlines = [
        block
        for block in h1_blocks
        if not block.is_link or _find_enclosing_element(block.element, "article")
    ]
    first_article_tag = next(
        (
            block.element.tag
            for block in blocks
            if _find_enclosing_element(block.element, "article")
        ),
        None,
    )
    return headlines if headlines or first_article_tag == "h2" else h1_blocks


def _is_standalone(element: Element) -> bool:
    """Return whether the element could hold a full article: it is a table cell or no sibling shares its label."""
    if element.parent is None or element.tag == "td":
        return True
    return (
        sum(sibling.label == element.label for sibling in element.parent.children) == 1
    )
