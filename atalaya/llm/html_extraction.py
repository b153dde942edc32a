"""Extract the main text of web pages using templates inferred from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A *token* is a
container or text block, identified by its path in the page. Tokens that a site's template emits
together have the same count on each page, so they share an *occurrence vector*. Equivalence classes
that are large, frequent and consistently ordered are nested to form the template. Content between
template tokens fills the template's *slots*, and the slot with the most prose is the article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.llm import ragged, urls
from atalaya.llm.html_blocks import MIN_NON_LINK_RATIO, TextBlock, Container, parse_page
from atalaya.llm.runtime import scratch_tables, settle, ship_library
from atalaya.operators.joins import LookupTable, lookup_join

_TOKEN_FIELDS = ("token", "parent", "count", "position", "prose")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each page (``page_id``, ``url``, ``html``).

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It excludes other template slots, static template
    text and anything marked up as boilerplate (menus, ads, forms, comments, etc.). If a host has no
    template, extraction falls back to the page's own containers. Null HTML or HTML without text
    yields an empty string. Pages without a URL are grouped as a single host.

    ``templates`` defaults to the result of ``infer_templates`` on ``pages``.
    """
    ship_library(pages.sparkSession)
    templates = infer_templates(pages) if templates is None else templates
    fields = ("token", "prose", "pages")
    host_templates = templates.groupBy("host").agg(
        F.collect_list(F.struct(*fields)).alias("all")
    )
    host_templates = host_templates.select("host", *(f"all.{name}" for name in fields))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_size(batches, "html"):
            rows = zip(*(batch[name].to_pylist() for name in ("html", "host", *fields)))
            texts = []
            for html, host, tokens, *token_stats in rows:
                template, support = (
                    dict(zip(tokens or (), values or ())) for values in token_stats
                )
                texts.append(
                    _extract_page_text(*parse_page(html, host), template, support)
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    joined = lookup_join(
        _select_pages_with_host(pages), host_templates, ["host"], "left"
    )
    schema = joined.select("page_id", "url").schema.toNullable().add("text", "string")
    return joined.mapInArrow(extract_batches, schema)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_page_ratio: float = 0.2
) -> DataFrame:
    """Infer each host's template and return one row per template token.

    The columns are ``host``, ``token``, ``parent`` (the parent container's token), ``class_id``,
    ``pages`` (the number of pages containing the token) and ``prose`` (for a container, the mean
    number of non-link characters in its variable text).

    An equivalence class is valid if it has at least two tokens, including a container, that occur
    in a consistent order on at least ``min_pages`` pages and ``min_page_ratio`` of the host's
    pages. This bounds a template's token count to that of 1 / ``min_page_ratio`` average pages.
    Occurrence vectors are compared by hash sums, which are partially aggregated before the shuffle,
    so a host's pages are never collected into a single task.

    Pages are deduplicated by host and HTML, since duplicates do not reveal which content varies.
    """
    ship_library(pages.sparkSession)
    with scratch_tables(pages.sparkSession) as materialize:
        occurrences = materialize(
            _extract_token_occurrences(_select_pages_with_host(pages))
        )
        vector_cols = ("page", "count")
        token_stats = occurrences.groupBy("host", "token", "parent").agg(
            F.count("*").alias("pages"),
            F.xxhash64(
                F.sum(F.hash(*vector_cols)), F.bit_xor(F.xxhash64(*vector_cols))
            ).alias("vector"),
            F.sum("prose").alias("prose"),
        )
        token_stats = materialize(token_stats)

        host_page_counts = token_stats.filter("parent IS NULL").selectExpr(
            "host", "pages AS host_pages"
        )
        class_window = Window.partitionBy("class_id")
        candidates = (
            token_stats.filter(F.col("pages") >= min_pages)
            .join(host_page_counts, "host")
            .filter(F.col("pages") >= min_page_ratio * F.col("host_pages"))
            .withColumn("class_id", F.xxhash64("host", "pages", "vector"))
            .withColumn("is_large", F.count("*").over(class_window) > 1)
            .withColumn(
                "has_container", F.bool_or(F.isnull("prose")).over(class_window)
            )
            .filter("is_large AND has_container")
            .select("host", "token", "parent", "class_id", "pages")
        )
        candidates = LookupTable(candidates, ["token"])
        token_positions = candidates.join(
            occurrences.select("page", "token", "position")
        )
        template = materialize(
            candidates.table.join(_filter_ordered_classes(token_positions), "class_id")
        )

        variable_tokens = token_stats.filter("prose IS NOT NULL").join(
            template, "token", "anti"
        )
        slots = variable_tokens.groupBy(F.col("parent").alias("token")).agg(
            F.sum("prose").alias("prose")
        )
        mean_prose = (F.zeroifnull("prose") / F.col("pages")).alias("prose")
        template = template.join(slots, "token", "left")
        return settle(
            template.select("host", "token", "parent", "class_id", "pages", mean_prose)
        )


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    host = F.make_valid_utf8(urls.extract_host("url")).alias("host")
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    return pages.select("page_id", "url", host, html)


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per token per distinct page; ``prose`` counts non-link characters."""
    token_type = pa.list_(pa.struct([(name, pa.int64()) for name in _TOKEN_FIELDS]))

    def tokenize_page(html: str, host: str) -> list[tuple]:
        containers, blocks = parse_page(html, host)
        counts = Counter(x.role for x in blocks)
        first_blocks = {x.role: x for x in reversed(blocks)}
        return [
            (x.role, x.parent and x.parent.role, 1, x.position, None)
            for x in containers
        ] + [
            (role, x.parent.role, counts[role], x.position, counts[role] * x.unlinked)
            for role, x in first_blocks.items()
        ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_size(batches, "html"):
            tokens = list(
                map(tokenize_page, batch["html"].to_pylist(), batch["host"].to_pylist())
            )
            yield batch.drop_columns("html").append_column(
                "tokens", pa.array(tokens, token_type)
            )

    fields_ddl = ", ".join(f"{name}: bigint" for name in _TOKEN_FIELDS)
    return (
        pages.select("host", F.xxhash64("html").alias("page"), "html")
        .mapInArrow(
            tokenize_batches,
            f"host string, page bigint, tokens array<struct<{fields_ddl}>>",
        )
        .dropDuplicates(["host", "page"])
        .select("host", "page", F.inline("tokens"))
    )


def _filter_ordered_classes(token_positions: DataFrame) -> DataFrame:
    """Return the IDs of classes whose tokens appear in the same order on every page."""
    order_hash = F.xxhash64(
        F.sort_array(F.collect_set(F.struct("position", "token"))).token
    )
    by_class = (
        token_positions.groupBy("page", "class_id")
        .agg(order_hash.alias("order"))
        .groupBy("class_id")
    )
    is_ordered = (F.min("order") == F.max("order")).alias("is_ordered")
    return by_class.agg(is_ordered).filter("is_ordered").select("class_id")


def _extract_page_text(
    containers: Sequence[Container],
    blocks: Sequence[TextBlock],
    template: Mapping[int, float],
    support: Mapping[int, int],
) -> str:
    blocks = _remove_boilerplate(containers, blocks)
    if not blocks:
        return ""

    # Classes are nested: a token matches the template only if its parent container also matches.
    matched = {None}
    for token in (*containers, *blocks):
        if token.role in template and token.parent in matched:
            matched.add(token)

    # Score each slot by its variable prose length: the host mean plus this page's, down-weighted.
    variable_chars, total_chars = Counter(), Counter()
    for block in blocks:
        variable_chars[block.parent] += block.unlinked * (block not in matched)
        total_chars[block.parent] += block.unlinked
    mean_chars = {
        slot: template[slot.role] if slot in matched else 0 for slot in total_chars
    }
    slots = _find_semantic_slots(containers, blocks) or total_chars
    best_slot = max(
        slots,
        key=lambda slot: (
            mean_chars[slot] + variable_chars[slot] / 4,
            total_chars[slot],
        ),
    )

    blocks = _select_article_blocks(containers, blocks, best_slot)
    static_blocks = matched.intersection(blocks)
    # Text shared by only some of the slot's pages is content if it is longer than the variable text.
    slot_support = support[best_slot.role] if best_slot in matched else 0
    shared_blocks = {
        block for block in static_blocks if support[block.role] < slot_support
    }
    if _count_non_link_chars(shared_blocks) > _count_non_link_chars(
        blocks
    ) - _count_non_link_chars(static_blocks):
        static_blocks -= shared_blocks
    # Keep static text if it is the whole article or exceeds the mean variable text length, since
    # the pages are then duplicates of the same article.
    mean_variable_chars = sum(
        mean_chars[slot] for slot in {block.parent for block in blocks}
    )
    if (
        _count_non_link_chars(static_blocks) < _count_non_link_chars(blocks)
        and _count_non_link_chars(static_blocks) <= mean_variable_chars
    ):
        blocks = [block for block in blocks if block not in static_blocks]
    return "\n".join(block.text for block in blocks)


def _count_non_link_chars(blocks: Iterable[TextBlock]) -> int:
    return sum(block.unlinked for block in blocks)


def _find_semantic_slots(
    containers: Sequence[Container], blocks: Sequence[TextBlock]
) -> list[Container]:
    """Return prose slots in a titled ``article``, falling back to any ``article``, then ``main``."""
    slots = list(dict.fromkeys(block.parent for block in blocks if block.unlinked))
    titled_articles = {block.parent.article for block in blocks if block.tag == "h1"}
    if article_slots := [slot for slot in slots if slot.article]:
        return [
            slot for slot in article_slots if slot.article in titled_articles
        ] or article_slots
    main_containers = _collect_subtrees(
        containers, (x for x in containers if x.tag == "main")
    )
    return [slot for slot in slots if slot in main_containers]


def _collect_subtrees(
    containers: Sequence[Container], roots: Iterable[Container]
) -> set[Container]:
    subtree_nodes = set(roots)
    for container in containers:
        if container.parent in subtree_nodes:
            subtree_nodes.add(container)
    return subtree_nodes


def _subtree_sums(
    containers: Sequence[Container], values: Iterable[tuple[Container, int]]
) -> Counter:
    sums = Counter()
    for container, value in values:
        sums[container] += value
    for container in reversed(containers):
        sums[container.parent] += sums[container]
    return sums


def _remove_boilerplate(
    containers: Sequence[Container], blocks: Sequence[TextBlock]
) -> list[TextBlock]:
    """Drop blocks in boilerplate containers, unless the container wraps the page's article."""
    prose_chars = _subtree_sums(
        containers, ((block.parent, block.unlinked) for block in blocks)
    )
    title_counts = _subtree_sums(
        containers, ((x.parent, 1) for x in blocks if x.tag == "h1")
    )
    main_counts = _subtree_sums(
        containers, ((x, 1) for x in containers if x.tag == "main")
    )
    paragraph_counts = _subtree_sums(
        containers, ((x.parent, 1) for x in blocks if x.tag == "p")
    )
    page_prose_chars = prose_chars[containers[0]]

    def is_wrapper(x: Container) -> bool:
        has_article = title_counts[x] and (
            2 * prose_chars[x] > page_prose_chars or x.tag == "article"
        )
        # Some frameworks wrap the entire page in a single <form>.
        is_page_form = (
            x.tag == "form"
            and prose_chars[x] == page_prose_chars
            and paragraph_counts[x] > 1
        )
        return bool(has_article or is_page_form or main_counts[x])

    dropped = set()
    for container in containers:
        if container.parent in dropped or (
            container.is_chrome and not is_wrapper(container)
        ):
            dropped.add(container)
    return [block for block in blocks if block.parent not in dropped]


def _select_article_blocks(
    containers: Sequence[Container], blocks: Sequence[TextBlock], slot: Container
) -> list[TextBlock]:
    """Return the blocks of the article containing ``slot``, including its title and lead."""
    prose_chars = _subtree_sums(
        containers, ((block.parent, block.unlinked) for block in blocks)
    )
    total_chars = _subtree_sums(
        containers, ((block.parent, len(block.text)) for block in blocks)
    )
    selected = {slot, slot.article or slot}
    is_section = slot.article is None and (slot.classes or slot.tag == "section")
    sibling_key = attrgetter("parent", "tag", "classes")
    for x in containers:
        is_sibling_section = is_section and sibling_key(x) == sibling_key(slot)
        if (x.parent in selected or is_sibling_section) and prose_chars[
            x
        ] >= MIN_NON_LINK_RATIO * total_chars[x]:
            selected.add(x)
    article_blocks = [block for block in blocks if block.parent in selected]
    if title := next((block for block in article_blocks if block.tag == "h1"), None):
        return [
            block
            for block in article_blocks
            if block.is_prose or block.position >= title.position
        ]
    return (
        _find_title_and_lead(
            containers, blocks[: blocks.index(article_blocks[0])], slot
        )
        + article_blocks
    )


def _find_title_and_lead(
    containers: Sequence[Container],
    preceding_blocks: Sequence[TextBlock],
    slot: Container,
) -> list[TextBlock]:
    """Return the last ``h1`` before ``slot`` and any lead prose between them.

    The lead is included only if the title's container contains the slot and is not the root.
    """
    title = next(
        (block for block in reversed(preceding_blocks) if block.tag == "h1"), None
    )
    if title is None:
        return []
    if title.parent is containers[0] or slot not in _collect_subtrees(
        containers, [title.parent]
    ):
        return [title]
    return [
        title,
        *(x for x in preceding_blocks if x.position > title.position and x.is_prose),
    ]
