"""Main-text extraction that detects each site's boilerplate from text repeated across its pages.

The token streams of a host's pages are concatenated, and a suffix array counts the distinct pages on which each long
substring occurs. Text covered by repeats is removed and unique runs are kept.

Repetition alone would also remove an article that a site publishes twice, and keep user comments. The article is
therefore located first, using the unique text and the markup. Within it, text repeated across most of the site is
removed; a lower repetition threshold applies only to elements whose names suggest boilerplate. Elements explicitly
marked as menus, adverts or comments are removed even if their text is unique.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import list_array
from authsift.llm.batches import sanitize_text
from authsift.llm.page_blocks import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page
from authsift.llm.site_repeats import (
    COVERAGE_THRESHOLD,
    WAVES,
    RepetitionStats,
    find_repeats,
    measure_repetition,
    hash_texts,
    with_site_counts,
)
from authsift.llm.tables import stored, store_bucketed
from authsift.session import shuffle_partitions

# Large hosts are hash-partitioned into shards of about this size. Each page counts as at least PAGE_BYTES.
SHARD_BYTES = 1 << 20
PAGE_BYTES = 1 << 10

# Without an article element, fall back to the innermost container with this fraction of the page's unique text.
ARTICLE_SHARE = 0.75
LINK_DENSITY_THRESHOLD = 0.6

HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"

_SHARD_SCHEMA = (
    "shard string, host string, site_shards bigint, links array<bigint>, link_runs array<bigint>, "
    "page_ids array<bigint>, urls array<string>, texts array<string>, digests array<string>, layouts array<string>"
)


def extract_main_text(
    pages: DataFrame, min_tokens: int = 8, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each input row's ``html``, with one block per line.

    A repeat is ``min_tokens`` words or an entire shorter block, counted across all pages of the host. Character
    references are decoded and whitespace within a block is collapsed. Null HTML and pages without an article produce
    empty text. Pages without a host count as one site, and pages with identical visible text count as one page.
    Other columns are ignored, and empty input returns no rows. Each page is parsed in a single task, regardless of
    length; otherwise, ``shard_bytes`` controls memory per task and does not affect the result.
    """
    host = F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    )
    rows = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    ).select("*", host)
    host_bytes = F.sum(F.greatest(F.octet_length("html"), F.lit(PAGE_BYTES)))
    large_hosts = (
        rows.groupBy("host")
        .agg(F.ceil(host_bytes / shard_bytes).alias("site_shards"))
        .filter("site_shards > 1")
    )
    rows = rows.join(stored(large_hosts, "hosts"), "host", "left").fillna(
        {"site_shards": 1}
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), "site_shards")
    rows = rows.withColumn("shard", F.concat_ws("/", "host", salt))

    num_buckets = shuffle_partitions(pages.sparkSession)
    parsed = []
    for wave in range(WAVES):
        wave_rows = rows.filter(F.pmod(F.xxhash64("shard"), WAVES) == wave).repartition(
            num_buckets, "shard"
        )
        by_shard = wave_rows.withColumn("html", sanitize_text("html")).groupBy("shard")
        parsed.append(
            by_shard.applyInArrow(
                lambda shard: _parse_shard(shard, min_tokens), _SHARD_SCHEMA
            )
        )
    shards = with_site_counts(
        store_bucketed(parsed, "pages", "shard", num_buckets), min_tokens
    )
    return shards.mapInArrow(
        partial(_extract_shards, min_tokens), "page_id bigint, url string, text string"
    )


def _parse_shard(rows: pa.Table, min_tokens: int) -> pa.Table:
    texts, layouts = zip(
        *(Page.parse(html).saved() for html in rows["html"].to_pylist())
    )
    list_columns = {
        name + "s": rows[name].combine_chunks() for name in ("page_id", "url")
    }
    list_columns |= {
        "texts": pa.array(texts),
        "digests": hash_texts(texts),
        "layouts": pa.array(layouts),
    }
    list_columns["links"], list_columns["link_runs"] = find_repeats(
        list_columns["texts"], min_tokens
    )
    metadata = {name: rows[name][:1] for name in ("shard", "host", "site_shards")}
    return pa.table(
        metadata
        | {
            name: list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }
    )


def _extract_shards(
    min_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            pages = map(Page.restore, shard["texts"].as_py(), shard["layouts"].as_py())
            texts = list(
                map(
                    partial(_main_text, min_tokens),
                    pages,
                    measure_repetition(shard, min_tokens),
                )
            )
            yield pa.record_batch(
                {
                    "page_id": shard["page_ids"].values,
                    "url": shard["urls"].values,
                    "text": texts,
                }
            )


def _main_text(min_tokens: int, page: Page, repetitions: list[RepetitionStats]) -> str:
    boilerplate = _find_boilerplate_elements(page)
    blocks = [
        (block, stats)
        for block, stats in zip(page.blocks, repetitions)
        if block.element not in boilerplate
    ]
    articles = _find_article_elements(page, blocks)
    has_article_markup = any(article.marks_article for article in articles)
    allow_link_blocks = all(article.kind == "article" for article in articles)
    in_article = _subtrees(page, articles)
    suspect_elements = _subtrees(
        page,
        {element for element in in_article - articles if element.kind == "suspect"},
    )

    article_blocks = [
        (len(block.text), block, stats)
        for block, stats in blocks
        if block.element in in_article
    ]
    min_coverage = COVERAGE_THRESHOLD * sum(length for length, _, _ in article_blocks)
    # If nearly all of the article matches the site template, treat it as republished content.
    is_republished = (
        has_article_markup
        and sum(length * stats.by_template.share for length, _, stats in article_blocks)
        >= min_coverage
    )
    # Element names are not a useful boilerplate signal when they flag nearly all of the article.
    if (
        sum(
            length
            for length, block, _ in article_blocks
            if block.element in suspect_elements
        )
        >= min_coverage
    ):
        suspect_elements = set()

    lines = []
    for block, stats in blocks:
        is_prose = block.link_share < LINK_DENSITY_THRESHOLD
        if block.element in in_article and block.element not in suspect_elements:
            if is_prose or allow_link_blocks:
                lines.append(
                    block.text
                    if is_republished
                    else stats.by_template.unique_runs(block.text, min_tokens)
                )
        elif is_prose and (block.element in in_article or not has_article_markup):
            lines.append(stats.by_others.unique_runs(block.text, min_tokens))
    return "\n".join(filter(None, lines))


def _find_article_elements(
    page: Page, blocks: list[tuple[Block, RepetitionStats]]
) -> set[Element]:
    """Return the elements containing the least-repeated text, or an empty set if that text has no container."""
    block_scores = [
        (block.element, len(block.text) * (1 - block.link_share) * stats.uniqueness)
        for block, stats in blocks
    ]
    scores = _subtree_sums(page, block_scores)
    counts = _subtree_sums(page, [(block.element, 1) for block, _ in blocks])
    candidates = [
        element
        for element in page.elements
        if element.marks_article and counts[element]
    ]
    if not candidates:
        min_score = ARTICLE_SHARE * scores[page.elements[0]]
        containers = [
            element
            for element in page.elements
            if element.tag in CONTAINER_TAGS and counts[element] > 1
        ]
        innermost = next(
            (
                element
                for element in reversed(containers)
                if scores[element] >= min_score
            ),
            None,
        )
        return (
            {innermost}
            if innermost and innermost.tag not in ("html", "body")
            else set()
        )
    if len(candidates) == 1:
        return set(candidates)

    best = max(
        candidates,
        key=lambda element: scores[element] * (4 if element.kind == "article" else 1),
    )
    sizes = _subtree_sums(
        page, [(block.element, len(block.text)) for block, _ in blocks]
    )
    in_main = _subtrees(
        page, {element for element in candidates if element.kind == "main"}
    )

    def is_peer_article(other: Element) -> bool:
        """Check for an article alongside the best one, excluding teasers with far more link or repeated text."""
        is_nearby = other.kind == "article" and (
            other.parent is best.parent or {other, best} <= in_main
        )
        return (
            is_nearby and 2 * scores[other] / sizes[other] >= scores[best] / sizes[best]
        )

    return {best, *filter(is_peer_article, candidates)}


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements that the markup identifies as boilerplate."""

    def find_by_kind(*kinds: str) -> set[Element]:
        return {element for element in page.elements if element.kind in kinds}

    headers = _subtrees(page, find_by_kind("header"))
    in_article = _subtrees(page, find_by_kind("article", "main")) if headers else set()
    headings = _subtrees(
        page, {element for element in in_article if element.tag in HEADING_TAGS}
    )
    return (
        _subtrees(
            page,
            find_by_kind("chrome") | _exclude_wrappers(page, find_by_kind("named")),
        )
        | headers - headings
    )


def _exclude_wrappers(page: Page, candidates: set[Element]) -> set[Element]:
    """Exclude forms and misleadingly named elements that wrap the article, i.e. most of the text and its title."""
    sizes = _subtree_sums(
        page, [(block.element, len(block.text)) for block in page.blocks]
    )
    if not (
        large := {
            element
            for element in candidates
            if 2 * sizes[element] > sizes[page.elements[0]]
        }
    ):
        return candidates
    titles = _subtree_sums(
        page,
        [(element, 1) for element in page.elements if element.tag in ("h1", "main")],
    )
    articles = _subtree_sums(
        page, [(element, 1) for element in page.elements if element.tag == "article"]
    )
    return candidates - {
        element
        for element in large
        if titles[element] or articles[element] == articles[None] == 1
    }


def _subtree_sums(page: Page, values: list[tuple[Element, float]]) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(page.elements):
        sums[element.parent] += sums[element]
    return sums


def _subtrees(page: Page, roots: set[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements if roots else ():
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
