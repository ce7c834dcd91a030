"""Test main-text extraction on synthetic sites and the sample pages."""

import html
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from authsift.llm import queries
from authsift.llm.html_extraction import extract_main_text
from authsift.llm.site_repeats import (
    find_repeats,
    measure_repetition,
    build_suffix_array,
    hash_texts,
    with_site_counts,
)
from authsift.session import configured
from tests.helpers import assert_same_rows, records, table
from tests.llm.corpus import generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = generate_text(1, 80)

EXPECTED_TEXT_BY_HTML = {
    "<article><h1>A &amp; B</h1><p>one\n  <b>bo</b>ld&#33;<p>two<br>three</article>": "A & B\none bold!\ntwo\nthree",
    "<title>T</title><style>p{}</style><script>var p = '</p>';</script><!-- note --><p>text": "text",
    "<nav><a href=x>Home</a></nav><div class='top-ad'>Buy</div><footer>Imprint</footer>": "",
    "<header><h1>Site</h1></header><main><p>kept</p><aside>More</aside><form>Name</form></main><p>outside": "kept",
    "<article><header><h1>Title</h1><p>By someone</header><p>body</p><footer>Tags</footer></article>": "Title\nbody",
    f"<article><p>short</p></article><div id=readerComments><article><p>{ARTICLE_TEXT}</p></article></div>": "short",
    f"<form><div class='has-sidebar'><h1>T</h1><p>{ARTICLE_TEXT}</p><div class=sidebar>Also</div></div>": f"T\n{ARTICLE_TEXT}",
    "<article><p>seen<span hidden>not</span><p style='display: none'>not<li>a<li>b</article>": "seen\na\nb",
    "<article class='post category-social'><h2>T</h2><p>text</article>": "T\ntext",
    "<h1>Site</h1><div class='content has-sidebar'><article class='post tag-ads'><h2>T</h2><p>text": "T\ntext",
    f"<h1>Site</h1><article class='notice'><h2>T</h2><p>{ARTICLE_TEXT}</article>": f"T\n{ARTICLE_TEXT}",
    "<p>It closed at <span class='share-price'>42 USD</span><i class=ad>Buy</i> today.": "It closed at 42 USD today.",
    "<article><p>one<section id='related-work'>two</section><ol class='comment-list'><li>First!": "one\ntwo",
    "<article><table><tr class='header'><th>Year<tr><td>2026</table></article>": "Year\n2026",
    f"<main><div><article>{ARTICLE_TEXT}</article></div><article>second</article><p>Page 2</main>": f"{ARTICLE_TEXT}\nsecond",
    f"<main><article>{ARTICLE_TEXT}</article><article><a href=x>Another story</a></article></main>": ARTICLE_TEXT,
    "</div></p><![odd]><p>stray <i>tags</div> stay": "stray tags\nstay",
    "<div>" * 5000 + "deep": "deep",
    "plain text": "plain text",
    "": "",
    None: "",
}


def make_unlabelled_page(page_id: int, paragraphs: list[str]) -> tuple:
    """Build a page without semantic markup, so its boilerplate can only be detected by repetition across the site."""
    body = "".join(
        f"<div>{text}</div>"
        for text in [*paragraphs[:2], "Tell a friend", *paragraphs[2:]]
    )
    boilerplate = (
        f"<div><div>Start</div><div>{generate_text(-1, 120)}</div></div>",
        f"<div>{generate_text(-2, 40)} page {page_id}</div>",
    )
    return (
        page_id,
        f"https://News.example:80/{page_id}",
        f"<body>{boilerplate[0]}<div>{body}</div>{boilerplate[1]}</body>",
    )


def extract_texts_by_page(spark, rows, **options):
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    return {
        row["page_id"]: row["text"]
        for row in records(extract_main_text(pages, **options))
    }


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    suffixes, _ = build_suffix_array(np.array(tokens, np.uint64), depth)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )


@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=3, max_size=12), min_size=1, max_size=5
    )
)
def test_each_substring_is_linked_to_its_first_occurrence(pages):
    occurrences = [
        (page, words[start : start + 3])
        for page, words in enumerate(pages)
        for start in range(len(words) - 2)
    ]
    substrings = [words for _, words in occurrences]
    expected = [
        2 * (n - substrings.index(occurrence[1])) + (occurrences.index(occurrence) == n)
        for n, occurrence in enumerate(occurrences)
    ]
    assert (
        np.repeat(*find_repeats(pa.array(map(" ".join, pages)), 3)).tolist() == expected
    )


def test_long_repeated_passage_is_run_length_encoded_as_one_link():
    links, run_lengths = find_repeats(pa.array([generate_text(2, 5000)] * 2), 8)
    assert (links.tolist(), run_lengths.tolist()) == ([1, 2 * 4993 + 1], [4993, 4993])


def test_single_page_sites_are_extracted_using_markup(spark):
    rows = [
        (page_id, f"http://site{page_id}.example/", page)
        for page_id, page in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    assert extract_texts_by_page(spark, rows) == dict(
        enumerate(EXPECTED_TEXT_BY_HTML.values())
    )


@pytest.mark.parametrize("shard_bytes", [1 << 30, 5000])
def test_removes_site_boilerplate_and_keeps_duplicate_articles(spark, shard_bytes):
    articles = [
        [
            f"Title {n}",
            generate_text(n, 60),
            generate_text(1000 + n, 50),
            "Yes."[: 1 + n % 4],
        ]
        for n in range(10, 130)
    ]
    articles += [
        articles[0],
        articles[1][1:],
        [generate_text(5000, 30_000), "The end."],
    ]
    rows = [
        make_unlabelled_page(page_id, article)
        for page_id, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, rows, shard_bytes=shard_bytes) == dict(
        enumerate(map("\n".join, articles))
    )


def make_article_pages(articles: list[list[str]]) -> list[tuple]:
    return [
        (n, f"http://a.example/{n}", f"<article><p>{'<p>'.join(paragraphs)}</article>")
        for n, paragraphs in enumerate(articles)
    ]


def test_removes_section_notice_and_keeps_equally_frequent_article(spark):
    notice = f"<p class='share-this-story'>{generate_text(-3, 15)}"
    articles = [[generate_text(n + 2, 40), "Yes", notice] for n in range(10, 70)] + [
        [f"Title {n}", ARTICLE_TEXT] for n in range(60)
    ]
    articles += [[generate_text(n, 40)] for n in range(100, 200)]
    expected = [
        "\n".join(block for block in article if block != notice) for article in articles
    ]
    assert extract_texts_by_page(
        spark, make_article_pages(articles), shard_bytes=50_000
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("quoting", [49, 500])
def test_keeps_quoted_paragraph_regardless_of_site_size(spark, quoting):
    articles = [
        [generate_text(n + 2, 100), *[ARTICLE_TEXT] * (n < quoting)]
        for n in range(4 * quoting)
    ]
    assert extract_texts_by_page(spark, make_article_pages(articles)) == dict(
        enumerate(map("\n".join, articles))
    )


def test_keeps_unique_spans_in_repeated_blocks(spark):
    unique_texts = [
        [generate_text(n, 9), generate_text(100 + n, 60)] for n in range(10, 20)
    ]
    articles = [
        [
            f"{ARTICLE_TEXT} {span} {generate_text(2, 20)}",
            f"{text} {generate_text(3, 8)}",
        ]
        for span, text in unique_texts
    ]
    assert extract_texts_by_page(spark, make_article_pages(articles)) == dict(
        enumerate(map("\n".join, unique_texts))
    )


def test_removes_repeated_boilerplate_from_sample_pages_without_semantic_markup(spark):
    """As a control, the same page keeps its boilerplate when it is the only page on its site."""

    def strip_html(markup: str) -> str:
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    rows, footers, article_word_counts = [], {}, {}
    for page in table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages"):
        footer, article = (
            re.search(f"<{tag}>(.*)</{tag}>", page["html"], re.S)[1]
            for tag in ("footer", "article")
        )
        footers[page["page_id"]] = page["url"].split("/")[2].lower(), strip_html(footer)
        article_word_counts[page["page_id"]] = Counter(strip_html(article).split())
        plain_html = re.sub(
            r"<(/?)(?:nav|ul|li|div|article|h1|footer)\b[^>]*>",
            r"<\1div>",
            page["html"],
        )
        rows.append((page["page_id"], page["url"], plain_html))
    footer_counts = Counter(footers.values())
    repeated_footers = {
        page_id: footer[1]
        for page_id, footer in footers.items()
        if footer_counts[footer] > 1
    }
    full_site_texts = extract_texts_by_page(spark, rows)
    isolated_texts = extract_texts_by_page(
        spark,
        [
            (n, f"http://site{n}.example/", page)
            for n, _, page in rows
            if n in repeated_footers
        ],
    )
    assert len(repeated_footers) > 100
    assert all(
        footer not in full_site_texts[n] and footer in isolated_texts[n]
        for n, footer in repeated_footers.items()
    )
    num_lost_words = sum(
        (counts - Counter(full_site_texts[page_id].split())).total()
        for page_id, counts in article_word_counts.items()
    )
    assert num_lost_words < 0.005 * sum(
        map(Counter.total, article_word_counts.values())
    )


def test_detects_passage_shared_by_two_pages_across_shards(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<p>{generate_text(n + 2, 9)}</p><p>{ARTICLE_TEXT * (n < 2)}</p>",
        )
        for n in range(60)
    ]
    assert extract_texts_by_page(spark, rows, shard_bytes=1) == {
        n: generate_text(n + 2, 9) for n in range(60)
    }


def test_substrings_are_counted_once_per_distinct_page_across_host(spark):
    rng, ngram_size = random.Random(0), 3

    def generate_blocks():
        return tuple(
            tuple(rng.choices("abcde", k=rng.randint(1, 9)))
            for _ in range(rng.randint(0, 4))
        )

    def get_ngrams(block):
        return [
            block[start : start + ngram_size]
            for start in range(max(len(block) - ngram_size + 1, 1))
        ]

    def compute_uniqueness(host, block):
        counts = [page_counts[host, ngram] for ngram in get_ngrams(block)]
        return np.mean(
            [
                1 / max(counts[max(pos - ngram_size + 1, 0) : pos + 1])
                for pos in range(max(len(block), ngram_size))
            ]
        )

    pages = sorted({(rng.choice("xxxy"), generate_blocks()) for _ in range(80)})
    page_counts = Counter(
        (host, ngram)
        for host, blocks in pages
        for ngram in set().union(*map(get_ngrams, blocks))
    )
    rows = []
    for host, num_shards in {"x": 7, "y": 1}.items():
        texts_with_duplicates = [
            "\n".join(map(" ".join, blocks))
            for site, blocks in pages + pages[::4] * 3
            if site == host
        ]
        for shard_index in range(num_shards):
            texts = texts_with_duplicates[shard_index::num_shards]
            links = (
                column.tolist() for column in find_repeats(pa.array(texts), ngram_size)
            )
            rows.append(
                (
                    f"{host}/{shard_index}",
                    host,
                    num_shards,
                    texts,
                    hash_texts(texts).to_pylist(),
                    *links,
                )
            )
    schema = "shard string, host string, site_shards bigint, texts array<string>, digests array<string>"
    schema += ", links array<bigint>, link_runs array<bigint>"
    shards_with_counts = with_site_counts(
        spark.createDataFrame(rows, schema), ngram_size
    ).toArrow()
    assert len(shards_with_counts) == len(rows)
    for shard in shards_with_counts.to_struct_array():
        for text, actual in zip(
            shard["texts"].as_py(), measure_repetition(shard, ngram_size), strict=True
        ):
            expected = [
                compute_uniqueness(shard["host"].as_py(), tuple(line.split()))
                for line in text.splitlines()
            ]
            assert [block.uniqueness for block in actual] == pytest.approx(expected)


def test_parsed_pages_are_not_shuffled_again(spark):
    pages = spark.createDataFrame(
        [make_unlabelled_page(n, [generate_text(n, 30)]) for n in range(20)],
        PAGE_SCHEMA,
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = extract_main_text(pages, shard_bytes=5000)._jdf.queryExecution()
        formatted_plan = spark._jvm.PythonSQLUtils.explainString(plan, "formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput .*", formatted_plan)
    assert shuffle_inputs and not any("texts" in columns for columns in shuffle_inputs)


def test_sites_do_not_affect_each_other(spark):
    rows = [
        (
            n,
            f"http://{'ab'[n > 1]}.example/{n}",
            f"<p>{generate_text(n + 2, 9)}</p><p>{ARTICLE_TEXT}</p>",
        )
        for n in range(3)
    ]
    assert extract_texts_by_page(spark, rows) == {
        0: generate_text(2, 9),
        1: generate_text(3, 9),
        2: f"{generate_text(4, 9)}\n{ARTICLE_TEXT}",
    }


def test_keeps_article_repeated_on_every_page(spark):
    rows = [
        (
            n,
            "http://a.example/",
            f"<nav>{n}</nav><article><h1>Title</h1>{ARTICLE_TEXT}</article>",
        )
        for n in range(9)
    ]
    assert set(extract_texts_by_page(spark, rows).values()) == {
        f"Title\n{ARTICLE_TEXT}"
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, "text"), (1, "", "text"), (1, "", "text"), (2, "::", None)]],
)
def test_every_row_is_returned(spark, rows):
    expected = [
        {"page_id": page_id, "url": url, "text": page or ""}
        for page_id, url, page in rows
    ]
    assert_same_rows(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), expected
    )


def test_query_extracts_article_from_each_sample_page(spark, data_dir):
    expected = table(data_dir, "pages")
    for row in expected:
        article = re.search("<article>(.*)</article>", row.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        row["text"] = "\n".join(filter(None, blocks))
        row["n_chars"] = len(row["text"])
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
