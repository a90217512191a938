"""Test main-content extraction on synthetic pages, with and without semantic markup."""

import random
import time
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from cohortscan.llm.html_extraction import BoilerplateConfig, extract_text
from cohortscan.llm.markup import iter_text_blocks
from cohortscan.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.samples import (
    LONG_TEXT,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "By reading on you agree that we may keep small files on your device"


def make_paragraph(seed: int) -> str:
    return " ".join(split_words(make_prose(seed, 40)))


def extract_page_texts(
    spark, pages: list[tuple[str | None, str | None]], **settings
) -> list[str]:
    df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    )
    return [row[2] for row in rows_of(extract_text(df, BoilerplateConfig(**settings)))]


@pytest.mark.parametrize("depth", [1, 3, 8, 500])
def test_suffix_and_lcp_arrays_match_brute_force(depth):
    symbols = np.random.default_rng(depth).integers(0, 3, 300).astype(np.uint16)
    suffix_array = build_suffix_array(symbols, depth)
    prefixes = [symbols[start : start + depth].tolist() for start in suffix_array]
    assert sorted(suffix_array) == list(range(300)) and prefixes == sorted(prefixes)
    expected_lcp = [
        next(k for k in range(min(len(a), len(b)), -1, -1) if a[:k] == b[:k])
        for a, b in zip([[], *prefixes], prefixes)
    ]
    assert build_lcp_array(symbols, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_detects_boilerplate_by_repetition_at_any_shard_size(spark, shard_bytes):
    def make_page(n: int) -> str:
        offer = "<div>Only this week the second lamp comes at half the price</div>" * (
            n % 14 == 0
        )
        return f"""<div><div>Home</div><div>News</div><div>About us</div><div>Shop</div></div>
            <div>The {make_paragraph(n)}</div>{offer}<div>{quote * (n < 2)}</div>
            <div>{make_paragraph(100 + n)} {COOKIE_NOTICE} {make_paragraph(200 + n)}</div>"""

    quote = make_paragraph(999)
    pages = [(f"https://Plain.example:{8000 + n}/{n}", make_page(n)) for n in range(40)]
    other_host_pages = [
        ("http://other.example/", f"<div>{COOKIE_NOTICE}</div>"),
        *[(None, COOKIE_NOTICE)] * 3,
    ]
    expected = [
        f"The {make_paragraph(n)} {(quote + ' ') * (n < 2)}{make_paragraph(100 + n)} {make_paragraph(200 + n)}"
        for n in range(40)
    ]
    assert (
        extract_page_texts(spark, pages + other_host_pages, shard_bytes=shard_bytes)
        == expected + [COOKIE_NOTICE] * 4
    )


def test_removes_boilerplate_but_keeps_quotes_and_duplicate_articles(spark):
    bodies = [
        make_paragraph(n) + f" {make_paragraph(99)}" * (n % 3 == 0) for n in range(12)
    ]
    bodies += [bodies[1]] * 30
    pages = [
        ("http://a.example/", f"<article><p>{body}<p>{COOKIE_NOTICE}</article>")
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == bodies


def test_handles_markup_and_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "just text & more < 3": "just text & more < 3",
        "<nav>Menu</nav><footer>End": "",
        "<title>T</title><script>a='</p>'</script><STYLE>p{}</STYLE>x<!-- <p>no -->y": "xy",
        "<p>in<b>li</b>ne<br>next\n\t line<p title='a>b'>last<script>cut": "inline next line last",
        "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9; &am</p>": "<b> &amp; ééé &am",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A�",
        '<p class="ad">Buy<p>Read <span class="sponsored">this</span>on<p hidden>no': "Read on",
        '<body class="menu"><div class="has-sidebar">Text<div id="sidebar">no</div></div>': "Text",
        "<form><div>no</div><main>Text<form>Name</form></main></form>": "Text",
        """<header>Site</header><div>Teaser</div><article><header><h1>Title</h1></header>Body</i>
           <aside>no</aside><div class="comments"><article>First!</article></div></article>""": (
            "Title Body"
        ),
        f"<article>{LONG_TEXT}": " ".join(split_words(LONG_TEXT)),
    }
    assert extract_page_texts(spark, [("not a url", html) for html in cases]) == list(
        cases.values()
    )


def test_markup_heuristics_do_not_drop_main_content(spark):
    body, other = make_paragraph(1), make_paragraph(2)
    cases = {
        f'<form id="aspnetForm"><nav>Menu</nav><article>{body}</article><p>Legal</form>': body,
        f'<form id="aspnetForm"><nav>Menu</nav><div>{body}</div></form>': body,
        f'<div class="layout right-sidebar"><article>{body}</article><aside>no</aside></div>': body,
        f'<div class="content-sidebar"><article>{body}</article></div><p>Legal': body,
        f'<article><h2 id="related-work">Related</h2><section id="social-effects">{body}': (
            f"Related {body}"
        ),
        f"<main><p>{body}<article>Read next</article></main>": f"{body} Read next",
        f"<div>{body}</div><aside><article>Read next</article></aside>": body,
        f'<article>Brief.</article><ol class="comment-list"><article>{body} {other}': "Brief.",
        f'<article>{body}<div class="related-posts">{other}</div></article>': body,
    }
    assert extract_page_texts(spark, [(None, html) for html in cases]) == list(
        cases.values()
    )


def test_near_duplicate_pages_are_not_treated_as_boilerplate(spark):
    pages, expected = [], []
    for tag, count in ("div", 3), ("article", 8), ("div", 50):
        for variant, make_suffix in enumerate((str, lambda n: "x" * (n + 1))):
            for n in range(count):
                html = f"<{tag}><p>{make_paragraph(0)}<p>views {make_suffix(n)}</{tag}>"
                pages.append((f"http://{tag}-{count}-{variant}.example/", html))
                expected.append(f"{make_paragraph(0)} views {make_suffix(n)}")
    assert extract_page_texts(spark, pages) == expected


def reference_remove_boilerplate(
    pages: list[list[list[str]]], ngram_size: int, min_pages: int, min_run: int
) -> list:
    """Remove boilerplate by counting n-grams over a host's distinct pages (lists of paragraphs)."""
    streams = [
        [(n, w) for n, words in enumerate(page) for w in ["<p>", *words]]
        for page in pages
    ]
    page_tokens = [tuple(word for _, word in stream) for stream in streams]
    ngrams = {
        page: list(zip(*(page[offset:] for offset in range(ngram_size))))
        for page in page_tokens
    }
    page_counts = Counter(
        ngram for page_ngrams in ngrams.values() for ngram in set(page_ngrams)
    )
    texts = []
    for stream, page in zip(streams, page_tokens):
        starts = [
            n for n, ngram in enumerate(ngrams[page]) if page_counts[ngram] >= min_pages
        ]
        covered = {start + offset for start in starts for offset in range(ngram_size)}
        words = [
            (block, n in covered, w)
            for n, (block, w) in enumerate(stream)
            if w != "<p>"
        ]
        block_sizes, content_words = Counter(block for block, _, _ in words), []
        for (block, is_repeated), run in groupby(words, lambda word: word[:2]):
            run = list(run)
            content_words += (
                []
                if is_repeated and len(run) >= min(block_sizes[block], min_run)
                else run
            )
        is_near_duplicate = len(content_words) < min(
            min_run, len(words) - len(content_words)
        )
        texts.append(
            " ".join(
                word for *_, word in (words if is_near_duplicate else content_words)
            )
        )
    return texts


def test_random_hosts_match_ngram_count_reference(spark):
    rng, pages, expected = random.Random(5), [], []
    for host in range(12):
        phrases = [
            rng.choices("abcdefgh", k=rng.randint(1, 12)) for _ in range(2 + 2 * host)
        ]
        host_pages = [
            [
                rng.choice(phrases) + rng.choices("abxyz", k=rng.choice([0, 0, 5]))
                for _ in range(4)
            ]
            for _ in range(1 + 3 * host)
        ]
        host_pages += host_pages[:2]
        pages += [
            (f"//{host}", "".join(f"<p>{' '.join(p)}" for p in page))
            for page in host_pages
        ]
        expected += reference_remove_boilerplate(host_pages, 5, 3, 4)
    assert sum(map(len, expected)) < 0.6 * sum(len(html) for _, html in pages)
    assert (
        extract_page_texts(spark, pages, min_tokens=5, min_run=4, shard_bytes=900)
        == expected
    )


def test_boilerplate_matching_ignores_numeric_differences(spark):
    bodies = [f"{make_paragraph(n)} 1984" for n in range(4)]
    pages = [
        ("//a", f"<p>{body}<p>{n} said: {COOKIE_NOTICE} (c) 20{n}")
        for n, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages) == bodies


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(1, "u", "<p>a"), (1, "u", "<p>a"), (1, "u", "<p>b"), (None, None, "c")]
    actual = rows_of(extract_text(create_df(spark, PAGES_SCHEMA, rows)))
    assert actual == [(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (None, None, "c")]
    assert extract_text(create_df(spark, PAGES_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<div>", "<b></p>", "<script>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    list(iter_text_blocks(piece * 100_000))
    assert time.process_time() - start < 5
