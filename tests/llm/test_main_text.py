"""Test that repeated and marked-up boilerplate is removed and articles are kept, on synthetic pages."""

import html
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsignal.llm import jobs, main_text
from cardsignal.llm.html_blocks import FURNITURE, extract_blocks
from cardsignal.llm.main_text import BoilerplateRules, extract_main_text
from cardsignal.llm.token_streams import build_suffix_array

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "<div>Home</div><div>World news</div><div>Sport and weather</div>"
BOILERPLATE_TEXT = "We value your privacy and store small files on your device"


def random_text(number, num_words=40):
    rng = Random(number)
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(num_words))


def extract_texts_by_page(pages, **rules):
    return dict(
        extract_main_text(pages, BoilerplateRules(**rules))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p>&lt;f&gt; &amp;amp; &#233;",
            "a bc d e <f> &amp; é",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a < b',
            "a < b",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>x",
            "a",
        ),
        (
            "<p>out<article><header><h1>t</h1></header>a<p class='ad'>x<p>b</article>",
            "t a b",
        ),
        (
            '<main>m<article>a</article><div id="comments"><article>c</article></div></main>',
            "a",
        ),
        (
            '<div class="has-sidebar shadow" title="a>b">a<span hidden>x</span></div></i>b',
            "a b",
        ),
        ("<form><main><ul><li>a<li>b</ul></main></form>", "a b"),
        ('<div>Home</div><div class="post-body">a long story</div>', "a long story"),
        (
            '<div class="card-content">hi</div><div>a long story</div>',
            "hi a long story",
        ),
        ("a<!-- never closed <p>b", "a"),
        (
            '<div class="layout sidebar-right"><article>a</article><p>long links</div>',
            "a",
        ),
        (
            '<article class="post comments-open">a<p class="comment">a long reply</article>',
            "a",
        ),
        ("<form><p>Search<article>a<form>Sign up now</form></article></form>", "a"),
        ("<main><p>a</p></main><article>a long teaser</article>", "a"),
        ("<main><p>a long story</p><article>teaser</article></main>", "a long story"),
        (
            '<article><section id="related-work">a</section><h2 id="market-share">b</h2>',
            "a b",
        ),
        (
            '<article>story<div class="related-posts">x<article>more</article></div>',
            "story",
        ),
        ("<main><header>The Daily Site</header><p>a</main>", "a"),
        (
            '<div class="sidebar-left"><p>a story<div class="sidebar">links</div></div>',
            "a story",
        ),
        (
            '<p>It began.</p><p>Home<div class="post">a long story</div>',
            "It began. a long story",
        ),
        ('<article></article><div class="cookie-notice">We use cookies.</div>', ""),
    ],
)
def test_identifies_boilerplate_from_markup(page, text):
    assert (
        " ".join(block for zone, block in extract_blocks(page) if zone != FURNITURE)
        == text
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_array_order_matches_python_sort(tokens):
    order, ranks = build_suffix_array(np.array(tokens), 8)
    prefixes = [tokens[start : start + 8] for start in order]
    assert prefixes == sorted(tokens[start : start + 8] for start in range(len(tokens)))
    assert list(np.diff(ranks) == 0) == [a == b for a, b in pairwise(prefixes)]


@pytest.mark.parametrize("shard_pages", [512, 4], ids=["one_shard", "many_shards"])
def test_removes_repeated_unmarked_boilerplate_for_any_shard_size(
    table, monkeypatch, shard_pages
):
    monkeypatch.setattr(main_text, "SHARD_PAGES", shard_pages)
    rare_block = f"<div>{random_text(-500, 9)}</div>"
    rows = [
        (
            n,
            f"https://A.example/{n}",
            f"{MENU}<div>{random_text(n)} {BOILERPLATE_TEXT}</div>{rare_block * (n < 2)}",
        )
        for n in range(30)
    ]
    rows.append((30, "https://b.example/", f"<p>{random_text(30)} {BOILERPLATE_TEXT}"))
    expected = {n: random_text(n) for n in range(30)} | {
        30: f"{random_text(30)} {BOILERPLATE_TEXT}"
    }
    assert extract_texts_by_page(table(rows, PAGES_SCHEMA)) == expected


def test_preserves_quotes_and_duplicate_articles_but_removes_site_wide_notices(table):
    articles = [
        f"{random_text(n % 8)}<p>{BOILERPLATE_TEXT * (n < 4)}" for n in range(10)
    ]
    rows = [
        (n, "http://a.example", f"<article>{article}<p>Share this story</article>")
        for n, article in enumerate(articles)
    ]
    rows += [
        (10 + n, "http://b.example", f"<article>{random_text(0)}</article>")
        for n in range(6)
    ]
    rows += [(20 + n, "http://c.example", f"<p>{random_text(0)}") for n in range(6)]
    actual = extract_texts_by_page(table(rows, PAGES_SCHEMA))
    assert [actual.pop(n) for n in range(10)] == [
        a.replace("<p>", " ").strip() for a in articles
    ]
    assert set(actual.values()) == {random_text(0)}


def test_preserves_shared_quote_on_pages_without_semantic_markup(table):
    quote = random_text(99, 12)
    articles = [
        f"{random_text(n)} {quote} and on<p>{quote}<p>{random_text(10 + n)}"
        for n in range(2)
    ]
    rows = [
        (n, "http://a.example", f"{MENU}<p>{text}{MENU}")
        for n, text in enumerate(articles)
    ]
    expected = {n: text.replace("<p>", " ") for n, text in enumerate(articles)}
    assert extract_texts_by_page(table(rows, PAGES_SCHEMA)) == expected


def test_repeated_word_counts_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_PAGES", 5)
    rng = Random(0)
    pages = [
        [rng.choices("abcd", k=rng.randint(1, 30)) for _ in range(4)] for _ in range(20)
    ]
    streams = ["|||" + "|||".join(map("".join, blocks)) + "|||" for blocks in pages]
    expected = []
    for page_id, stream in enumerate(streams):
        others = " ".join(streams[:page_id] + streams[page_id + 1 :])
        matches = [
            start
            for start in range(len(stream) - 7)
            if stream[start : start + 8] in others
        ]
        covered = {
            i for start in matches for i in range(start, start + 8) if stream[i] != "|"
        }
        expected.append((page_id, len(covered)))
    rows = [
        (n, "//a.example", "<p>".join(map(" ".join, page)))
        for n, page in enumerate(pages)
    ]
    result = extract_main_text(table(rows, PAGES_SCHEMA)).select(
        "page_id", "repeated_words"
    )
    assert sorted(result.collect()) == expected


def test_repetition_within_one_page_is_not_boilerplate(table):
    rows = [
        (1, "http://a.example", f"<p>{BOILERPLATE_TEXT}" * 3 + f"<p>{random_text(1)}")
    ] * 2
    rows.append((2, "http://a.example", "<nav>kept</nav>"))
    assert extract_texts_by_page(table(rows, PAGES_SCHEMA), use_markup=False) == {
        1: f"{BOILERPLATE_TEXT} " * 3 + random_text(1),
        2: "kept",
    }


def test_handles_edge_case_rows(table):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None, f"<p>{BOILERPLATE_TEXT}<p>a b"),
        (2, "no host", f"<p>{BOILERPLATE_TEXT}<p>c d"),
        (3, "http://a.example", None),
        (3, "http://a.example", ""),
        (None, "http://a.example", f"<p>{long_text}"),
    ]
    pages = table(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS shard"
    )
    result = extract_main_text(pages).orderBy("page_id").collect()
    texts_without_host = [f"{BOILERPLATE_TEXT} a b", f"{BOILERPLATE_TEXT} c d"]
    assert [row.text for row in result] == [long_text, *texts_without_host, "", ""]
    assert extract_main_text(table([], PAGES_SCHEMA)).count() == 0


def test_job_extracts_sample_articles_and_parses_pages_once(spark, sample_data):
    result = jobs.main_text(spark, sample_data)
    actual = {row.page_id: (row.text, row.n_chars) for row in result.collect()}
    for page in jobs.read_table(spark, sample_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id] == (text, len(text))
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1
