"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, table
from tests.llm.corpora import generate_words, with_conflicting_columns
from voxtally.llm.boilerplate import extract_main_text, build_suffix_array
from voxtally.llm.html_tokens import Page

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows)).orderBy("page_id")
    return [row.text for row in result_df.collect()]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_order_and_groups_match_naive_sort(symbols, depth):
    order, boundaries = build_suffix_array(np.array(symbols, np.uint64), depth)
    prefixes = [symbols[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)
    assert boundaries.tolist() == [
        i == 0 or prefixes[i] != prefixes[i - 1] for i in range(len(symbols))
    ]


@pytest.mark.parametrize(
    "html, paragraphs",
    [
        (
            "<title>t</title><style>p{}</style><script>var t='</p>x';</script>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<P>un<B>like</B>ly &amp;lt; &#233;&nbsp;\n x<p><b>open<br>line",
            ["unlikely &lt; é x", "open", "line"],
        ),
        (
            '<p title="a>b" x=\'<\'>1 < 2 <3</p></div></b>tail<a href="',
            ["1 < 2 <3", "tail"],
        ),
        (
            "<nav><ul><li>a<li>b</nav><div class='top-ad'><div>c</div>d</div><p class=shadow>e<form>f</form>",
            ["e"],
        ),
        (
            "<ul><li class=share>a<li>b</ul><p class=notice>c<p>d<span hidden>e</span>",
            ["b", "d"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>title</h1>by me</header>a<footer>b",
            ["title", "a"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar>a<section id=comments><article>b</article></section>",
            ["a"],
        ),
        (
            "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<script>never closed",
            ["deep"],
        ),
        (f"a&#{'9' * 5000};&#xD800;&bogus;", ["a\ufffd\ufffd&bogus;"]),
    ],
    ids=range(9),
)
def test_html_is_parsed_like_a_browser(html, paragraphs):
    page = Page(html)
    assert [
        " ".join(page.tokens[paragraph.start : paragraph.end])
        for paragraph in page.paragraphs
    ] == paragraphs


def test_detects_boilerplate_by_repetition_without_semantic_markup(spark):
    rng, pages, articles = random.Random(0), [], []

    def make_line(length):
        return " ".join(generate_words(rng, length))

    for host, count in [("big.example", 120), ("small.example", 6)]:
        menu = make_line(6)
        notice = make_line(40)
        adverts = [make_line(9), make_line(12)]
        quote = make_line(15)
        for page_no in range(count):
            # Every tenth article quotes the same line, and each host's last article duplicates the previous one.
            new_article = [
                make_line(3),
                make_line(50),
                *([quote] if page_no % 10 == 0 else []),
                make_line(1),
                make_line(30),
            ]
            articles.append(articles[-1] if page_no == count - 1 else new_article)
            body = "".join(f"<p>{paragraph}</p>" for paragraph in articles[-1])
            html = (
                f"<body><div><p>{menu}</p></div><div>{adverts[page_no % 2]}</div>"
                f"<div>{body}<p>Like this story</p></div><div>{notice} page {page_no}</div></body>"
            )
            pages.append(
                (f"https://{rng.choice([host, host.upper()])}:80/{page_no}", html)
            )
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


def test_removes_only_per_host_template_text_from_article_elements(spark):
    appeal = "Support our work by becoming a member of this site today"
    pages = [
        (f"http://a.example/{n}", f"<p>x{n}<article><p>story {n}<p>{appeal}</article>")
        for n in range(6)
    ]
    pages += [
        ("http://b.example/", pages[0][1]),
        (None, pages[0][1]),
        *[("http://c.example/", pages[0][1])] * 7,
    ]
    assert (
        extract_texts(spark, pages)
        == [f"story {n}" for n in range(6)] + [f"story 0\n{appeal}"] * 9
    )


@pytest.mark.parametrize("holder", ["div", "article"])
def test_removes_all_templates_of_large_host_and_keeps_shared_article_text(
    spark, holder
):
    rng, pages, articles = random.Random(0), [], []

    def make_line(length):
        return " ".join(generate_words(rng, length))

    def add_page(layout, *paragraphs):
        html = f"<body><{holder}>{layout.format(*paragraphs, number=len(pages))}</{holder}></body>"
        pages.append((f"https://big.example/{len(pages)}", html))
        articles.append("\n".join(paragraphs))

    templates = [
        ("<p>{}</p><p>{}</p><address>" + make_line(20) + "</address>", 5),
        ("<p>{}</p><p>{}</p><p>" + make_line(20) + "</p>", 20),
        ("<p>" + make_line(12) + "</p><p>{}</p><p>{}</p>", 30),
        ("<p>{}</p><p class=x>" + make_line(15) + "</p><p>{}</p>", 30),
        ("<p>{}</p><p>{}</p><div>" + make_line(40) + " page {number}</div>", 60),
    ]
    for layout, count in templates:
        for _ in range(count):
            add_page(layout, make_line(50), make_line(30))
        add_page(layout, make_line(9), make_line(9))
    title, quote, motto, saying, ending, story = map(
        make_line, (9, 15, 15, 15, 15, 200)
    )
    for _ in range(12):
        add_page("<p>{}<p>{}", make_line(50), ending)
    add_page("<div>{}</div><p>{}<p>{}", make_line(10), make_line(3), ending)
    for _ in range(25):
        add_page(
            "<h1>{}</h1><p>{}<p>{}<p>{}<blockquote>{}</blockquote>",
            title,
            make_line(50),
            quote,
            make_line(30),
            motto,
        )
        add_page("<p>{}<p>{}", saying, make_line(50))
        add_page("<p>{}<p>{}", make_line(50), saying)
        add_page("<p>{}<p>{}", story, make_line(10))
    assert extract_texts(spark, pages) == articles


def test_edge_case_rows_and_empty_table(spark):
    long_text = " ".join(generate_words(random.Random(0), 200_000))
    rows = [
        (1, None, None),
        (None, "no url", ""),
        *[(2, "//h/", "<p>twice")] * 2,
        (3, "//h/", f"<p>{long_text}"),
    ]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))),
        [
            (1, None, "", 0),
            (None, "no url", "", 0),
            *[(2, "//h/", "twice", 0)] * 2,
            (3, "//h/", long_text, 0),
        ],
    )
    assert extract_texts(spark, []) == []
