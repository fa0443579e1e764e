"""Tests that main text extraction keeps only a page's article. All pages are synthetic."""

import html
import re

import pytest

from eventlake.llm import main_text
from eventlake.llm.main_text import extract_main_text, page_main_texts
from eventlake.llm.markup import FURNITURE, extract_text_blocks
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    collect_by_id,
    generate_text,
    read_sample_rows,
    table,
)
from tests.observing import settings, watching_tasks

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site: str, article: str) -> str:
    """Build a page without semantic markup, so boilerplate is detectable only by repetition."""
    menu = "".join(f"<div>{word}</div>" for word in generate_text(site, 5).split())
    return f"<div>{menu}</div><div><p>{article}</p></div><div>{generate_text((site, 'legal'), 20)}</div>"


def extract_texts_by_page_id(spark, pages, **options) -> dict:
    rows_by_id = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, pages), **options)
    )
    return {page_id: row["text"] for page_id, row in rows_by_id.items()}


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt;&nbsp; c</p>", ["a &amp; b! <i> c"]),
        (
            "<P>un<B>broken</B>\n\t word<br>next<p>last",
            ["unbroken word", "next", "last"],
        ),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<p title="a > b">1 < 2 > 0</p>', ["1 < 2 > 0"]),
        ('<p class="ad">buy<p>story', ["story"]),
        ("<ul><li class=promo>buy<li>item</ul>", ["item"]),
        (
            '<div class="has-sidebar"><p>story</p></div></span></div>after',
            ["story", "after"],
        ),
        (
            "<header>site</header><article><header>title</header>text</article>",
            ["title", "text"],
        ),
        ('<p hidden>a</p><p style="display: none">b</p><p>c</p>', ["c"]),
        ('<pre>x <span class="comment"># note</span></pre>', ["x # note"]),
        ("<form><nav>menu</nav><main>story</main></form>", ["story"]),
        (f"&#{'9' * 5_000}; &#xD800;", ["\ufffd \ufffd"]),
        ("text<script>never closed", ["text"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_visible_text_blocks(page, wanted):
    assert [
        block.text for block in extract_text_blocks(page) if block.zone != FURNITURE
    ] == wanted


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = collect_by_id(page_main_texts(spark, sample_dir))
    pages = read_sample_rows(sample_dir, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = rows_by_id[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
    assert any(row["n_template_blocks"] for row in rows_by_id.values())


def test_removes_host_templates_without_semantic_markup(spark):
    sites = ["a.test"] * 2 + ["b.test"] * 9
    articles = {page_id: generate_text(page_id, 40) for page_id in range(len(sites))}
    pages = [
        (n, f"x://{site}/{n}", make_non_semantic_page(site, articles[n]))
        for n, site in enumerate(sites)
    ]
    assert extract_texts_by_page_id(spark, pages) == articles


def test_removes_rotating_ads_and_keeps_near_duplicate_articles(spark):
    articles = {page_id: generate_text(page_id, 40) for page_id in range(20)}
    articles[1] = f"{articles[0]} updated"
    ads = {n: generate_text(("advert", n % 9), 9) if n > 1 else "" for n in articles}
    pages = [
        (n, f"x://a.test/{n}", make_non_semantic_page("a", articles[n]) + ads[n])
        for n in articles
    ]
    assert extract_texts_by_page_id(spark, pages) == articles


@pytest.mark.parametrize("group_pages", [2, 25, 256])
def test_removes_rare_ads_for_any_group_size(spark, group_pages):
    articles = {page_id: generate_text(page_id, 40) for page_id in range(120)}
    ads = {n: generate_text(("advert", n % 10), 9) if n < 20 else "" for n in articles}
    pages = [
        (n, f"x://a.test/{n}", make_non_semantic_page("a", articles[n]) + ads[n])
        for n in articles
    ]
    assert extract_texts_by_page_id(spark, pages, group_pages=group_pages) == articles


@pytest.mark.parametrize("group_pages", [1, 6, 256])
def test_block_frequency_uses_distinct_pages_per_host_for_any_group_size(
    spark, group_pages
):
    notice = generate_text("notice", 12)
    quotation = generate_text("quotation", 12)
    articles = [[generate_text(n, 30), *[quotation] * (n < 23)] for n in range(29)]
    bodies = [
        "<p>".join([*blocks, *[notice] * (n < 24)]) for n, blocks in enumerate(articles)
    ]
    rows = [
        ("a", f"<article><p>{body}", " ".join(blocks))
        for body, blocks in zip(bodies, articles)
    ]
    rows += [rows[0]] * 20 + [("a", "", "")] * 5
    rows += [
        (
            "b",
            f"<p>{generate_text('b', 30)}<p>{notice}",
            f"{generate_text('b', 30)} {notice}",
        )
    ] * 8
    pages = [
        (n, f"x://{site}.test/{n}", page) for n, (site, page, _) in enumerate(rows)
    ]
    expected = {n: text for n, (*_, text) in enumerate(rows)}
    assert extract_texts_by_page_id(spark, pages, group_pages=group_pages) == expected


@pytest.mark.parametrize("group_pages", [3, 20, 256])
def test_removes_teasers_of_other_articles_for_any_group_size(spark, group_pages):
    leads = [generate_text(("lead", n), 9) for n in range(20)]
    rows = [(f"<article><p>{lead}", lead) for lead in leads]
    for seed, lead in enumerate(leads):
        body = generate_text(seed, 30)
        rows.append((f'<div class="post"><p>{body}<p>{lead}', f"{body} {lead}"))
        rows.append((f"<div><p>{body}<p>{lead}", body))
    pages = [(n, f"x://a.test/{n}", page) for n, (page, _) in enumerate(rows)]
    expected = {n: text for n, (_, text) in enumerate(rows)}
    assert extract_texts_by_page_id(spark, pages, group_pages=group_pages) == expected


def test_keeps_duplicates_and_quotations_but_removes_sitewide_notice(spark):
    notice = generate_text("notice", 12)
    quotation = generate_text("quotation", 60)
    articles = [
        [generate_text(n, 30), quotation] if n < 3 else [generate_text(n, 30)]
        for n in range(10)
    ]
    articles += [articles[9]] * 30
    pages = [
        (
            n,
            f"http://a.test/{n}",
            f"<article><p>{'<p>'.join(blocks)}<p>{notice}</article>",
        )
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts_by_page_id(spark, pages) == {
        n: " ".join(blocks) for n, blocks in enumerate(articles)
    }


def test_handles_edge_case_rows(spark):
    single_page = (
        '<div id="cookie-notice">We use cookies</div><div><a href="/">Home</a></div>'
        '<div class="post"><h1>Title 🙂</h1><p>Story</p><form>Search</form></div>'
        '<section class="comments"><article>First!</article></section><aside>More</aside>'
    )
    long_text = generate_text("long", 150_000)
    pages = [(1, None, None), (2, "no host", ""), (3, "http://one.test", single_page)]
    pages += [(4, "http://long.test/", f"<p>{long_text}"), *[(None, None, "twice")] * 2]
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "Title 🙂 Story", 13),
        (4, long_text, len(long_text)),
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, pages)).select(
        "page_id", "text", "n_chars"
    )
    assert_rows_equal(result_df, expected + [(None, "twice", 5)] * 2)
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()


def test_large_host_is_distributed_across_tasks(spark):
    articles = {page_id: generate_text(page_id, 15) for page_id in range(1_600)}
    pages = [
        (n, f"http://a.test/{n}", make_non_semantic_page("a", text))
        for n, text in articles.items()
    ]
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        assert extract_texts_by_page_id(spark, pages, group_pages=25) == articles
    assert max(task.received for task in tasks) < len(pages) / 5


@pytest.mark.parametrize("tag", ["article", "div"])
def test_large_host_shuffles_fewer_bytes_than_input_size(spark, tag):
    articles = {page_id: generate_text(page_id, 600) for page_id in range(600)}
    html_by_id = {
        n: make_non_semantic_page("a", f"<{tag}>{text}</{tag}>")
        for n, text in articles.items()
    }
    with watching_tasks(spark) as tasks:
        assert (
            extract_texts_by_page_id(
                spark, [(n, f"x://a.test/{n}", html_by_id[n]) for n in html_by_id]
            )
            == articles
        )
    assert sum(task.sent_bytes for task in tasks) < sum(map(len, html_by_id.values()))


def test_output_is_unchanged_when_large_hosts_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "MOST_BROADCAST_HOSTS", 0)
    articles = {page_id: generate_text(page_id, 15) for page_id in range(60)}
    pages = [
        (n, f"http://a.test/{n}", make_non_semantic_page("a", text))
        for n, text in articles.items()
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert extract_texts_by_page_id(spark, pages, group_pages=25) == articles
