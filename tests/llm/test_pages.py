"""Page text, archives and token files on small made-up inputs."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest

from wardgrid.llm import captures
from wardgrid.llm.page_text import main_text, page_text_report
from wardgrid.llm.storage import shared_path
from wardgrid.llm.token_counts import document_tokens

ARTICLE = "<h1>A title</h1><p>First, a <b>long</b> &amp; winding\n paragraph, with commas.<br>More.<p>Short.</p>"


@pytest.mark.parametrize("around", [
    "<body><nav><ul><li>Menu</li></ul></nav><article>{}</article><footer>Foot, note.</footer></body>",
    "<html><head><title>T</title></head><body><header>Top</header><main>{}<form>Write, please.</form></main></body>",
    "<body><div class='cookie-notice'>We use cookies, many.</div><div id=content>{}</div><aside>Side</aside></body>",
    "<article>{}<section class='comments'><p>I disagree, strongly, with all of this, every word.</p></section></article>",
    "<script>var a = '</p><p>no';</script><!-- <p>x</p> --><article>{}<div class=\"ad\" title='a>b'>Buy, now.</div></article></bo",
])
def test_main_text_is_the_article_alone(around):
    assert main_text(around.format(ARTICLE)) == "A title\nFirst, a long & winding paragraph, with commas. More.\nShort."


TEASERS = "<article><h2>News</h2><p>Read on.</p></article><article><p>More.</p></article>"


@pytest.mark.parametrize("page", [
    "<body><main>{}</main><aside>" + TEASERS + "</aside></body>",
    "<body><main>{}</main><div>" + TEASERS + "</div></body>",
    "<body><div id=content>{}</div><section class=comments><article><p>I disagree, strongly.</p></article></section></body>",
    "<body><!-- <article> --><script>'<article>'</script><div>{}</div></body>",
    "<body><article>{}</article><div>One notice, longer, on average, than paragraphs.</div></body>",
])
def test_other_article_elements_do_not_replace_the_main_text(page):
    assert main_text(page.format(ARTICLE)) == "A title\nFirst, a long & winding paragraph, with commas. More.\nShort."


@pytest.mark.parametrize("inner", ["<main>{}</main>", "<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-banner", "with-comments", "widget"])
def test_layout_wrappers_keep_the_article(name, inner):
    page = ("<body><div class=banner>Buy, now.</div><div class='page {}'>" + inner + "<div class='sidebar'><p>Side, text.</p></div></div>"
            "<div id=comments><p>I disagree, strongly, with all of this, every word, and at length.</p></div></body>")
    assert main_text(page.format(name, ARTICLE)) == "A title\nFirst, a long & winding paragraph, with commas. More.\nShort."


@pytest.mark.parametrize("long", ["<ul>{}</ul>", "<blockquote>{}</blockquote>", "<section>{}</section>"])
@pytest.mark.parametrize("count", [2, 6])
def test_long_lists_and_quotations_do_not_replace_the_paragraphs(long, count):
    plain, item = "Plain text, of an article. " * 4, "An item, or a quotation, at length. " * 11
    tag = "li" if "ul" in long else "p"
    page = f"<div id=content><h2>Title</h2>{f'<p>{plain}</p>' * 9}{long.format(f'<{tag}>{item}</{tag}>' * count)}<p>{plain}</p></div>"
    expected = ["Title", *[plain.strip()] * 9, *[item.strip()] * count, plain.strip()]
    assert main_text(f"<body><nav>Menu</nav>{page}</body>").split("\n") == expected


LONG = "Plain text, of an article, that goes on for a while. " * 3


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div id=content>{}</div>"])
@pytest.mark.parametrize("part, text", [
    (f"<section id='related-work'><h2>Related work</h2><p>{LONG}</p></section>", f"Related work\n{LONG}"),
    (f"<section id='search-algorithms'><p>{LONG}</p></section>", LONG),
    (f"<section class='search'><h2>Search</h2><p>{LONG}</p></section>", f"Search\n{LONG}"),
    ("<section id='banner-ads-in-print'><p>Short.</p></section>", "Short."),
    ("<h2 id='comment-syntax'>Comment syntax</h2>", "Comment syntax"),
    ("<h2 id='navigation'>Navigation</h2>", "Navigation"),
    ("<p>A <span class='social-security'>number</span> here.</p>", "A number here."),
    ("<div class='share'>Share this</div>", ""), ("<nav id='navigation-of-parts'>Part 2</nav>", ""),
    (f"<section class='comments'><p>{LONG}</p></section>", ""), (f"<div class='related-posts'><p>{LONG}</p></div>", ""),
])
def test_names_inside_the_article_cost_no_text_of_its_own(around, part, text):
    page = "<body><nav>Menu</nav>" + around.format(f"<h1>Title</h1><p>{LONG}</p>{part}<p>{LONG}</p>") + "<footer>Foot</footer></body>"
    expected = ["Title", LONG, *(text.split("\n") if text else []), LONG]
    assert main_text(page) == "\n".join(t.strip() for t in expected)


@pytest.mark.parametrize("piece", ["<div>x", "<div class=sidebar>x", "<div><tr>x</b>", "<div><p>x", "</p><li>x"])
def test_broken_pages_take_no_quadratic_time(piece):
    started = time.monotonic()
    assert main_text(piece * 50_000).count("x") == 50_000
    assert time.monotonic() - started < 20


def test_page_report_of_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>only a menu</nav>"), (4, "u", "plain text &#233;"), (None, "u", "<article>" + "<p>x</p>" * 5000)]
    found = {r.page_id: r for r in page_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in (1, 2, 3, 4)] == ["", "", "", "plain text é"] and found[4].n_chars == 12
    assert found[None].n_chars == 9999


def test_archives_give_back_every_payload(spark):
    # Made up for the test: repeated ids and URLs, equal payloads, nulls and odd hosts.
    rows = [(i, f"https://www.h{i % 3}.example.org/p{i % 5}?q=a b", f"<p>{i % 7} é</p>" * (i % 4)) for i in range(60)]
    rows += [(7, None, None), (7, "http://[bad", "x" * 200_000), (None, "", "only"), (8, "http://a.example:80x/", "only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = captures.archive_report(pages).collect()
    smallest: dict[bytes, list] = {}
    for i, _, html in rows:
        smallest.setdefault((html or "").encode(), []).append(i)
    digests = {base64.b32encode(hashlib.sha1(p).digest()).decode(): (len(p), min(i for i in ids if i is not None)) for p, ids in smallest.items()}
    assert len(found) == len(rows)
    assert sum(r.record_type == "response" for r in found) == len(smallest)
    for r in found:
        size, first = digests[r.payload_digest]
        assert r.payload_bytes == size and r.refers_to == (None if r.record_type == "response" else first)
    assert captures.archive_report(pages.limit(0)).count() == 0


def test_index_finds_keys_across_blocks(spark):
    folder = shared_path(spark, "index-test")
    rows = [(f"k{i // 9:03}", "f", i, 1) for i in range(500)]
    index = captures.CaptureIndex.write(spark.createDataFrame(rows, "key string, file string, start long, length long"), folder, lines=4)
    for key in ("k000", "k030", "k055"):
        assert sorted(index.find(key)) == [r[1:] for r in rows if r[0] == key]
    assert index.find("k0301") == [] and index.find("a") == [] and index.find("z") == []


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    documents = [[], [5, 6], [7] * 11, [], [], [8], [1, 2, 3]]
    files, expected = [], set()
    for name, ended in (("a", True), ("b", False), ("empty", None)):
        tokens = [] if ended is None else [t for d in documents for t in (*d, 9)][:None if ended else -1]
        path = tmp_path / name
        path.write_bytes(np.array(tokens, "<u2").tobytes())
        files.append((str(path), path.stat().st_size))
        expected |= set() if ended is None else {(str(path), i, len(d)) for i, d in enumerate(documents)}
    found = document_tokens(spark.createDataFrame(files, "path string, bytes long"), 9, block_tokens=block)
    assert {(r.path, r.document, r.n_tokens) for r in found.collect()} == expected


def test_blocks_of_many_short_documents(spark, tmp_path):
    (tmp_path / "short").write_bytes(np.tile(np.array([1, 2, 3, 9], "<u2"), 800_000).tobytes())
    files = spark.createDataFrame([(str(tmp_path / "short"), 6_400_000)], "path string, bytes long")
    started = time.monotonic()
    assert document_tokens(files, 9).selectExpr("count(*)", "sum(n_tokens)", "max(first_token)").first()[:] == (800_000, 2_400_000, 3_199_996)
    assert time.monotonic() - started < 60
