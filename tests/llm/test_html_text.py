"""Main text of web pages made up for the test."""

from __future__ import annotations

import os
import random
import time

from usagelens.llm.html_text import main_texts, page_blocks


def text(html):
    return "\n".join(page_blocks(html))


def test_blocks_white_space_and_references():
    html = ("<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>"
            "<!-- no --><h1>A &amp;&amp; B</h1><p><b>one\n  two<br>three<p>a&nbsp;b &lt;p&gt;</p>"
            "<ul><li>x<li>y <i>z</i>z</ul><script>var t='</p><p>no';</script>5 < 6 &#233;</body>")
    assert text(html) == "A && B\none two three\na b <p>\nx\ny zz\n5 < 6 é"
    assert text("") == text("<p> </p>") == ""


def test_named_parts_are_left_out():
    html = ("<body><header>no</header><nav><a>no</a></nav><div class='ad'>no</div>"
            "<div id='cookieNotice'>no</div><div role='search'>no</div><article>"
            "<header><h1>Title</h1></header><p>Text</p><form>no</form><p hidden>no</p>"
            "<section class='comments'><article>no</article></section></article>"
            "<aside>no</aside><div>no</div><footer>no</footer>")
    assert text(html) == "Title\nText"


def test_repeated_branches_go_and_copies_of_a_page_stay(spark):
    rows = [(i, f"http://a.example/{i}", f"<div class=x>Same on all pages</div><p>Story {i}</p>", 7)
            for i in range(30)]
    rows += [(100 + i, "http://b.example/", "<div class=x>One page</div><p>Copied</p>", 8)
             for i in range(30)]
    rows += [(200, None, None, None), (201, "http://[", "<p>alone</p>", 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in main_texts(pages).collect()}
    assert got[3] == ("Story 3", 7) and got[120] == ("One page\nCopied", 15)
    assert got[200] == ("", 0) and got[201] == ("alone", 5) and len(got) == len(rows)
    assert main_texts(pages.limit(0)).count() == 0


def test_articles_of_the_test_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001/pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for r in main_texts(pages).collect():
        inner = html[r.page_id].split("<article>")[1].split("</article>")[0]
        assert r.text == text(inner) and r.n_chars == len(r.text) > 0


def test_near_copies_of_a_page_keep_their_text(spark):
    rng = random.Random(3)
    story = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(300):
        edited = [f"new{i}" if rng.random() < 0.02 else word for word in story]
        rows.append((i, "http://a.example/", f"<article><h1>Same title</h1><p>{' '.join(edited)}</p>"))
        rows.append((1000 + i, "http://b.example/",
                     f"<article><h1>Title {i}</h1><p>{' '.join(story)}</p>"))
    for i in range(20):
        other = " ".join(f"w{rng.random()}" for _ in range(100))
        rows += [(k + i, f"http://{host}.example/", f"<article><h1>Other {i}</h1><p>{other}</p>")
                 for k, host in ((500, "a"), (1500, "b"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    html = {r[0]: r[2] for r in rows}
    for r in main_texts(pages).collect():
        assert r.text == text(html[r.page_id]) and "\n" in r.text


def test_only_repeated_lines_of_a_node_go(spark):
    rows = [(i, "http://a.example/", f"<div class=x>{'Own text' if i == 7 else 'Same'}</div>"
             f"<p>{' '.join(f'{i}-{k}' for k in range(9))}</p>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert got[7].startswith("Own text\n7-0") and got[8].startswith("8-0")


def test_articles_inside_named_wrappers_and_text_around_teasers():
    for name in ("content has-sidebar", "elementor-widget", "page-sidebar-left", "comments-open"):
        assert text(f"<div class='{name}'><article><p>Story</p></article></div>") == "Story"
    assert text("<div class='layout-sidebar'><p>Story</p></div>") == "Story"
    assert text("<form id=page><main><p>Story</p></main></form>") == "Story"
    assert text("<main><p>Body</p><article>Teaser</article></main>") == "Body\nTeaser"
    assert text("<p>A long body</p><article>Teaser</article>") == "A long body\nTeaser"
    assert text("<main><article>Story</article><div class=comments><article>no</article></div>") \
        == "Story"


def test_text_beside_articles_stays_where_it_differs(spark):
    rows = [(i, "http://a.example/", f"<div class=a>Lead {i}</div><div class=b>Same</div>"
             f"<article>{' '.join(f'{i}-{k}' for k in range(9))}</article>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in main_texts(pages).collect():
        assert r.text.startswith(f"Lead {r.page_id}\n{r.page_id}-0")


def test_headings_that_recur_in_articles_stay(spark):
    rows = [(i, "http://a.example/", "<div class=x>Same</div><article><h2>Ingredients</h2>"
             f"<p>{' '.join(f'{i}-{k}' for k in range(9))}</p><h2>Method</h2><p>Stir {i}</p></article>")
            for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in main_texts(pages).collect():
        assert r.text == f"Ingredients\n{' '.join(f'{r.page_id}-{k}' for k in range(9))}\nMethod\nStir {r.page_id}"


def test_names_that_only_resemble_noise():
    assert text("<div class='commentary'><p>Story</p></div><p>End</p>") == "Story\nEnd"
    assert text("<article><p>Text</p><section class='recommendations'><p>Do it</p></section></article>") \
        == "Text\nDo it"
    assert text("<article>Text</article><div class='recommended'>no</div>") == "Text"


def test_badly_nested_pages_take_time_in_proportion_to_their_length():
    def seconds(html):
        start = time.process_time()
        assert text(html).endswith("end")
        return time.process_time() - start

    for piece in ("<b>x<div>", "<div>", "<li><i>x", "</b><p><u>y"):
        short, long = (seconds(piece * (n // len(piece)) + "end") for n in (100_000, 1_000_000))
        assert long < 30 * short + 1
