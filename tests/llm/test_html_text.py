"""Main text of pages that are made up for the test."""

import time

from roamlake.llm.html_text import extract_main_text, main_text

PROSE = "The river was high in the spring and the people of the town went to see it from the bridge."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html lang="en"><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar">
    <header>Site</header><nav><a href="/a">Menu</a></nav><div class="cookie-notice">{PROSE}</div><!-- ad <p>no</p> -->
    <article><header><h1>A &amp; B</h1></header><p>First<b> bold</b>
       line.<br>More</p><script>var t="</p>";</script><p>Is.<p>Open &copy; <div class='ad'>Buy {PROSE}</div>
    <form><label>Mail</label></form><p>Last &lt;x&gt; &eacute;</p><section id="comments"><p>{PROSE}</p></section></article>
    <aside>{PROSE}</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B\nFirst bold line. More\nIs.\nOpen ©\nLast <x> é"


def test_blocks_without_marks_are_judged_in_two_passes():
    page = f"""<div><a href=1>One</a> <a href=2>Two</a></div><div>Title</div><div>{PROSE}</div><div>Short.</div>
    <div>{PROSE}</div><div>Imprint</div><div><a href=3>Terms of use</a></div><div><a href=3>Contact</a></div>"""
    assert main_text(page) == "\n".join(["Title", PROSE, "Short.", PROSE, "Imprint"])


def test_an_article_element_is_one_sign_among_others():
    links = "".join(f"<li><a href={i}>Other story {i}</a></li>" for i in range(5))
    page = f"""<div><a href=1>Home</a></div><div>Site</div><article><h2><a href=1>Linked title</a></h2><p>By <a href=2>Ann Lee</a></p>
    <p>{PROSE}</p><ul>{links}</ul><p><a href=3>News</a> | <a href=4>Sport</a></p><p>{PROSE}</p><pre>{"x = 1; " * 9}</pre><p>End.</p></article>
    <div>{PROSE} Outside.</div><div><a href=5>Terms</a></div><div>Imprint</div>"""
    code = " ".join(["x = 1;"] * 9)
    assert main_text(page).split("\n") == ["Linked title", "By Ann Lee", PROSE, PROSE, code, "End.", f"{PROSE} Outside."]


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<script>never closed") == ""
    assert main_text("just 1 < 2 text") == "just 1 < 2 text"
    assert main_text("<article><p>cut &am") == "cut &am"
    assert main_text("<article><p>cut<a hre") == "cut"
    deep = "<article>" + "<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>" + "word " * 100_000
    assert main_text(deep) == "deep\n" + " ".join(["word"] * 100_000)


def test_tables_keep_their_rows_and_columns(spark):
    kind = "page_id long, url string, html string, text int"
    rows = [(1, "u", "<main>a  b</main>", 1), (1, "u", "<main>a  b</main>", 1), (None, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, kind))
    assert got.columns == ["page_id", "url", "html", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "a b", "a b"]
    assert extract_main_text(spark.createDataFrame([], kind)).collect() == []


def test_time_grows_with_the_page():
    # Made up for the test: a megabyte of tags that never close, and ends of elements never opened.
    started = time.monotonic()
    main_text("<p>Before</p>" + "<a " * 350_000)
    main_text("<div>" * 100_000 + "</b>" * 100_000)
    assert time.monotonic() - started < 10


def test_unclosed_comments_and_tags_swallow_the_rest():
    page = "<article><p>The one and the other are of a kind, as it is said of them by all.</p>"
    for rest in ("<!-- never <b>closed</b> text", "<!-- never closed", "<a href='x' title"):
        assert main_text(page + rest) == main_text(page)
