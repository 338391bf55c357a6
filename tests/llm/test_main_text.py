from __future__ import annotations

import time

import pytest

from trafficlens.llm.main_text import extract_main_text, main_text

FRAME = "<html><head><title>T</title><style>p{}</style></head><body>{}</body></html>"


def page(body: str) -> str:
    return FRAME.replace("{}</body>", body + "</body>")


def test_article_without_its_surroundings():
    body = """<header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="ad">Buy this, now, here</div>
    <article><h1>The  title&amp;</h1><p><b>First one,<br>and more.<br><p>Short.</p><script>var t="</p>"; x("no")</script><!-- no -->
    <ul><li>one<li>two</ul><form>Search <input></form><div class="article-comments">A reader wrote this, at length</div></article><footer>&copy; site</footer>"""
    assert main_text(page(body)) == "The title&\nFirst one, and more.\nShort.\none\ntwo"


def test_unmarked_article_with_siblings():
    long = "A sentence with commas, parts, and enough of them to count as text that people read. " * 3
    body = f"<div id=menu>x</div><div><p>{long}</p><p>{long}</p><p>End.</p></div><div><p>{long}</p></div><div><a href=x>Many, many, links, here, for, you</a></div>"
    line = long.strip()
    assert main_text(page(body)) == "\n".join([line, line, "End.", line])


def test_paragraphs_in_boxes_of_their_own():
    long, short = "many, " * 30 + "words", "A paragraph of a hundred characters, or nearly so, " + "x" * 49
    texts = [short] * 3 + [long] + [short] * 3 + ["End."]
    menu = "<div class=text><a href=x>Many, links</a></div><div class=other>Other</div>"
    for start, end in (("<div class=text>", "</div>"), ("<div class=text><p>", "</p></div>"), ("<div class=row><div class=column><p>", "</p></div></div>")):
        assert main_text(page(f"<div>{''.join(start + t + end for t in texts)}{menu}</div>")) == "\n".join(texts)


def test_article_inside_a_form_or_a_named_frame():
    long = "A sentence with commas, parts, and enough of them to count as text that people read. " * 3
    text = f"<h1>Title</h1><p>{long}</p><p>End.</p>"
    want = f"Title\n{long.strip()}\nEnd."
    controls = "<select><option>one</select><button>Go</button>"
    for frame in ('form id="aspnetForm"', 'div class="layout no-sidebar"', 'div class="content has-sidebar"', 'div id="page" class="with-comments"'):
        end = f"</{frame.split()[0]}>"
        assert main_text(page(f"<{frame}>{controls}<article>{text}</article>{end}<div>{long}</div>")) == want
        assert main_text(page(f"<{frame}>{controls}<div>{text}</div>{end}<footer>{long}</footer>")) == want
    assert main_text(page(f"<main><div class=has-sidebar><article>{text}</article></div></main>")) == want


def test_boxes_stay_out_beside_a_short_article():
    long = "Made-up words of a reader, with commas, and more of them than the article has. " * 9
    short = "<h1>Title</h1><p>A short article, with a comma.</p>"
    for box in (f"<div class=comments><article class=comment-body><p>{long}</p></article></div>", f"<div id=cookie-consent><p>{long}</p></div>", "<div class=related><article>Next</article></div>"):
        for body in (f"<main>{short}{box}</main>", f"<div>{short}</div>{box}"):
            assert main_text(page(body)) == "Title\nA short article, with a comma."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("just text &lt;b> &#233;&nbsp; more") == "just text <b> é more"
    assert main_text("<![weird]><p a='x>y' b=\"1<2\">kept</p></div></p><!-- open <p>gone") == "kept"
    assert main_text("<p title=\"open>text</p>") == "text"
    assert main_text("1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert len(main_text("<p>" + "word " * 400_000)) == 1_999_999
    assert main_text("<a " * 100_000 + "x").endswith("x")
    assert main_text('<a "' * 20_000 + "x").endswith("x")


def test_long_attribute_values():
    value = '<div class="x"><p>not text</p></div>' * 200
    quoted = value.replace('"', "&quot;")
    for attribute in (f"data-props='{value}'", f'srcdoc="{quoted}"'):
        assert main_text(f"<article><h1>Title</h1><div {attribute}>One.</div><p>Two.</p></article>") == "Title\nOne.\nTwo."


@pytest.mark.parametrize("unit", ['<a "', "<a '", '<a" "', "<a \"'", "<a '\"<b \"", '<a x="y" ', "<a\"'\" '", "<a ''\"<b '"])
def test_unclosed_quotes_take_linear_time(unit):
    start = time.process_time()
    main_text(unit * 100_000 + "x")
    assert time.process_time() - start < 10


def test_columns_and_rows_stay(spark):
    rows = [(1, "u", "<p>a</p>", "old"), (1, "u", "<p>a</p>", "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "text"]
    assert sorted(map(str, result.collect())) == sorted(["Row(page_id=1, url='u', text='a')"] * 2 + ["Row(page_id=None, url=None, text='')"])
    assert extract_main_text(pages.where("false")).count() == 0


def test_lists_and_headings_between_boxed_paragraphs():
    long = ("A sentence with commas, parts, and enough of them to count as text that people read. " * 4).strip()
    first, last = (f"<div class=box>{f'<p>{long}</p>' * n}</div>" for n in (4, 1))
    boxes = f"{first}<h3>Part two</h3><ul><li>one<li>two</ul>{last}<h3>Elsewhere</h3>"
    assert main_text(page(boxes)) == "\n".join([long] * 4 + ["Part two", "one", "two", long])


def test_article_inside_main_without_other_stories():
    long = "A sentence with commas, parts, and enough of them to count as text that people read."
    body = f"<main><article><h1>Title</h1><p>{long}</p><p>{long}</p></article><div><p>Another story, in short, from elsewhere.</p></div></main>"
    assert main_text(page(body)) == f"Title\n{long}\n{long}"


def test_time_follows_the_length_of_deeply_nested_pages():
    def seconds(n: int) -> float:
        start = time.process_time()
        assert main_text("<p>x</p>" + "<b>" * n + "<li>item " * n).count("item") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(16_000) < 8 * seconds(4000)
