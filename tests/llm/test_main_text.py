import tracemalloc

from tripmart.llm.main_text import extract_main_text, main_text

# A made-up page with every kind of furniture.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<header><h1>Site name, the best.</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, as all do.</div>
<div id="content"><article><h1>A  title</h1><p>First paragraph, with <b>bold</b> text &amp; more.<p>Second one &lt;here&gt;, unclosed.
<ul><li>item<li>another</ul><script>var x = "</p>";</script><div class="share">Share this, please.</div><p hidden>gone</p><p>End.</p></article>
<section class="comments"><p>Nice article, thanks a lot, really, I liked it.</p></section></div>
<aside>Related, other, things.</aside><form><p>Your name, please.</p></form><footer>&copy; 2020, all rights reserved.</footer></body></html>"""
ARTICLE = "A title\n\nFirst paragraph, with bold text & more.\n\nSecond one <here>, unclosed.\n\nitem\n\nanother\n\nEnd."


def test_furniture_goes_and_the_article_stays():
    assert main_text(PAGE) == ARTICLE


def test_pages_without_an_article_element():
    page = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text(page) == ARTICLE


LONG = "A long sentence, with commas, and with many words that say little, but say it at length. " * 4


def test_articles_split_over_containers():
    intro = "<h1>Title</h1><p>An introduction, which is short.</p>"
    for inner in (f"<section>{f'<p>{LONG}</p>' * 6}</section>", f"<ul>{f'<li>{LONG}</li>' * 6}</ul>", f"<blockquote>{f'<p>{LONG}</p>' * 6}</blockquote>", f"<table>{f'<tr><td>{LONG}</td></tr>' * 6}</table>", f"<section><p>{LONG}</p></section>" * 6):
        text = main_text(f"<body><nav>Home</nav><div>{intro}{inner}</div><footer>Made up, for tests.</footer></body>")
        assert text == "\n\n".join(["Title", "An introduction, which is short.", *[LONG.strip()] * 6]), inner[:20]


def test_furniture_around_the_article():
    body = '<nav>Home</nav><div class="sidebar">Other, shorter things.</div>%s<div class="comments"><article class="comment"><p>Nice, thanks.</p></article></div>'
    for article in (f"<article><p>{LONG}</p></article>", f"<main><p>{LONG}</p></main>", f"<div><p>{LONG}</p></div>"):
        for start, end in (('<div class="no-sidebar">', "</div>"), ('<div class="content-sidebar-wrap">', "</div>"), ("<form>", "</form>"), ('<form><div class="no-sidebar">', "</div></form>")):
            assert main_text(f"<body>{start}{body % article}{end}</body>") == LONG.strip(), (start, article[:9])


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p", "<p>a < b</p>", "<nav>only a menu</nav>", "<!-- never closed", "<b>" * 3000 + "deep" + "</b>" * 3000, '<p title="un>closed</p>']
    rows = spark.createDataFrame([(i, p, i) for i, p in enumerate(pages)], "page_id int, html string, n_chars int")
    got = [r.text for r in sorted(extract_main_text(rows).collect())]
    assert got[:9] == ["", "", "", "plain text", "<p", "a < b", "", "", "deep"]
    assert extract_main_text(rows.limit(0)).collect() == []


def test_articles_stay_whole():
    first = f'<h1><a href="/x">Title</a></h1><p>{LONG}</p>'
    for name in ("related-work", "search-algorithm", "menu-for-sunday", "Notices-of-1848"):
        assert main_text(f'<nav>Home</nav><article>{first}<section class="{name}"><h2>More</h2><p>Short.</p></section></article>') == f"Title\n\n{LONG.strip()}\n\nMore\n\nShort."
    sources = '<h2>Sources</h2><ol><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ol>'
    assert main_text(f"<article>{first}{sources}</article>").endswith("Sources\n\nOne\n\nTwo")
    page = f'<div class="ad">Buy.</div><article>{first * 3}</article><article><p>It goes on, but not for long.</p></article><div class="commentList"><article class="comment"><p>{LONG}</p></article></div>'
    assert main_text(page) == "\n\n".join(["Title", LONG.strip()] * 3 + ["It goes on, but not for long."])
    assert main_text(f"<body><nav>Home</nav><div>{first}</div></body>") == f"Title\n\n{LONG.strip()}"


def test_deeply_nested_pages():
    n = 100_000
    for tag, text in (("<div>", "x "), ('<div class="menu">', "x "), ("<b>", "")):
        page = f"{(tag + text) * n}<p>{LONG}</p>" + "</i></div>" * n
        tracemalloc.start()
        found = main_text(page)
        assert LONG.strip() in found and tracemalloc.get_traced_memory()[1] < 400e6
        tracemalloc.stop()
