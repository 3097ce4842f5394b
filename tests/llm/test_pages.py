"""Main text of pages and verdicts on URLs, on small made-up pages."""

from carestrata.llm.tag_paths import extract_main_text, main_text
from carestrata.llm.url_terms import judge_urls, split_url

ARTICLE = ("<article><h1>On tides</h1><p><b>The tide&nbsp;rises, and\n falls.<br>Twice a day.<p>Caf&eacute; &amp; bar, "
           "says the harbour master, stay open.</article>")


def page(body):
    return f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_is_taken_without_furniture():
    furniture = ("<nav><ul><li><a href='/'>Home</a></ul></nav><!-- x > y --><div class=\"cookie-notice\">We use cookies, "
                 "and more cookies, on this long notice.</div>")
    after = ("<div id='comments'><p>First! I disagree, strongly, with all of this.</div><aside>Related</aside>"
             "<script>var t='</p>'; if (a < b) c();</script><footer>&copy; 2020</footer>")
    want = "On tides The tide rises, and falls. Twice a day. Café & bar, says the harbour master, stay open."
    assert main_text(page(furniture + ARTICLE + after)) == want
    assert main_text(page(furniture + ARTICLE)[:-20]) == want


def test_pages_without_semantic_tags_use_the_path_ratios():
    links = "<div><ul>" + "<li><a href='#'>link</a></li>" * 20 + "</ul></div>"
    text = "<div><div><p>A long first paragraph, with commas, and stops. It goes on.</p><p>And a second, also long.</p></div></div>"
    assert main_text(page(links + text)) == (
        "A long first paragraph, with commas, and stops. It goes on. And a second, also long.")


def test_wrappers_named_as_furniture_keep_their_content():
    text = "".join(f"<p>Paragraph {i} of the story, which goes on, and on. It has some more to say.</p>" for i in "abcdef")
    want = " ".join(f"Paragraph {i} of the story, which goes on, and on. It has some more to say." for i in "abcdef")
    rest = "<div class='comments'><p>I disagree, strongly, with all of this, and so does my cousin.</p></div><div>(c) 2020 Us.</div>"
    assert main_text(page(text).replace("<body>", '<body class="right-sidebar">')) == want
    assert main_text(page(f"<main id='nav-target'>{text}{rest}</main>")).startswith(want)
    for name in ("elementor-widget-container", "page has-sidebar", "post comments-open"):
        assert main_text(page(f'<div class="{name}">{text}</div>{rest}')) == want
        assert main_text(page(f'<div class="{name}"><div>{text}</div>{rest}</div>')).startswith(want)
        assert "cousin" not in main_text(page(f'<div class="{name}"><div>{text}</div>{rest}</div>'))
    parts = text.replace("<p>", '<div class="widget-container"><p>').replace("</p>", "</p></div>")
    assert main_text(page(parts + rest)) == want
    # Long comments stay out beside a short text.
    short = "<div><p>A short report, of one paragraph. No more.</p></div>"
    assert main_text(page(short + f"<div id='comments'>{text}</div>")) == "A short report, of one paragraph. No more."


def test_parts_of_an_article_stay_whatever_their_class():
    parts = ['<p class="legal">The court, in the end, found for the plaintiff, and so it goes on.</p>',
             '<div class="related-work"><p>Others, before us, have tried this too. They failed, mostly.</p></div>',
             '<section class="discussion"><p>We think, on the whole, that tides matter. More work, please.</p></section>']
    got = main_text(page(ARTICLE.replace("</article>", "".join(parts) + "<div class='ad'><p>Buy, now, this boat. It sails.</p></div></article>")))
    assert "plaintiff" in got and "tried this too" in got and "tides matter" in got and "Buy" not in got
    comments = "<section class='discussion'><p>I disagree, strongly, with all of this, and so does my cousin.</p></section>"
    assert "cousin" not in main_text(page(ARTICLE + comments))


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "just text < 3 & more", 1), (3, "u", "just text < 3 & more", 1),
            (4, "u", "<p" * 2000, 1), (5, "u", "<nav>only a menu</nav>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [(r.page_id, r.url, r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert got[:4] == [(1, "u", "", 0), (2, None, "", 0), (3, "u", "just text < 3 & more", 20), (3, "u", "just text < 3 & more", 20)]
    assert got[5] == (5, "u", "", 0)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_parts():
    assert split_url("HTTP://WWW.Ex.org/A/b?q=/c#d") == ("www.ex.org", "/A/b")
    assert split_url("http://ex.org?x=/y") == ("ex.org", "")
    assert split_url("a://b#/c://d") == ("b", "")
    assert split_url("no scheme") == split_url(None) == ("", "")


def test_url_verdicts(spark):
    urls = ["http://a.org/x", "http://m.example.org/es/1", "http://example.org/en/17", "http://example.org/en/2",
            "http://example.com/fr/casino", "http://x.com/de/", "http://x.net/casino", "http://x.net/casinova",
            "http://free-bets.net/", "http://x.net/free", "http://x.net/free/free", None, "", "http://notexample.org/es/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
                   ("com/fr/", "allow"), ("com/de/", "block"), (None, "block"), (None, "allow"), (None, "block"),
                   (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert judge_urls(pages.limit(0)).count() == 0
