from pyspark.sql import functions as F

from lurescope.llm.html_text import PART_WORDS, READERS_WORDS, main_text, main_text_column

#: A made-up page with everything that is not part of its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<div class="cookie-notice"><p>We use cookies, really, a lot of them, and this text is long, long, long.</p></div>
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="content"><article><header><h1>Fish &amp; chips</h1></header><script>if (a < b) document.write("<p>no</p>")</script>
<p>First,   second&nbsp;&#44;
third.</p><p>Unclosed <b>bold</b><ul><li>one<li>two</ul><div class="ad">Buy, buy, buy</div>
<table><tr><td>a<td>b</table><p hidden>secret</p><blockquote>Said &quot;so&quot;.</blockquote></article>
<section id="comments"><p>Nice, great, lovely, wonderful post, thanks for it, see you soon, bye.</p></section></div>
<aside><p>More, more, more</p></aside><form><label>Mail</label><input name="x>y"></form><footer>&copy; us</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE).split("\n") == ["Fish & chips", "First, second , third.", "Unclosed bold", "one", "two", "a", "b", 'Said "so".']


def test_wrappers_and_an_open_head_hide_no_article():
    story = "<h1>Fish</h1>" + "<p>Fresh fish, chips, peas and a long walk by the sea.</p>" * 4
    extra = '<div class="sidebar"><p>More stories</p></div><form><p>Your mail</p></form>'
    wanted = main_text(f"<body><div>{story}</div></body>")
    assert wanted.count("\n") == 4
    for page in (f'<body><div class="page with-sidebar"><div>{story}</div>{extra}</div>', f"<body><form id=all><div>{story}</div>{extra}</form>",
                 f"<html><head><title>T</title><meta charset=utf-8><body><div>{story}</div>{extra}", f"<head><title>T</title><div>{story}</div>{extra}",
                 '<body><div>' + "".join(f'<div class="elementor-widget">{p}</div>' for p in story.replace("</p>", "</p>|").split("|") if p) + f"</div>{extra}"):
        assert main_text(page) == wanted, page
    # Comments and advertisements made up for the test, longer than the article.
    for name in ("comments", "ad"):
        beside = f'<div class="{name}">{"<p>Nice, great, lovely, thanks for it, see you soon.</p>" * 30}</div>'
        assert main_text(f"<body><div>{story}</div>{beside}") == main_text(f"<body>{beside}<article>{story}</article>") == wanted


def test_names_alone_hide_no_text_of_an_article():
    story = "<h1>Fish</h1>" + "<p>Fresh fish, chips, peas and a long walk by the sea.</p>" * 4
    links = '<a href="/a">One more story</a> <a href="/b">Another story</a>'
    for word in sorted(PART_WORDS | READERS_WORDS):
        for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
            def lines(part, start=start, end=end):
                return main_text(f"<body>{start}{story}{part}{end}").split("\n")[5:]

            # Ids that site generators make from headings, and class names about something else.
            assert lines(f'<h2 id="{word}">Title</h2><p class="{word}">Words.</p><p><b id="{word}">Bold</b></p>') == ["Title", "Words.", "Bold"], word
            for name in (f'id="{word}-algorithms"', f'class="{word}-price"', f'class="with-{word}"'):
                assert lines(f"<section {name}><h2>Title</h2><p>Words.</p></section>") == ["Title", "Words."], name
            for name in (f'class="{word}"', f'class="x {word}-box"', f'role="{word}"'):
                assert lines(f"<div {name}><p>Words.</p></div>") == [], name
            assert lines(f'<div id="{word}-of-the-day">{links}</div>') == [], word
        assert main_text(f'<body><article>{story}<section id="{word}"><p>Words.</p></section></article>').endswith("Words."), word


def test_short_sections_beside_a_long_one_are_kept():
    long = "<section>" + "<p>%s</p>" % ("Fresh fish, chips, peas and a long walk by the sea. " * 8) * 20 + "</section>"
    short = "<section><p>That was all.</p></section>"
    links = '<div><a href="/a">One more story</a> <a href="/b">Another story</a></div>'
    for page in (f"<body><article>{long}{short}</article>{links}", f"<body><div>{long}{short}{links}</div>"):
        lines = main_text(page).split("\n")
        assert len(lines) == 21 and lines[-1] == "That was all."


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain text, no markup"), (4, "<p>a < b && c<p>"), (5, "<nav>x</nav>"), (6, "<div>" * 3000 + "deep"), (7, "<!-- open"),
             (8, "<article>" + "<p>word, word</p>" * 20_000)]
    got = dict(spark.createDataFrame(pages, "page_id int, html string").select("page_id", main_text_column(F.col("html"))).collect())
    assert [got[k] for k in range(1, 8)] == ["", "", "plain text, no markup", "a < b && c", "", "deep", ""]
    assert got[8] == "\n".join(["word, word"] * 20_000)
