import html
import re

from hourloom.llm import wrappers
from tests.tables import rows


def test_pages_give_their_articles(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in rows(sf001, "pages")}
    got = wrappers.page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search(r"<article>(.*?)(</article>|<footer>)", pages[r.page_id], re.S)[1]
        plain = html.unescape(re.sub(r"<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", ""))
        assert r.text == " ".join(plain.split())
        assert r.n_chars == len(r.text)


def page(title, body, extra=""):
    """A made-up page of a site that doesn't use article elements."""
    return (
        f"<html><head><title>{title}</title></head><body><div id='siteHeader'>Site</div><ul class='menu'><li>Home {title}</li></ul>"
        f"<div class='wrap'><div class='post'><h2>{title}</h2>{body}<p>Read more at our site.</p></div></div>{extra}"
        "<div class='sidebar'>About</div><form><p>Mail me</p></form><section id='comments'><p>First!</p></section></body></html>"
    )


def texts(spark, pages):
    """The text of each page of one host."""
    rows = [(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page.page_id)]


def alone(page):
    """The text of a page without others of its host."""
    return " ".join(text for _, text in wrappers.content_blocks(page, []))


def test_wrapper_finds_the_content_part(spark):
    pages = [page(f"Title {i}", f"<p>Body <i>{i}</i>{i} of text.<p>Caf&eacute; &amp; more {i}") for i in range(6)]
    assert wrappers.content_path(pages)[-1] == "div.post"
    pages.append(page("New", "<p>Words of another kind of page</p>", "<div class='x'><p>Loose text</p></div>"))
    found = texts(spark, pages)
    assert found[3] == "Title 3 Body 33 of text. Café & more 3"
    assert found[-1] == "New Words of another kind of page"


def test_tree_matching_skips_inserted_elements():
    a = wrappers.parse("<div><p>same</p><h3>x</h3><p>old</p></div>")
    b = wrappers.parse("<div><p>same</p><ul><li>n</li></ul><h3>x</h3><p>new</p></div>")
    p1, h3, p2 = a.elements()[0].elements()
    assert wrappers.varying(a, b) == {id(p2)}


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep"
    rows = [(1, None, None), (2, "http://a.example/x", ""), (3, "no url", "plain & text"), (4, "http://a.example/y", deep), (4, "http://a.example/y", deep), (5, "http://b.example", "<article><p>a<script>var t='</p>'</script>b &lt;c&gt;</article><p>z")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, host string")
    got = [(r.page.page_id, r.text) for r in wrappers.main_text(pages).collect()]
    assert sorted(got) == [(1, ""), (2, ""), (3, "plain & text"), (4, "deep"), (4, "deep"), (5, "ab <c>")]
    assert wrappers.main_text(pages.limit(0)).count() == 0


def test_marked_elements_around_the_article_are_read():
    article = "<article><h1>Title</h1><p>Words of the article.</p><div class='share'>Share</div></article>"
    for around in (
        "<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'>About</div></div>",
        "<div class='site no-sidebar'><nav>Home</nav>{}</div>",
        "<form id='aspnetForm'><div class='menu'>Home</div>{}</form>",
    ):
        assert alone(f"<body>{around.format(article)}</body>") == "Title Words of the article."
    plain = "<form class='widget'><div class='menu'>Home</div><p>A page without an article element but with text.</p></form>"
    assert alone(plain) == "A page without an article element but with text."


def test_names_inside_an_article():
    kept = "<div class='search-and-rescue'><p>Boats went out.</p></div><table class='related-data'><tr><td>7 boats</table>"
    dropped = "<div class='social-buttons'>Post</div><div class='wide ad-container'>Buy</div><ul id='relatedPosts'><li>Other</ul>"
    assert alone(f"<article><h1>Storm</h1>{kept}{dropped}</article>") == "Storm Boats went out. 7 boats"


def test_constant_text_is_counted_over_all_pages(spark):
    """Made-up pages: a line on 38 of 40 is the template's, one on 20 isn't."""
    pages, want = [], []
    for i in range(40):
        extra = ("<p>Some pages say this.</p>" if i % 2 else "") + ("<p>Subscribe now.</p>" if i > 1 else "")
        pages.append(f"<body><div><p>Text {i} of this host.</p>{extra}</div></body>")
        want.append(f"Text {i} of this host." + (" Some pages say this." if i % 2 else ""))
    assert texts(spark, pages) == want


def test_versions_of_an_article_keep_what_they_share(spark):
    shared = "".join(f"<p>Paragraph {k} is the same in all versions.</p>" for k in range(5))
    text = "A title " + " ".join(f"Paragraph {k} is the same in all versions." for k in range(5))
    for part in ("<article>{}</article>", "<div class='post'>{}</div>"):
        pages = [f"<body><ul class='menu'><li>Home</ul>{part.format(f'<h1>A title</h1>{shared}<p>Update {i}.</p>')}</body>" for i in range(3)]
        assert texts(spark, pages) == [f"{text} Update {i}." for i in range(3)]
