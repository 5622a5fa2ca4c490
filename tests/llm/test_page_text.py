"""Main text of made-up pages, and of the pages table against its article elements."""

import html
import re

from wattwise.llm.page_text import align, extract_text, run_page_text


def page(k, extra=""):
    """A made-up page without semantic tags; the greeting and the closing words are the same on every page."""
    return (f"<html><head><title>t{k}</title></head><body><div id='top'>Good day, reader</div><div class='cookie-notice'>We use {k} cookies</div>"
            f"<div class='col'><h1>Title {k}</h1><p>First part {k} &amp; more <b>bold</b>text<p>Second\n  part {k * 7}{extra}<p>Thanks for reading</div>"
            f"<div class='comments'><p>Nice {k}</p></div><form>Name {k}</form><script>x='<p>{k}</p>'</script></body></html>")


def texts_of(spark, htmls, hosts=1):
    rows = [(i, f"https://host{i % hosts}.example/", h) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    return {r.row.page_id: r.text for r in extract_text(pages).collect()}


def test_template_goes_and_article_stays(spark):
    texts = texts_of(spark, [page(k) for k in range(30)] + [page(3)] * 300)
    assert texts[3] == texts[200] == "Title 3\n\nFirst part 3 & more boldtext\n\nSecond part 21"


def test_articles_under_misleading_names(spark):
    """Made-up pages whose article has a class name of other parts, or stands in a form."""
    def build(k):
        body = f"<h1>Title {k}</h1><p>{'Some words ' * 9}{k}<div class='box'>We moved to a new address</div><p>More {k}"
        if k % 3 == 0:
            return f"<body><article class='post category-social'>{body}</article><div class='comments'>Nice {k}</div>"
        if k % 3 == 1:
            return f"<body><form><article class='post category-news'>{body}</article><div class='comments'>Nice {k}</div></form>"
        return f"<body><div class='content-sidebar-wrap'><article class='post'>{body}</article><div class='sidebar'>Side {k}</div></div>"

    texts = texts_of(spark, [build(k) for k in range(30)], hosts=3)
    assert texts == {k: f"Title {k}\n\n{'Some words ' * 9}{k}\n\nMore {k}" for k in range(30)}


def test_headline_beside_the_body(spark):
    def build(k):
        return f"<body><div>Our site</div><div class='a'><div class='top'><h1>Title {k}</h1></div><div class='text'><p>{'Some words ' * 50}{k}</div></div>"

    texts = texts_of(spark, [build(k) for k in range(20)])
    assert texts == {k: f"Title {k}\n\n{'Some words ' * 50}{k}" for k in range(20)}


def test_alignment_keeps_order():
    one = (("", -1), ("a", 0), ("b", 0), ("c", 0), ("x", 2))
    two = (("", -1), ("b", 0), ("x", 1), ("a", 0), ("c", 0))
    assert align(one, two) == {0: 0, 2: 1, 4: 2, 3: 4}


def test_odd_rows(spark):
    rows = [(1, "https://a.example/1", None), (2, None, ""), (3, "x", "just text"), (4, "https://a.example/2", "<div>" * 3000 + "deep" + "</p></b>"),
            (5, "https://b.example", "<p>one<br>two &copy; &#233;<ul><li>x<li>y</ul>"), (5, "https://b.example", "<p>one<br>two &copy; &#233;<ul><li>x<li>y</ul>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'t' AS text", "'h' AS host")
    found = sorted((r.row.page_id, r.text) for r in extract_text(pages).collect())
    assert found == [(1, ""), (2, ""), (3, "just text"), (4, "deep")] + [(5, "one two © é\n\nx\n\ny")] * 2
    assert extract_text(pages.limit(0)).count() == 0


def test_pages(spark, root):
    """In the pages table the article element holds the article, in paragraphs that are not always closed."""
    raw = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    rows = run_page_text(spark, root).collect()
    assert len(rows) == len(raw)
    for r in rows:
        inner = re.search(r"<article>(.*?)</article>", raw[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
