"""All pages here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import wrappers as W

WORDS = "river stone Über walked & never quiet <light> morning 12 of the and".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;")


def news(rng, title, texts):
    """A site without article elements, with a cookie notice, teasers, a sidebar and comments."""
    links = "".join(f"<li><a href='/{i}'>{escaped(sentence(rng, 2))}</a>" for i in range(rng.randint(2, 6)))
    comments = "".join(f"<div class='comment'><p>{escaped(sentence(rng, 30))}</div>" for _ in range(rng.randint(0, 4)))
    body = "".join(rng.choice(["<p>{}</p>", "<p class=lead>{}", "<blockquote>{}</blockquote>"]).format(escaped(t)) for t in texts)
    advert = f"<div class='ad-slot'>{escaped(sentence(rng, 12))}</div>" if rng.random() < 0.5 else ""
    return (f"<html><body class='has-sidebar'><div id='cookieNotice'>We use cookies.</div><header><h2>Daily</h2></header>"
            f"<ul class=menu>{links}</ul><div class='columns'><div class='story'><h1>{escaped(title)}</h1>{advert}{body}"
            f"<ul>{links}</ul><div>Printed on recycled pixels.</div></div><div class='right'><div>{links}</div></div></div>"
            f"<div id=comments>{comments}</div><form>Search <input name=q></form></body></html>")


def old(rng, title, texts):
    """A site laid out in tables within one form, with upper-case and unclosed elements."""
    cells = "".join(f"<P>{escaped(t)}" for t in texts)
    return (f"<HTML><HEAD><TITLE>x</TITLE><STYLE>p > a {{}}</STYLE></HEAD><BODY><FORM action=/><TABLE><TR><TD><A HREF=/>Home</A>"
            f"<TD><H1>{escaped(title)}</H1>{cells}<SCRIPT>if (a < b) document.write('<p>no</p>')</SCRIPT>"
            f"</TABLE></FORM><DIV CLASS=footer>{sentence(rng, 20)}</DIV>")


def plain(rng, title, texts):
    """A site with one article element, comments that are articles as well, and elements inside words."""
    inner = "".join(f"<p>{escaped(t).replace('e', '<i>e</i>')}</p><hr>\n" for t in texts)
    return (f"<!doctype html><nav><a href=/>Start</a></nav><main><article><header><h1>{escaped(title)}</h1></header>{inner}"
            f"<aside>{sentence(rng, 50)}</aside></article><section class='replies'><article>{sentence(rng, 90)}</article>"
            f"</section></main><!-- <p>gone</p> --><footer>{sentence(rng, 9)}</footer>")


@pytest.fixture(scope="module")
def site_pages():
    rng, pages, n = random.Random(7), [], 0
    for host, make in (("news.example.org", news), ("old.example.org", old), ("plain.example.org", plain)):
        for _ in range(30):
            title, texts = sentence(rng, 5), [sentence(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 9))]
            pages.append((n, f"https://{host}/{n}", make(rng, title, texts), "\n".join([title, *texts])))
            n += 1
    return pages


def test_articles_come_out_whole_and_alone(spark, site_pages):
    rows = spark.createDataFrame(site_pages, "page_id long, url string, html string, text string").repartition(7)
    got = {r.page_id: r.text for r in W.extract_text(rows.withColumn("site", F.lit("own"))).collect()}
    for page_id, url, _, text in site_pages:
        assert got[page_id] == text, url


def test_odd_pages(spark):
    article = "<article><h1>One</h1><p>a&nbsp;b\n&eacute; <b>c</b>d<br>e</article><div class=ad>Buy"
    rows = [(1, "http://a.example.org/", None), (2, "http://a.example.org/", ""), (3, None, article), (3, None, article),
            (None, "no address", article), (4, "http://b.example.org/", "<" * 3000), (5, "http://b.example.org/", "<div>" * 3000 + "deep"),
            (6, "//user@C.example.org:80/x", "just text"), (7, "http://d.example.org", "<p>a <script>x"),
            (8, "http://d.example.org", "<article></article><div class=ad>Buy more</div>")]
    got = W.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    text = "One\na b é cd e"
    assert sorted(((r.page_id or 0, r.text) for r in got.collect())) == sorted([
        (1, ""), (2, ""), (3, text), (3, text), (0, text), (4, "<" * 3000), (5, "deep"), (6, "just text"), (7, "a"), (8, "")])
    assert W.extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    page = "<div class=nav>Home</div><div><h1>Title</h1><p>The same text on each page.</p><p>And more.</p></div>"
    rows = spark.createDataFrame([(i, "http://a.example.org/", page) for i in range(20)], "page_id int, url string, html string")
    assert {r.text for r in W.extract_text(rows).collect()} == {"Title\nThe same text on each page.\nAnd more."}


def test_mismatches_become_optional_and_repeated_groups_and_slots():
    pages = ["<div><h1>A</h1><p>x</p><p>y</p><p class=end>bye", "<div><h1>B</h1><h2>s</h2><p>z</p><p class=end>bye",
             "<div><h1>C</h1><p>x</p><h2>s</h2><p>y</p><p class=end>bye"]
    parts = [W.expression(W.blocks(p)) for p in pages]
    assert [str(p) for p in parts][2] == "(div(h1(text) (p(#)? h2(text)?)+ p.end(text)))"
    parts[0].align(parts[1])
    assert str(parts[0]) == "(div(h1(#) h2(text)? p(#)+ p.end(text)))"
    parts[0].align(parts[2])
    assert str(parts[0]) == "(div(h1(#) (h2(text)? p(#)?)+ p.end(text)))"


def test_merged_expressions_describe_all_pages(site_pages):
    """Pages aligned in parts and in any order show the same place for the article."""
    news_pages = [W.blocks(html) for _, url, html, _ in site_pages if "news" in url]
    places = set()
    for seed in range(5):
        random.Random(seed).shuffle(news_pages)
        halves = []
        for part in (news_pages[:11], news_pages[11:]):
            whole = W.expression(part[0])
            for page in part[1:]:
                whole.align(W.expression(page))
            halves.append(whole)
        halves[0].align(halves[1])
        place = W.article_place(halves[0])
        places.add((place.region, place.beside, tuple(sorted(place.fixed.items()))))
    assert len(places) == 1
