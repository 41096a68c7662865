from collections import Counter, defaultdict

from starmart.llm.boilerplate import drop_boilerplate


def expected(rows, ratio, least):
    lines = lambda r: tuple(dict.fromkeys(x.strip(" ") for x in (r.text or "").split("\n") if x.strip(" ")))
    distinct = {(r.source, lines(r)) for r in rows}
    pages, on = Counter(source for source, _ in distinct), defaultdict(Counter)
    for source, page in distinct:
        on[source].update(page)
    common = {(s, k) for s, c in on.items() for k, n in c.items() if n >= least and n > ratio * pages[s]}
    return sorted((r.doc_id, None if r.text is None else "\n".join(
        x for x in r.text.split("\n") if (r.source, x.strip(" ")) not in common)) for r in rows)


def test_common_lines_of_a_site_go(documents):
    rows = documents.collect()
    for ratio, least in ((0.1, 5), (0.01, 2), (0.9, 1)):
        out = drop_boilerplate(documents, max_ratio=ratio, min_pages=least)
        assert out.columns == [*documents.columns, "dropped_lines"]
        key = lambda p: (p[0], p[1] or "")
        assert sorted(((r.doc_id, r.text) for r in out.collect()), key=key) == sorted(expected(rows, ratio, least), key=key)


def test_copies_do_not_make_their_own_text_boilerplate(spark):
    """Made-up pages: 60 copies of one among 40 others, all under one menu."""
    rows = [(i, "Menu\nfirst line\nsecond line", "s") for i in range(60)]
    rows += [(100 + i, f"Menu\npage {i}", "s") for i in range(40)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.text for r in out.collect()} == {"first line\nsecond line"} | {f"page {i}" for i in range(40)}


def test_menus_of_sections_and_of_small_sites_go(spark):
    """Made-up pages: a menu on 5 of 100 pages, one on all 3 pages of a small site, and a phrase found twice."""
    rows = [(i, f"{'Section menu' if i < 5 else 'Well said.'}\npage {i}", "large") for i in range(7)]
    rows += [(i, f"page {i}", "large") for i in range(7, 100)] + [(200 + i, f"Home\nnote {i}", "small") for i in range(3)]
    out = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {line for r in out.collect() for line in r.text.split("\n")}
    assert kept == {"Well said."} | {f"page {i}" for i in range(100)} | {f"note {i}" for i in range(3)}


def test_no_documents(no_documents):
    assert drop_boilerplate(no_documents).count() == 0
