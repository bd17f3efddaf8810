"""Main-text extraction on made-up pages."""

from fundlens.llm.pages import PageTree, extract_pages

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="ad">Buy now.</div><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>
 text {0}.<p>Second<br>line.</p>{1}</article><footer>&copy; Us</footer></body></html>"""


def test_only_the_article_stays(spark):
    comments = '<div class="comments"><p>Nice article, thanks for it.</p></div>'
    rows = [(i, "u", PAGE.format(i, comments if i == 3 else ""), "x") for i in range(30)]
    rows += [(30, None, None, "x"), (31, "u", "", "x"), (None, "u", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert all(found[i] == f"Title {i}\n\nFirst & bold text {i}.\n\nSecond line." for i in range(30))
    assert found[30] == found[31] == ""
    assert extract_pages(pages.limit(0)).count() == 0


def test_pages_without_an_article_tag_keep_their_text(spark):
    plain = PAGE.replace("<article>", '<div class="content">').replace("</article>", "</div>")
    in_main = PAGE.replace("<article>", '<main class="no-sidebar">').replace("</article>", "</main>")
    layouts = [PAGE, plain, in_main, *(p.replace("<body>", '<body class="has-sidebar">') for p in (PAGE, plain)),
               plain.replace("<body>", '<body><form id="page">').replace("</body>", "</form></body>")]
    rows = [(i, "u", layouts[i % 6 if i < 12 else 0].format(i, "")) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {i: f"Title {i}\n\nFirst & bold text {i}.\n\nSecond line." for i in range(40)}
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == expected
    unmarked = pages.filter("html NOT LIKE '%<article>%' AND html NOT LIKE '%<main%'")
    found = {r.page_id: r.text for r in extract_pages(unmarked).collect()}
    assert len(found) == 6 and all(text == expected[i] for i, text in found.items())


def test_unknown_names_are_judged_by_the_layout(spark):
    """Made-up pages: half mark their article and menu, half use names that no page explains."""
    words = "river stone cloud garden window paper light winter bridge music".split()
    menu = "<nav><ul>" + "".join(f"<li><a href=/{w}>{w}</a></li>" for w in words[:6]) + "</ul></nav>"
    paragraphs = ['<p>{0} of the old {1} stood near the {2}, as many had said.</p>',
                  '<section id="related-work"><p>Others wrote of {1} and {0} long before the {2}.</p></section>',
                  '<p class="share-price">The price of {2} rose by a tenth.</p>']
    rows, expected = [], {}
    for i in range(80):
        chosen = [words[(i + k * 3) % 10] for k in range(3)]
        body = "".join(p.format(*chosen) for p in paragraphs[:1 + i % 3])
        page = f"<body>{menu}<article><h1>{chosen[0]}</h1>{body}</article><footer>&copy; us, {chosen[1]}</footer></body>"
        if i % 2:
            for old, new in (("nav", "topbar"), ("article", "story"), ("footer", "base")):
                page = page.replace(f"<{old}>", f'<div class="{new}">').replace(f"</{old}>", "</div>")
        rows.append((i, "u", page))
        texts = [p.format(*chosen).split("<p", 1)[1].split(">", 1)[1].split("<")[0] for p in paragraphs[:1 + i % 3]]
        expected[i] = "\n\n".join([chosen[0], *texts])
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected


def test_stray_and_unclosed_tags_keep_the_text():
    tree = PageTree("<div>" * 5000 + "</span>" * 5000 + "<b>" * 5000 + "<p>x" * 5000 + "</ul>" * 5000)
    assert len(tree.blocks) == 5000
