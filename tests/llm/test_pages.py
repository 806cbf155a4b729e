"""Article extraction from generated sites and from the page table."""

import html
import re

from logpulse.llm.common import table
from logpulse.llm.pages import extract_articles, page_articles
from tests.conftest import data_dir

# A made-up site: everything but the two paragraphs belongs to its template.
SITE = """<html><head><title>{0}</title><script>var a = "<p>no</p>";</script></head><body><div id="top-menu"><a href="/">Home {0}</a></div>
<div class="wrap"><div class="content"><h2>Head&amp;line {0}</h2><p>First   {0}<br>line</p><p>Second &lt;b&gt; <i>{0}</i></p><div class="comments"><p>Nice {0}!</p></div></div>
<aside>Other {0}</aside></div><form>Search {0}</form><footer>(c) {0}</footer></body></html>"""


def test_template_of_a_site(spark):
    rows = [(i, f"http://a.example/{i}", SITE.format(f"n{i} " * (i + 1))) for i in range(8)]
    rows += [(90, None, None), (91, "http://a.example/e", ""), (92, "x", "plain & <b>text"), (93, "http://b.example/", "<p>one<p>two<!-- no")]
    found = {r.page_id: r.article for r in extract_articles(spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string")).collect()}
    for i in range(8):
        word = ("n%d " % i * (i + 1)).strip()
        assert found[i] == f"Head&line {word}\n\nFirst {word} line\n\nSecond <b> {word}"
    assert [found[i] for i in (90, 91, 92, 93)] == ["", "", "plain & text", "one\n\ntwo"]


def test_article_spread_over_containers(spark):
    # A made-up site: headline and lead stand outside the body, lists and tables inside it, and a fixed box in between.
    site = "<body><article><h1>Head {0}</h1><p>Lead {0}</p><div class=box>Read our letter</div><div class=body><p>{1}</p><ul><li>Item {0}</li></ul></div></article></body>"
    rows = [(f"http://a.example/{i}", site.format(i, f"long text {i} " * 40)) for i in range(6)]
    rows.append(("http://b.example/", f"<article><p>Before</p><table><tr><td>{'cell ' * 90}</td></tr></table><p>After</p></article>"))
    found = {r.url: r.article for r in extract_articles(spark.createDataFrame(rows, "url string, html string")).collect()}
    for i in range(6):
        assert found[f"http://a.example/{i}"] == f"Head {i}\n\nLead {i}\n\n{(f'long text {i} ' * 40).strip()}\n\nItem {i}"
    assert found["http://b.example/"] == f"Before\n\n{('cell ' * 90).strip()}\n\nAfter"


def test_names_of_elements(spark):
    # Made-up pages: names that only mention an aside, and names that are one.
    article = "<article><header><h1>Head</h1></header><p>Text</p><p class='advert'>Buy</p><p>More</p></article>"
    pages = [f'<body class="{name}">{article}</body>' for name in ("home right-sidebar", "cookie-banner-open", "sidebar")]
    pages += [f'<body><div class="main no-sidebar">{article}</div><div class="left sidebar">Links</div><div id=site-footer>Us</div></body>', f"<main class=share>{article}</main>"]
    rows = [(f"http://{i}.example/", page) for i, page in enumerate(pages)]
    found = extract_articles(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.article for r in found] == ["Head\n\nText\n\nMore"] * len(pages)


def test_page_table(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in table(spark, folder, "pages").collect()}
    rows = page_articles(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        inside = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        parts = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", p.replace("<br>", " "))).split()) for p in re.split(r"</?(?:p|h1)>", inside))
        assert r.text == "\n\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text)
